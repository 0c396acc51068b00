"""Lineage, repairs, merged members, format drift, landed drops and scores of new claims: hand-written results."""

from __future__ import annotations

import datetime as dt

import pytest

from claimlake.layouts import CLAIMS, FACT_TABLE
from claimlake.operators.formats import format_drift
from claimlake.operators.marts import FACT_COLUMNS
from claimlake.plans import curated, fraud, origins
from claimlake.sources.warehouse import Warehouse
from tests.made_up_feeds import DAY, claim, feed, member, provider, write_feeds

AS_OF = "2026-08-01 00:00:00"


def after(days):
    return DAY + dt.timedelta(days=days)


def by_key(df, key="claim_id"):
    return {r[key]: r for r in df.collect()}


def test_lineage_names_the_lines_that_were_kept(spark, tmp_path):
    claims = [claim("C1", file="a.csv"), claim("C1", file="b.csv", amount="11", day=2), claim("C1", file="c.csv", amount="11", day=2),
              claim("C2", "m1", "P9"), claim(None, None, None, day=3), claim(None, day=1), claim("C3", None)]
    members = [member("M1", file="m.csv", day=5), member("M1", file="l.csv"), member("M2")]
    folder = write_feeds(spark, tmp_path, claims, members, [provider("P1", file="p.csv", day=1)])
    wh = Warehouse.create(spark)
    rows = by_key(origins.claims_fact_lineage(spark, folder, AS_OF, wh))
    own_provider = ("p.csv", after(1))
    assert {k: tuple(r)[1:] for k, r in rows.items()} == {
        "C1": ("b.csv", after(2), "m.csv", after(5), *own_provider, 2),
        "C2": ("a.csv", after(0), None, None, None, None, 0),
        "C3": ("a.csv", after(0), None, None, *own_provider, 0),
        None: ("a.csv", after(3), None, None, None, None, 1)}
    plain = by_key(curated.claims_fact(spark, folder, AS_OF))
    assert by_key(wh.table(FACT_TABLE).select(*FACT_COLUMNS)) == plain


def test_repairs(spark, tmp_path):
    claims = [
        claim("ok"), claim("id", " m1", amount=" $1,234.50 "), claim("lost", "m9 ", "p1 "), claim("nan", amount="NaN"),
        claim("date", service_date="03/07/2025", claim_status=" Denied"), claim("no", amount="1,23", service_date="13/45/2025"),
        claim("born", "M2"), claim("void", None, claim_status="void"), claim("own", "m3")]
    members = [member("M1", " ppo"), member("M2", date_of_birth="01/31/1990"), member("m3", "POS"), member("M3")]
    folder = write_feeds(spark, tmp_path, claims, members, [provider("P1", network_status="In-Network ")])
    rows = by_key(origins.repaired_claims_fact(spark, folder, AS_OF))
    network = "provider_network_status"
    assert {k: r.repaired_columns for k, r in rows.items()} == {
        "ok": f"member_plan_type,{network}",
        "id": f"member_id,claim_amount,member_age_at_service,member_plan_type,{network}",
        "lost": f"provider_id,provider_specialty,{network}",
        "nan": f"member_plan_type,{network}",
        "date": f"claim_status,service_date,member_age_at_service,member_plan_type,{network},days_to_process,service_year,service_month",
        "no": f"member_plan_type,{network}",
        "born": f"member_age_at_service,{network}",
        "void": network, "own": network}
    assert (rows["id"].member_id, rows["id"].claim_amount, rows["id"].member_plan_type) == ("M1", 1234.5, "PPO")
    assert (rows["date"].claim_status, rows["date"].service_date) == ("denied", dt.date(2025, 3, 7))
    assert (rows["lost"].member_id, rows["own"].member_id, rows["own"].member_plan_type) == ("m9 ", "m3", "POS")
    assert rows["no"].claim_amount is None and rows["no"].service_date is None
    plain = by_key(curated.claims_fact(spark, folder, AS_OF))
    for key, row in rows.items():
        same = [c for c in FACT_COLUMNS if c not in row.repaired_columns.split(",")]
        assert str([row[c] for c in same]) == str([plain[key][c] for c in same])


def test_format_drift(spark):
    rows = [claim("A1", amount="10"), claim("A2", amount="1.5"), claim("Ab3", amount=None, day=31), claim("A4", amount="99", day=32),
            claim("A5", amount="$1", day=33), claim("A6", amount="#1", day=34), claim("A7", amount="10", day=62)]
    found = {(r.column_name, r.landing_month): tuple(r)[4:] for r in format_drift(feed(spark, CLAIMS, rows), CLAIMS).collect()}
    assert len(found) == len(CLAIMS.columns) * 3
    assert found["amount", 1] == (2, None, None, None)
    assert found["amount", 2] == (4, pytest.approx(0.75), 3, "#9")
    assert found["amount", 3] == (1, pytest.approx(1 - 2 / 6), 0, None)
    assert found["claim_id", 2] == (4, 0.25, 1, "Aa9")
    assert found["diagnosis_code", 2] == (4, 0.0, 0, None)


def test_merged_members(spark, tmp_path):
    # Invented people; the first three records share an email, the last stands alone.
    members = [member("M1", phone="1", address="Oak 1", city="Ur", email="a@x.example"),
               member("M2", phone=" ", address="", city="Uruk", email=" A@x.example", day=2),
               member("M3", None, phone="3", address="Elm 3", city=None, email="a@x.example", day=1, date_of_birth="bad"),
               member("M4", address=None, city="Kish", status=None)]
    claims = [claim("C1"), claim("C2", "M3"), claim("C3", "M4"), claim("C4", "m1"), claim("C5", None)]
    folder = write_feeds(spark, tmp_path, claims, members, [provider("P1")])
    wh = Warehouse.create(spark)
    rows = by_key(origins.member_merge(spark, folder, AS_OF, wh), "member_id")
    one, four = rows["M1"], rows["M4"]
    assert set(rows) == {"M1", "M4"}
    assert (one.record_count, one.claim_count, one.phone, one.address, one.city, one.email) == (3, 2, "3", "Elm 3", None, " A@x.example")
    assert (one.plan_type, one.date_of_birth) == ("PPO", dt.date(1980, 1, 1))
    assert (four.record_count, four.claim_count, four.address, four.city, four.status) == (1, 1, None, "Kish", None)
    assert {r.member_id: r.surviving_id for r in wh.table(origins.SURVIVORS_TABLE).collect()} == {
        "M1": "M1", "M2": "M1", "M3": "M1", "M4": "M4"}
    assert {r.claim_id: (r.member_id, r.member_plan_type) for r in wh.table(FACT_TABLE).collect()} == {
        "C1": ("M1", "PPO"), "C2": ("M1", "PPO"), "C3": ("M4", "PPO"), "C4": ("m1", None), "C5": (None, None)}


def landed(spark, files):
    return spark.createDataFrame(
        [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)],
        "source_file STRING, line_number INT, line STRING")


def test_new_claims_are_scored_without_labels(spark, tmp_path):
    claims = [claim("C1"), claim("C1", day=9), claim("C2", day=9), claim("C3", None, None, None, day=9), claim(None, day=9)]
    folder = write_feeds(spark, tmp_path, claims, [member("M1")], [provider("P1")])
    audits = "audit_id STRING, claim_id STRING, audited_on DATE, finding STRING, is_fraud INT, auditor_note STRING"
    spark.createDataFrame([("A1", "C1", dt.date(2026, 2, 1), "upcoding", 1, "")], audits).write.parquet(f"{folder}/audit_findings.parquet")
    model = fraud.train_at_cutoff(spark, folder, "2026-01-05 00:00:00")
    rows = fraud.new_claims_fraud_scoring(spark, folder, "2026-01-05 00:00:00", AS_OF, model).collect()
    assert {r.claim_id for r in rows} == {"C2", "C3"}
    assert all(0 <= r.fraud_score <= 1 for r in rows) and len({r.model_version for r in rows}) == 1
