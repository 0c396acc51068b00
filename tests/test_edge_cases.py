"""Edge cases of reports and the summary on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS
from claimlake.operators import marts, monitoring, quality
from claimlake.operators.staging import stage_feed


def _claims(spark, rows):
    """Staged-claim rows: (claim_id, patient_id, provider_id, dx, px, amount, service_date, status)."""
    df = spark.createDataFrame(rows, "claim_id string, patient_id string, provider_id string, diagnosis_code string, "
                                     "procedure_code string, amount double, service_date string, claim_status string")
    return df.withColumn("service_date", F.col("service_date").cast("date")).withColumn(
        "load_date", F.lit("2026-07-01").cast("date"))


def test_missing_means_null_or_float_nan(spark):
    df = spark.createDataFrame([(float("nan"), "NaN", None), (1.0, None, "2020-01-01"), (None, "x", None)],
                               "a double, b string, c string").withColumn("c", F.col("c").cast("date"))
    report = {r.subject: r.violations for r in quality.required_report({"t": (df, ["a", "b", "c"])}).collect()}
    assert report == {"a": 2, "b": 1, "c": 2}


def test_null_keys_count_as_one_value(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 4)], "k string, v int")
    row = quality.table_profile(df, "t").where("column_name = 'k'").first()
    assert (row.record_count, row.distinct_keys, row.duplicate_rows, row.missing_count) == (4, 3, 1, 2)


def test_gaps_filled_with_zero_in_date_order(spark):
    claims = _claims(spark, [("C1", "M", "P", "A", "1", 1.0, "2026-01-01", "approved"),
                             ("C2", "M", "P", "A", "1", 1.0, "2026-01-03", "approved"),
                             ("C3", "M", "P", "A", "1", 1.0, None, "approved")])
    plain = [(str(r.service_date), r.claim_count) for r in monitoring.daily_volume(claims).collect()]
    assert plain == [("2026-01-01", 1), ("2026-01-03", 1), ("None", 1)]
    gaps = [(r.service_date, r.claim_count) for r in monitoring.daily_volume_gaps(claims).collect()]
    assert gaps == [(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 2), 0), (dt.date(2026, 1, 3), 1)]


def test_summary_counts_statuses_and_breaks_code_ties_low(spark):
    rows = [("C1", "M1", "P1", "b", "1", 10.0, "2026-01-01", "approved"),
            ("C2", "M2", "P1", "a", "1", float("nan"), "2026-01-01", "pending"),
            ("C3", "M2", "P2", "c", "2", None, "2026-01-01", "denied"),
            ("C4", None, None, None, "2", 5.0, "2026-01-01", "Approved"),
            ("C5", "M3", "P3", None, None, 1.0, "2026-01-02", None)]
    claims = _claims(spark, rows)
    empty = spark.createDataFrame([], "member_id string, plan_type string, date_of_birth date")
    providers = spark.createDataFrame([], "provider_id string, specialty string, network_status string")
    fact = marts.claims_fact(claims, empty, providers, "2026-07-01 00:00:00")
    got = {r.summary_date: r for r in marts.claims_summary(fact, "2026-07-01 00:00:00").collect()}
    day = got[dt.date(2026, 1, 1)]
    assert (day.total_claims, day.approved_claims, day.pending_claims) == (4, 1, 1)
    assert (day.total_amount, day.avg_claim_amount) == (15.0, 7.5)
    assert (day.unique_members, day.unique_providers) == (2, 2)
    assert (day.top_diagnosis_code, day.top_procedure_code) == ("a", "1")
    other = got[dt.date(2026, 1, 2)]
    assert other.top_diagnosis_code is None and other.top_procedure_code is None


def test_empty_feed_fails_the_gate_and_profiles_to_null_shares(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in CLAIMS.columns) + ", source_file string, "
                                    "landed_at timestamp_ntz")
    staged = stage_feed(raw, CLAIMS, "2026-07-01")
    report = quality.not_empty_report({"stg_claims": staged})
    with pytest.raises(quality.GateFailure):
        quality.enforce(report)
    profile = quality.table_profile(staged, "stg_claims").collect()
    assert profile and all(r.record_count == 0 and r.missing_pct is None for r in profile)
