"""Warehouse loads: stored results against SQL, reruns, appends, gates and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS
from claimlake.operators import marts
from claimlake.operators.staging import stage_feed
from claimlake.plans import duckdb_sql as sql
from claimlake.plans import loads
from claimlake.sources.feeds import read_feed
from claimlake.sources.warehouse import Warehouse
from tests.compare import _norm, assert_matches

CASES = [
    (loads.claims_staging_load, sql.CLAIMS_STAGING_LOAD_SQL),
    (loads.members_staging_load, sql.MEMBERS_STAGING_LOAD_SQL),
    (loads.providers_staging_load, sql.PROVIDERS_STAGING_LOAD_SQL),
    (loads.staging_freshness, sql.STAGING_FRESHNESS_SQL),
    (loads.curated_load_job, sql.CURATED_LOAD_SQL),
    (loads.load_report_job, sql.LOAD_REPORT_SQL),
    (loads.partition_listing_job, sql.PARTITION_LISTING_SQL),
    (loads.fact_claim_upsert, sql.FACT_CLAIM_UPSERT_SQL),
    (loads.fact_month_reload, sql.FACT_MONTH_RELOAD_SQL),
    (loads.claims_incremental_load_job, sql.CLAIMS_INCREMENTAL_LOAD_SQL),
    (loads.summary_reconciliation_job, sql.SUMMARY_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, statement, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, statement)


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_staging_rerun_append_and_empty(spark, odd_dir):
    wh = Warehouse.create(spark)
    raw = read_feed(spark, odd_dir, CLAIMS)
    first = _rows(loads.staging_load(wh, raw, CLAIMS, "2026-07-01"))
    assert _rows(loads.staging_load(wh, raw, CLAIMS, "2026-07-01")) == first
    assert any(r[6] is None for r in first)
    # Appending a later as_of adds nothing: every key is stored already.
    assert _rows(loads.staging_load(wh, raw, CLAIMS, "2026-08-01", mode="append")) == first
    with pytest.raises(loads.EmptyLoad):
        loads.staging_load(wh, raw.limit(0), CLAIMS, "2026-09-01")
    assert _rows(loads.stored_staging(wh, CLAIMS)) == first
    wh.drop()


def test_append_adds_only_new_keys(spark, small_dir):
    wh = Warehouse.create(spark)
    raw = read_feed(spark, small_dir, CLAIMS)
    early = raw.where(F.col("landed_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    loads.staging_load(wh, early, CLAIMS, "2025-01-01")
    before = {r.claim_id: tuple(_norm(x) for x in r) for r in loads.stored_staging(wh, CLAIMS).collect()}
    after = {r.claim_id: tuple(_norm(x) for x in r) for r in loads.staging_load(wh, raw, CLAIMS, "2026-07-01", mode="append").collect()}
    all_keys = {r.claim_id for r in stage_feed(raw, CLAIMS, "2026-07-01").select("claim_id").collect()}
    assert set(after) == all_keys
    assert all(after[k] == v for k, v in before.items())
    wh.drop()


def _clean_feeds(spark):
    # Small feeds made up for the test: every foreign key resolves and nothing is missing.
    ts = "2026-01-05 10:00:00"
    claims = spark.createDataFrame([
        ("C1", "M1", "P1", "A1", "99213", "10.50", "2026-01-02", "approved", "c.csv", ts),
        ("C2", "M2", "P1", "A2", "99214", "20.25", "2026-01-03", "pending", "c.csv", ts),
    ], "claim_id string, patient_id string, provider_id string, diagnosis_code string, procedure_code string, "
       "amount string, service_date string, claim_status string, source_file string, landed_at string")
    members = spark.createDataFrame([
        (f"M{i}", "Ann", "Lee", "1980-01-01", "F", "1 Main", "Town", "ST", "00501", None, None, "PPO",
         "2020-01-01", "active", "m.csv", ts) for i in (1, 2)
    ], "member_id string, first_name string, last_name string, date_of_birth string, gender string, "
       "address string, city string, state string, zip_code string, phone string, email string, "
       "plan_type string, enrollment_date string, status string, source_file string, landed_at string")
    providers = spark.createDataFrame([
        ("P1", "1234567890", "Dr. A", "Cardiology", "Individual", "2 Main", "Town", "ST", "00501", None, None,
         "in-network", "2001-07-01", "p.csv", ts)
    ], "provider_id string, npi string, provider_name string, specialty string, provider_type string, "
       "address string, city string, state string, zip_code string, phone string, email string, "
       "network_status string, credential_date string, source_file string, landed_at string")
    def stamped(df):
        return df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))

    return stamped(claims), stamped(members), stamped(providers)


def test_curated_load_publishes_only_when_gates_pass(spark, odd_dir):
    claims, members, providers = _clean_feeds(spark)
    wh = Warehouse.create(spark)
    for raw, layout in ((claims, CLAIMS), (members, MEMBERS), (providers, PROVIDERS)):
        loads.staging_load(wh, raw, layout, "2026-02-01")
    report, staging_profile, curated_profile = loads.curated_load(wh, "2026-02-01")
    assert report.count() == 17 and report.where(~F.col("passed")).count() == 0
    assert curated_profile is not None and staging_profile.count() > 0
    assert wh.table("curated_claims_fact").count() == 2
    assert wh.table("curated_claims_summary").count() == 2
    published = _rows(wh.table("curated_claims_fact"))
    # A dirty staging load fails the gates and leaves every curated table unchanged.
    for layout in (CLAIMS, MEMBERS, PROVIDERS):
        loads.staging_load(wh, read_feed(spark, odd_dir, layout), layout, "2026-03-01")
    report, _, curated_profile = loads.curated_load(wh, "2026-03-01")
    assert curated_profile is None and report.where(~F.col("passed")).count() > 0
    assert _rows(wh.table("curated_claims_fact")) == published
    wh.drop()


def test_upsert_rerun_and_month_move(spark, small_dir):
    wh = Warehouse.create(spark)
    raw = read_feed(spark, small_dir, CLAIMS)
    members = stage_feed(read_feed(spark, small_dir, MEMBERS), MEMBERS, "2026-07-01")
    providers = stage_feed(read_feed(spark, small_dir, PROVIDERS), PROVIDERS, "2026-07-01")
    fact = marts.claims_fact(stage_feed(raw, CLAIMS, "2026-07-01"), members, providers, "2026-07-01")
    wh.replace_all("curated_claims_fact", fact)
    before = _rows(wh.table("curated_claims_fact"))
    one = fact.where(F.col("service_year") == 2025).limit(1)
    moved = one.withColumns({"service_year": F.lit(2024), "service_month": F.lit(2),
                             "service_date": F.lit("2024-02-10").cast("date")})
    loads.merge_fact(wh, moved)
    after = wh.table("curated_claims_fact")
    cid = moved.first().claim_id
    assert after.where(F.col("claim_id") == cid).select("service_year").collect()[0][0] == 2024
    assert after.count() == len(before)
    loads.merge_fact(wh, moved)
    assert after.count() == len(before)
    wh.drop()


def test_incremental_rerun_writes_nothing(spark, small_dir):
    wh = Warehouse.create(spark)
    raw = read_feed(spark, small_dir, CLAIMS)
    from claimlake.sources.feeds import read_table

    wh.replace_all("etl_metadata", read_table(spark, small_dir, "etl_metadata"))
    first = loads.incremental_claims_load(wh, raw, "2026-07-01")
    assert first.count() > 0
    again = loads.incremental_claims_load(wh, raw, "2026-07-01")
    assert again.count() == 0
    marks = wh.table("etl_metadata").where(F.col("job_name") == "claims_etl").collect()
    assert len(marks) == 1 and str(marks[0].last_processed_date) == "2026-07-01"
    source = read_table(spark, small_dir, "etl_metadata")
    others = source.where(F.col("job_name") != "claims_etl").count()
    assert wh.table("etl_metadata").count() == others + 1
    wh.drop()


def test_reconciliation_flags_disagreement(spark):
    from claimlake.operators.monitoring import summary_reconciliation

    # Rows made up for the test: one agreeing day, one off by a claim, one missing from each side.
    fact = spark.createDataFrame(
        [("2026-01-01", 1.0), ("2026-01-01", 2.0), ("2026-01-02", 5.0), ("2026-01-03", None)],
        "service_date string, claim_amount double").withColumn("service_date", F.col("service_date").cast("date"))
    summary = spark.createDataFrame(
        [("2026-01-01", 2, 3.0), ("2026-01-02", 2, 5.0), ("2026-01-04", 1, 9.0)],
        "summary_date string, total_claims int, total_amount double").withColumn(
        "summary_date", F.col("summary_date").cast("date"))
    got = {str(r.summary_date): r for r in summary_reconciliation(fact, summary).collect()}
    assert got["2026-01-01"].matches
    assert not got["2026-01-02"].matches
    assert not got["2026-01-03"].matches and got["2026-01-03"].summary_claims == 0
    assert got["2026-01-03"].fact_amount is None and got["2026-01-04"].fact_claims == 0


def test_curated_rerun_changes_nothing(spark):
    claims, members, providers = _clean_feeds(spark)
    wh = Warehouse.create(spark)
    for raw, layout in ((claims, CLAIMS), (members, MEMBERS), (providers, PROVIDERS)):
        loads.staging_load(wh, raw, layout, "2026-02-01")
    loads.curated_load(wh, "2026-02-01")
    tables = ("curated_claims_fact", "curated_dim_members", "curated_dim_providers", "curated_claims_summary")
    first = {t: _rows(wh.table(t)) for t in tables}
    for raw, layout in ((claims, CLAIMS), (members, MEMBERS), (providers, PROVIDERS)):
        loads.staging_load(wh, raw, layout, "2026-02-01")
    loads.curated_load(wh, "2026-02-01")
    assert {t: _rows(wh.table(t)) for t in tables} == first
    wh.drop()


def test_merge_reads_only_touched_partitions(spark):
    # Fact rows made up for the test: three service months.
    wh = Warehouse.create(spark)
    rows = [(f"C{i}", 2025, m) for i, m in enumerate([1, 1, 2, 3, 3, 3])]
    fact = spark.createDataFrame(rows, "claim_id string, service_year int, service_month int")
    for c in marts.FACT_COLUMNS:
        if c not in fact.columns:
            fact = fact.withColumn(c, F.lit(None))
    wh.replace_all("curated_claims_fact", fact.select(*[F.col(c) for c in marts.FACT_COLUMNS]))
    held = wh.partitions_holding("curated_claims_fact", [(2025, 3)])
    assert held.count() == 3
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "service_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    wh.drop()
