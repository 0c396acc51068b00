"""Plan shape: built-in expressions only, no Cartesian products, pruned scans, one scan per table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS
from claimlake.operators import marts, quality
from claimlake.operators.staging import stage_feed
from claimlake.plans import analytics, curated, estimates, monitoring
from claimlake.plans import quality as quality_jobs
from claimlake.sources.feeds import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    quality_jobs.check_foreign_keys, quality_jobs.check_required_columns, quality_jobs.key_uniqueness,
    monitoring.daily_volume_gaps, analytics.monthly_plan_costs, analytics.eligibility_exceptions,
    analytics.provider_daily_volume_spikes, estimates.audit_sample,
])
def test_no_python_or_cartesian(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_fact_broadcasts_checked_dimensions(spark, small_dir):
    from claimlake.plans import inputs

    plan = _plan(inputs.fact(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_lag_distribution_reads_two_columns(spark, small_dir):
    plan = _plan(estimates.claim_lag_distribution(spark, small_dir))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "service_date" in read and "landed_at" in read
    assert "claim_id" not in read and "amount" not in read


def test_profile_scans_each_table_once(spark, small_dir):
    staged = stage_feed(read_feed(spark, small_dir, CLAIMS), CLAIMS, "2026-07-01")
    plan = _plan(quality.table_profile(staged, "stg_claims"))
    assert plan.count("FileScan parquet") == 1


def test_summary_reads_fact_once(spark, small_dir):
    from claimlake.plans import inputs

    plan = _plan(marts.claims_summary(inputs.fact(spark, small_dir), "2026-07-01"))
    assert plan.count("claim_feed.parquet") == 1
    assert curated is not None


def test_partitioned_writes_rebalance_on_partition_columns(spark):
    from claimlake.sources.warehouse import Warehouse

    wh = Warehouse.create(spark)
    rows = spark.createDataFrame([("C1", 2025, 1)], "claim_id string, service_year int, service_month int")
    for c in marts.FACT_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None))
    shaped = wh._shaped("curated_claims_fact", rows.select(*marts.FACT_COLUMNS))
    logical = shaped._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in logical and "service_year" in logical
    wh.drop()
