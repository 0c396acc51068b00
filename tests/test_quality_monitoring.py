"""Quality and monitoring jobs against their SQL statements, plus open-ended properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlake.operators.quality import GateFailure
from claimlake.plans import duckdb_sql as sql
from claimlake.plans import monitoring, quality
from tests.compare import assert_matches, duckdb_rows

CASES = [
    (quality.check_not_empty, sql.CHECK_NOT_EMPTY_SQL, False),
    (quality.check_foreign_keys, sql.CHECK_FOREIGN_KEYS_SQL, False),
    (quality.check_required_columns, sql.CHECK_REQUIRED_COLUMNS_SQL, False),
    (quality.table_profile, sql.TABLE_PROFILE_SQL, False),
    (quality.key_uniqueness, sql.KEY_UNIQUENESS_SQL, False),
    (quality.missing_counts, sql.MISSING_COUNTS_SQL, False),
    (quality.orphan_rows, sql.ORPHAN_ROWS_SQL, False),
    (quality.distinct_orphan_keys, sql.DISTINCT_ORPHAN_KEYS_SQL, False),
    (quality.claim_rejects, sql.CLAIM_REJECTS_SQL, False),
    (quality.member_rejects, sql.MEMBER_REJECTS_SQL, False),
    (quality.provider_rejects, sql.PROVIDER_REJECTS_SQL, False),
    (quality.domain_checks, sql.DOMAIN_CHECKS_SQL, False),
    (monitoring.feed_freshness, sql.FEED_FRESHNESS_SQL, False),
    (monitoring.feed_file_inventory, sql.FEED_FILE_INVENTORY_SQL, False),
    (monitoring.daily_volume, sql.DAILY_VOLUME_SQL, True),
    (monitoring.daily_volume_gaps, sql.DAILY_VOLUME_GAPS_SQL, True),
    (monitoring.load_watermark, sql.LOAD_WATERMARK_SQL, False),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, statement, ordered, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, statement, ordered=ordered)


def test_orphan_sample_is_distinct_orphan_keys(spark, odd_dir):
    sample = quality.orphan_sample(spark, odd_dir).collect()
    _, keys = duckdb_rows(odd_dir, sql.DISTINCT_ORPHAN_KEYS_SQL)
    by_rel = {}
    for rel, key, _ in keys:
        by_rel.setdefault(rel, set()).add(key)
    for rel in ("member", "provider"):
        shown = [r.orphan_key for r in sample if r.relationship == rel]
        assert len(shown) == len(set(shown)) == min(10, len(by_rel.get(rel, ())))
        assert set(shown) <= by_rel.get(rel, set())


def test_fact_preview_rows_come_from_fact(spark, small_dir):
    from claimlake.plans import curated

    preview = monitoring.fact_preview(spark, small_dir)
    assert preview.count() == 10
    fact = curated.claims_fact(spark, small_dir).select(*preview.columns)
    assert preview.subtract(fact).count() == 0


def test_gates_raise_with_every_failure(spark, odd_dir):
    with pytest.raises(GateFailure) as err:
        quality.check_required_columns(spark, odd_dir, gate=True)
    message = str(err.value)
    report = quality.check_required_columns(spark, odd_dir).where(~F.col("passed")).collect()
    assert report and all(f"{r.table_name}.{r.subject}" in message for r in report)
    with pytest.raises(GateFailure, match="patient_id") as err:
        quality.check_foreign_keys(spark, odd_dir, gate=True)
    sample = quality.orphan_sample(spark, odd_dir).collect()
    assert sample and all(f"{r.relationship} absent: {r.orphan_key}" in str(err.value) for r in sample)


def test_watermark_edge_cases(spark):
    from claimlake.operators.monitoring import load_watermark

    meta = spark.createDataFrame(
        [("a", "2020-01-01"), ("a", "2021-01-01"), ("b", None), ("o'x", "2022-02-02"), ("A", "2030-01-01")],
        "job_name string, last_processed_date string",
    ).withColumn("last_processed_date", F.col("last_processed_date").cast("date"))
    got = {j: load_watermark(meta, j).first().last_processed_date for j in ("a", "b", "o'x", "zzz")}
    assert str(got["a"]) == "2021-01-01"
    assert got["b"] is None and got["zzz"] is None
    assert str(got["o'x"]) == "2022-02-02"
