"""Operational queries: freshness, file inventory, daily volume and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import money_sum
from claimlake.layouts import FeedLayout


def feed_freshness(raw: DataFrame, table_name: str) -> DataFrame:
    """Latest landing time, all rows, and the file of the latest line (greatest name on ties)."""
    return raw.agg(
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("record_count"),
        F.max(F.struct("landed_at", "source_file")).alias("_last"),
    ).select(F.lit(table_name).alias("table_name"), "last_landed_at", "record_count",
             F.col("_last.source_file").alias("last_file"))


def feed_file_inventory(raw: DataFrame, layout: FeedLayout) -> DataFrame:
    """Per received file: lines, distinct keys (NULL as a value), repeated lines, landing span."""
    stats = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.struct(F.col(layout.key))).alias("distinct_keys"),
        F.count_distinct(F.struct(*[F.col(c) for c in raw.columns])).alias("_distinct_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return stats.select(
        F.lit(layout.feed).alias("table_name"), "source_file", "line_count", "distinct_keys",
        (F.col("line_count") - F.col("_distinct_lines")).alias("repeated_lines"),
        "first_landed_at", "last_landed_at",
    )


def daily_volume(claims: DataFrame) -> DataFrame:
    """Claims per service date, NULL date as its own row, in date order with NULL last."""
    return (
        claims.groupBy("service_date").agg(F.count(F.lit(1)).alias("claim_count"))
        .orderBy(F.col("service_date").asc_nulls_last())
    )


def daily_volume_gaps(claims: DataFrame) -> DataFrame:
    """Claims per calendar day over the whole service range, with days without claims as 0.

    The calendar is generated from the range (one row per day, not per claim)
    and joined to the per-day counts, both small.
    """
    dated = claims.where(F.col("service_date").isNotNull())
    counts = dated.groupBy("service_date").agg(F.count(F.lit(1)).alias("_n"))
    calendar = counts.agg(F.min("service_date").alias("_lo"), F.max("service_date").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("service_date")
    )
    return (
        calendar.join(counts, "service_date", "left")
        .select("service_date", F.coalesce("_n", F.lit(0)).cast("long").alias("claim_count"))
        .orderBy("service_date")
    )


def fact_preview(fact: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` fact rows (the first by claim id, for repeatability)."""
    return (
        fact.select("claim_id", "member_age_at_service", "claim_amount", "provider_specialty", "service_date")
        .orderBy(F.col("claim_id").asc_nulls_last())
        .limit(n)
    )


def load_watermark(metadata: DataFrame, job: str) -> DataFrame:
    """Greatest non-NULL last_processed_date of rows named exactly ``job``; NULL when none."""
    return (
        metadata.where(F.col("job_name") == F.lit(job))
        .agg(F.max("last_processed_date").alias("last_processed_date"))
        .select(F.lit(job).alias("job_name"), "last_processed_date")
    )


def summary_reconciliation(fact: DataFrame, summary: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Day by day, the summary's claims and money against the fact's own totals.

    A day present on one side only shows 0 claims and a NULL amount for the
    other; ``matches`` needs equal counts and amounts both NULL or within
    ``tolerance``.
    """
    per_day = fact.where(F.col("service_date").isNotNull()).groupBy(
        F.col("service_date").alias("summary_date")
    ).agg(F.count(F.lit(1)).alias("fact_claims"), money_sum("claim_amount").alias("fact_amount"))
    stored = summary.select(
        "summary_date", F.col("total_claims").cast("long").alias("summary_claims"),
        F.col("total_amount").alias("summary_amount"))
    both = per_day.join(stored, "summary_date", "full_outer")
    fact_claims = F.coalesce("fact_claims", F.lit(0)).cast("long")
    summary_claims = F.coalesce("summary_claims", F.lit(0)).cast("long")
    amounts_agree = (F.col("fact_amount").isNull() & F.col("summary_amount").isNull()) | F.coalesce(
        F.abs(F.col("fact_amount") - F.col("summary_amount")) < F.lit(tolerance), F.lit(False))
    return both.select(
        "summary_date", fact_claims.alias("fact_claims"), summary_claims.alias("summary_claims"),
        "fact_amount", "summary_amount", ((fact_claims == summary_claims) & amounts_agree).alias("matches"),
    )
