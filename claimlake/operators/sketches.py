"""Cheap estimates for dashboards: distinct counts, percentiles, heavy hitters, lag quantiles.

All are single aggregations with bounded per-group state (HyperLogLog++
registers, Greenwald-Khanna summaries or plain counts), merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import feed_date, is_valid_amount

# Size of the distinct-count sketch as a power of two: errors stay well inside
# 5%, and small counts, which it keeps as a list, come out exact.
DISTINCT_SKETCH_BITS = 14
# Rank accuracy of the percentile summaries: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_daily_distinct_members(fact: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Estimated distinct members per service day.

    Ids are hashed first, because the sketch passes over empty text.
    """
    return fact.where(F.col("service_date").isNotNull() & F.col("member_id").isNotNull()).groupBy(
        "service_date"
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("member_id"), F.lit(sketch_bits))).alias("approx_members"))


def approx_amount_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and estimated median, 90th and 99th percentile of valid amounts per procedure."""
    rows = fact.where(F.col("procedure_code").isNotNull() & is_valid_amount("claim_amount"))
    agg = rows.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("procedure_code", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_diagnoses(claims: DataFrame, share: float = 0.01) -> DataFrame:
    """Diagnosis codes with at least ``share`` of all claims, with their counts.

    Codes are counted with a map-side-combined aggregation; the total (NULL
    codes included) is one number counted before.
    """
    counts = claims.groupBy("diagnosis_code").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("diagnosis_code").isNotNull() & (F.col("approx_count") >= share * claims.count()))


def claim_lag_distribution(claim_feed: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per landing month: rows, and estimated median and 95th percentile of service-to-receipt days."""
    service = feed_date("service_date")
    rows = claim_feed.select(
        F.year("landed_at").alias("landing_year"), F.month("landed_at").alias("landing_month"),
        F.datediff(F.to_date("landed_at"), service).alias("lag"),
    ).where(F.col("lag").isNotNull())
    agg = rows.groupBy("landing_year", "landing_month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("_q")
    )
    return agg.select(
        F.col("landing_year").cast("int"), F.col("landing_month").cast("int"), "n",
        F.col("_q")[0].cast("int").alias("p50_lag"), F.col("_q")[1].cast("int").alias("p95_lag"),
    )
