"""Monitoring jobs: feed freshness, file inventory, daily volume, preview, watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import CLAIMS, FEEDS, WATERMARK_TABLE
from claimlake.operators import monitoring
from claimlake.operators.staging import stage_feed
from claimlake.plans import inputs
from claimlake.plans.defaults import DEFAULT_AS_OF, DEFAULT_JOB
from claimlake.sources.feeds import read_feed, read_table


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed: latest landing time, line count and latest file."""
    return _union([monitoring.feed_freshness(read_feed(spark, folder, f), f.feed) for f in FEEDS])


def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every received feed file with its lines, keys, repeats and landing span."""
    return _union([monitoring.feed_file_inventory(read_feed(spark, folder, f), f) for f in FEEDS])


def daily_volume(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged claims per service date, in date order."""
    return monitoring.daily_volume(stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of))


def daily_volume_gaps(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged claims per calendar day with empty days as zero, in date order."""
    return monitoring.daily_volume_gaps(stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of))


def fact_preview(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ten rows of the claims fact."""
    return monitoring.fact_preview(inputs.fact(spark, folder, as_of))


def load_watermark(spark: SparkSession, folder: str, job: str = DEFAULT_JOB) -> DataFrame:
    """Last processed date recorded for a load job."""
    return monitoring.load_watermark(read_table(spark, folder, WATERMARK_TABLE), job)
