"""Estimate and sampling jobs: cheap distinct counts, percentiles, heavy hitters, audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import CLAIMS
from claimlake.operators import sampling, sketches
from claimlake.operators.staging import stage_feed
from claimlake.plans import inputs
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed


def approx_daily_distinct_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct members served per service day."""
    return sketches.approx_daily_distinct_members(inputs.fact(spark, folder, as_of))


def approx_amount_percentiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated median, 90th and 99th percentile of billed amounts per procedure."""
    return sketches.approx_amount_percentiles(inputs.fact(spark, folder, as_of))


def heavy_hitter_diagnoses(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Diagnosis codes making up at least one percent of claims."""
    return sketches.heavy_hitter_diagnoses(stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of))


def claim_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of days from service to receipt, per landing month."""
    return sketches.claim_lag_distribution(read_feed(spark, folder, CLAIMS))


def audit_sample(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """One percent of approved claims of every provider, drawn at random for audit."""
    return sampling.audit_sample(inputs.fact(spark, folder, as_of), fraction, seed)
