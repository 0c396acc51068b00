"""Staging and curated tables as queries: typed feeds, fact, dimensions, summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS
from claimlake.operators import marts
from claimlake.operators.staging import stage_feed
from claimlake.plans import inputs
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed
from claimlake.sources.warehouse import Warehouse


def staged_claims(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed claims, one row per claim_id: the latest version received."""
    return stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of)


def staged_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed members, one row per member_id: the latest version received."""
    return stage_feed(read_feed(spark, folder, MEMBERS), MEMBERS, as_of)


def staged_providers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed providers, one row per provider_id: the latest version received."""
    return stage_feed(read_feed(spark, folder, PROVIDERS), PROVIDERS, as_of)


def _published(spark: SparkSession, table: str, df: DataFrame, columns) -> DataFrame:
    wh = Warehouse.create(spark)
    wh.replace_all(table, df)
    return wh.table(table).select(*columns)


def claims_fact(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every staged claim enriched with member plan and age, provider specialty and network.

    Written to curated_claims_fact, partitioned by service year and month,
    and returned as stored.
    """
    return _published(spark, "curated_claims_fact", inputs.fact(spark, folder, as_of), marts.FACT_COLUMNS)


def member_dimension(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current member dimension, replacing all rows of curated_dim_members."""
    return _published(spark, "curated_dim_members", inputs.member_dim(spark, folder, as_of), marts.MEMBER_DIM_COLUMNS)


def provider_dimension(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current provider dimension, replacing all rows of curated_dim_providers."""
    return _published(
        spark, "curated_dim_providers", inputs.provider_dim(spark, folder, as_of), marts.PROVIDER_DIM_COLUMNS)


def claims_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily summary of the claims fact, written to curated_claims_summary by year and month."""
    summary = marts.claims_summary(inputs.fact(spark, folder, as_of), as_of)
    return _published(spark, "curated_claims_summary", summary, marts.SUMMARY_COLUMNS)
