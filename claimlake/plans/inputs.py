"""Staged inputs shared by the jobs, built from the raw feeds of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS
from claimlake.operators.marts import claims_fact, member_dimension, provider_dimension
from claimlake.operators.staging import stage_feed
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed


def staged(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of),
        stage_feed(read_feed(spark, folder, MEMBERS), MEMBERS, as_of),
        stage_feed(read_feed(spark, folder, PROVIDERS), PROVIDERS, as_of),
    )


def fact(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    claims, members, providers = staged(spark, folder, as_of)
    return claims_fact(claims, members, providers, as_of)


def member_dim(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return member_dimension(stage_feed(read_feed(spark, folder, MEMBERS), MEMBERS, as_of), as_of)


def provider_dim(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return provider_dimension(stage_feed(read_feed(spark, folder, PROVIDERS), PROVIDERS, as_of), as_of)
