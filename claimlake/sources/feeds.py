"""Read the raw tables a load receives, as Parquet, by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import FeedLayout


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, layout: FeedLayout) -> DataFrame:
    return read_table(spark, folder, layout.feed)
