"""History jobs: dated versions of members and provider networks, point-in-time fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS
from claimlake.operators import history
from claimlake.operators.staging import stage_feed
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed
from claimlake.sources.warehouse import Warehouse, cut_lineage

HISTORY_TABLE = "member_history"
HISTORY_COLUMNS = (
    "member_id STRING, version INT, first_name STRING, last_name STRING, date_of_birth DATE, gender STRING, "
    "address STRING, city STRING, state STRING, zip_code STRING, phone STRING, email STRING, plan_type STRING, "
    "enrollment_date DATE, status STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN"
)
DEFAULT_HISTORY_CUTOFF = "2026-01-01 00:00:00"


def apply_member_changes(wh: Warehouse, new_feed_rows: DataFrame) -> None:
    """Close changed members' current versions and add the new ones in the stored history."""
    extended = history.extend_member_history(wh.table(HISTORY_TABLE), new_feed_rows)
    wh.replace_all(HISTORY_TABLE, cut_lineage(extended))


def member_dimension_history(
    spark: SparkSession, folder: str, cutoff=DEFAULT_HISTORY_CUTOFF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Type 2 history of member attributes, stored and then extended with later changes.

    The history of rows landed up to ``cutoff`` is written first; the rows
    landed after it then close and open versions in the stored table. A given
    ``warehouse`` that has a history goes on from its latest version.
    """
    raw = read_feed(spark, folder, MEMBERS)
    wh = warehouse or Warehouse.create(spark)
    wh.declare(HISTORY_TABLE, HISTORY_COLUMNS)
    # Rows that landed after the latest version opened have changed nothing, or are new.
    latest = wh.table(HISTORY_TABLE).agg(F.max("valid_from")).first()[0]
    limit = F.lit(str(latest or cutoff)).cast("timestamp_ntz")
    if latest is None:
        wh.replace_all(HISTORY_TABLE, history.member_history(raw.where(F.col("landed_at") <= limit)))
    later = raw.where(F.col("landed_at") > limit)
    if not later.isEmpty():
        apply_member_changes(wh, later)
    return wh.table(HISTORY_TABLE)


def provider_network_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each provider's network status."""
    return history.provider_network_history(read_feed(spark, folder, PROVIDERS))


def claims_fact_point_in_time(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims with the member plan and provider network in force on the service date."""
    claims = stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of)
    members = cut_lineage(history.member_history(read_feed(spark, folder, MEMBERS)))
    networks = cut_lineage(history.provider_network_history(read_feed(spark, folder, PROVIDERS)))
    return history.claims_point_in_time(claims, members, networks)
