"""Where the rows of the claims fact come from: feed files and landing times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import lookup_join

LINEAGE = (
    "claim_id STRING, claim_file STRING, claim_landed_at TIMESTAMP_NTZ, member_file STRING, member_landed_at TIMESTAMP_NTZ, "
    "provider_file STRING, provider_landed_at TIMESTAMP_NTZ, superseded_lines BIGINT"
)


def fact_lineage(claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per claim: the file and landing time of its own line and of its member's and provider's.

    All three are lines that staging keeps (``kept_lines``); claims also carry
    ``line_count``, the number of lines received with their id.
    """
    def origin(rows: DataFrame, key: str, party: str) -> DataFrame:
        return rows.select(F.col(key).alias(f"_{party}"), F.col("source_file").alias(f"{party}_file"),
                           F.col("landed_at").alias(f"{party}_landed_at"))

    traced = lookup_join(claims, origin(members, "member_id", "member"), "patient_id", "_member")
    traced = lookup_join(traced, origin(providers, "provider_id", "provider"), "provider_id", "_provider")
    return traced.select(
        "claim_id", F.col("source_file").alias("claim_file"), F.col("landed_at").alias("claim_landed_at"),
        "member_file", "member_landed_at", "provider_file", "provider_landed_at",
        (F.col("line_count") - 1).alias("superseded_lines"))
