"""Stratified random samples with exact per-stratum sizes, without ranking whole strata.

Every item gets a 53-bit hash of (seed, item); a stratum's sample is its
k = ceil(fraction * n) items with the smallest hash (ties by item), which is
a uniformly random k-subset that the seed reproduces. The k-th item is
located by counting items per hash bucket, twice (coarse, then fine inside
the boundary bucket), so only the few items of one fine bucket per stratum
are ever ranked, however large the stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.warehouse import cut_lineage

HASH_BITS = 53
BUCKET_BITS = 10


def seeded_hash(item: Column, seed: int) -> Column:
    """A 53-bit non-negative hash of the item and the seed, independent of partitioning."""
    return F.xxhash64(F.lit(seed), item).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _boundary(counts: DataFrame, stratum: str, bucket: str, need: str) -> DataFrame:
    """Per stratum, the bucket holding the ``need``-th item and how many items precede it."""
    order = Window.partitionBy(stratum).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(order))
    hit = cum.where((F.col("_cum") >= F.col(need)) & (F.col("_cum") - F.col("_c") < F.col(need)))
    return hit.select(stratum, F.col(bucket).alias(f"{bucket}_at"), (F.col("_cum") - F.col("_c")).alias(f"{bucket}_before"))


def stratified_sample(rows: DataFrame, stratum: str, item: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(fraction * n) distinct items from each stratum of n items, all equally likely."""
    shift1 = HASH_BITS - BUCKET_BITS
    shift2 = HASH_BITS - 2 * BUCKET_BITS
    keyed = rows.withColumn("_h", seeded_hash(F.col(item), seed)).withColumns({
        "_b1": F.shiftright("_h", shift1),
        "_b2": F.shiftright("_h", shift2).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)),
    })
    coarse = keyed.groupBy(stratum, "_b1").agg(F.count(F.lit(1)).alias("_c"))
    sizes = coarse.groupBy(stratum).agg(F.sum("_c").alias("_n")).withColumn(
        "_k", F.ceil(F.lit(fraction) * F.col("_n")))
    coarse = coarse.join(sizes, stratum)
    level1 = _boundary(coarse, stratum, "_b1", "_k").join(sizes.select(stratum, "_k"), stratum)
    in_b1 = keyed.join(level1, stratum).where(F.col("_b1") == F.col("_b1_at"))
    fine = in_b1.groupBy(stratum, "_b2").agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"),
                                              F.first("_b1_before").alias("_b1_before"))
    fine = fine.withColumn("_need", F.col("_k") - F.col("_b1_before"))
    level2 = _boundary(fine, stratum, "_b2", "_need")
    cuts = level1.join(level2, stratum).select(
        stratum, "_k", "_b1_at", "_b2_at", (F.col("_b1_before") + F.col("_b2_before")).alias("_before"))
    marked = keyed.join(cuts, stratum)
    below = (F.col("_b1") < F.col("_b1_at")) | ((F.col("_b1") == F.col("_b1_at")) & (F.col("_b2") < F.col("_b2_at")))
    at = (F.col("_b1") == F.col("_b1_at")) & (F.col("_b2") == F.col("_b2_at"))
    edge = marked.where(at).withColumn(
        "_r", F.row_number().over(Window.partitionBy(stratum).orderBy("_h", item)))
    edge = edge.where(F.col("_r") <= F.col("_k") - F.col("_before")).drop("_r")
    drop = ["_h", "_b1", "_b2", "_k", "_b1_at", "_b2_at", "_before"]
    return marked.where(below).drop(*drop).unionByName(edge.drop(*drop))


def audit_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Approved claims drawn per provider for post-payment audit.

    The sample reads its rows several times, so they are worked out once and kept in a checkpoint.
    """
    approved = fact.where(
        (F.col("claim_status") == "approved") & F.col("claim_id").isNotNull() & F.col("provider_id").isNotNull()
    ).select("claim_id", "provider_id", "claim_amount")
    return stratified_sample(cut_lineage(approved), "provider_id", "claim_id", fraction, seed).select(
        "claim_id", "provider_id", "claim_amount"
    )

