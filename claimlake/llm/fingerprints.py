"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once; the top bits choose its bin and each bin keeps
its smallest hash. An empty bin borrows from a filled one that a fixed hash
sequence of its own leads to (optimal densification), and a bin stores only
four bits: one hexadecimal digit.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

SHINGLE = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
CHANCE = 1 / 16  # that two unrelated digits agree
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# Odd multipliers with no simple relation to each other, one for each place in a shingle.
ODD = _mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
ORDINALS = np.arange(BINS, dtype=np.uint64) * ODD[1]
# Row t leads each bin to the bin it asks at its t-th attempt.
PROBES = (_mixed(np.arange(1, 64 * BINS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> str:
    """512 hexadecimal digits for a text's set of word shingles; equal texts have equal ones.

    Words are runs of bytes other than ASCII white space, A-Z lowered. A text
    with fewer words than a shingle is one shingle; a null text counts as empty.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    size = max(1, min(shingle, len(words)))
    if not words:
        hashes = np.zeros(1, np.uint64)
    grams = hashes[: len(hashes) - size + 1] * ODD[0]
    for i in range(1, size):
        grams = grams + hashes[i : len(hashes) - size + 1 + i] * ODD[i]
    grams = _mixed(grams)
    bins = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    where = (grams >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    np.minimum.at(bins, where, grams)
    filled = np.zeros(BINS, bool)
    filled[where] = True
    empty = np.flatnonzero(~filled)
    for probe in PROBES:
        if not empty.size:
            break
        asked = probe[empty]
        found = filled[asked]
        bins[empty[found]] = bins[asked[found]]
        empty = empty[~found]
    if empty.size:  # few bins are filled: go on from the next filled bin in turn
        have = np.flatnonzero(filled)
        bins[empty] = bins[have[PROBES[0][empty] % have.size]]
    # Mixed with the bin's number, one value lent to many bins gives each its own digit.
    return DIGITS[(_mixed(bins + ORDINALS) >> np.uint64(60)).astype(np.int64)].tobytes().decode()


def similarity(a: str, b: str) -> float:
    """Estimated Jaccard likeness (0 to 1) of two fingerprints' shingle sets.

    Unrelated digits agree once in sixteen times, which is taken off.
    """
    same = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    return float(max(0.0, (same - CHANCE) / (1 - CHANCE)))


@F.pandas_udf(StringType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def similarity_column(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype="float64")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, fingerprint) for every row; a null text becomes empty. Other columns are ignored."""
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return whole.withColumn("fingerprint", fingerprint_column("text"))


def with_next(rows: DataFrame, carried: list[str], order: str = "doc_id", tie: str = "text") -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that follows by descending ``order``; the first follows the last.

    Nulls come last, equal values by ``tie``. Rows are dealt by ranges of
    ``order``, so text moves once and no task sees all rows; the first row of
    each range is lent to the range before it.
    """
    spark = rows.sparkSession
    lowest = F.lit(-(1 << 63))
    at = F.coalesce(F.col(order), lowest)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx(at, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    edges = np.unique(np.array(cuts or [], np.int64))
    ranged = F.pandas_udf(lambda x: pd.Series(np.searchsorted(edges, x.to_numpy(), side="right")), "int")
    heads = rows.select(at.alias("at")).withColumn("range", ranged("at")).groupBy("range").agg(F.max("at").alias("at"))
    # One number for each range.
    first = [(r["range"], r["at"]) for r in heads.orderBy(F.desc("range")).collect()]
    lent = {following: here for (here, _), (_, following) in zip(first, [*first[1:], *first[:1]])}
    dealt = rows.withColumn("_range", ranged(at)).withColumn("_lent", F.lit(False))
    if lent:
        ids = [i for i in lent if i != -(1 << 63)]
        wanted = F.col(order).isin(ids) if len(ids) == len(lent) else F.col(order).isin(ids) | F.col(order).isNull()
        to = F.create_map(*(F.lit(x) for pair in lent.items() for x in pair))
        dealt = dealt.unionByName(rows.where(wanted).withColumn("_range", to[at]).withColumn("_lent", F.lit(True)))
    following = Window.partitionBy("_range").orderBy("_lent", F.col(order).desc_nulls_last(), tie)
    led = dealt.select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in carried))
    return led.where(~F.col("_lent")).drop("_range", "_lent")
