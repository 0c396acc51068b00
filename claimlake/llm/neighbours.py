"""Approximate nearest neighbours by counting hash collisions in query-centred windows.

Every vector is projected on many random lines, one sorted array for each. A
query looks at a window around its own projection in every array and widens
all windows step by step, which has the effect of hashing anew with wider
buckets. A vector inside enough windows is verified by its exact cosine; the
search ends when enough have been verified.

Queries and vectors meet in blocks: each task keeps the arrays of its own
vectors and answers one block of queries after another, so the work is spread
by vectors and neither side is ever whole in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 96
SHARE_OF_WINDOWS = 0.6
FIRST_WIDTH = 0.5
WIDER = 1.25
VERIFIED = 1200  # in each block of vectors, before a search ends
QUERIES_IN_BLOCK = 4096
VECTORS_IN_BLOCK = 8192
SEED = 11


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class SortedProjections:
    """A block of vectors with one sorted array of projections for each random line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = SEED):
        self.ids, self.unit = ids, _unit(vectors)
        width = vectors.shape[1]
        self.lines = np.random.default_rng(seed).standard_normal((width, LINES))
        projected = self.unit @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=0)

    def search(self, query_id: int, unit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, the query's own id left out."""
        centre = unit @ self.lines
        goal = min(len(self.ids), max(VERIFIED, 4 * k + 1))
        width, counts = FIRST_WIDTH, np.zeros(len(self.ids), np.int32)
        low = high = np.array([np.searchsorted(self.sorted[:, i], centre[i]) for i in range(LINES)])
        while True:
            wider_low = np.array([np.searchsorted(self.sorted[:, i], centre[i] - width) for i in range(LINES)])
            wider_high = np.array([np.searchsorted(self.sorted[:, i], centre[i] + width, "right") for i in range(LINES)])
            # Only what the windows have gained is counted.
            gained = [self.order[a:b, i] for i in range(LINES)
                      for a, b in ((wider_low[i], low[i]), (high[i], wider_high[i])) if a < b]
            if gained:
                counts += np.bincount(np.concatenate(gained), minlength=len(counts)).astype(np.int32)
            low, high = wider_low, wider_high
            close = np.flatnonzero(counts >= SHARE_OF_WINDOWS * LINES)
            if close.size >= goal:
                break
            width *= WIDER
        close = close[self.ids[close] != query_id]
        cosines = self.unit[close] @ unit
        best = np.lexsort((self.ids[close], -cosines))[: 2 * k]
        return self.ids[close[best]], cosines[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` found for every row of ``queries``.

    Nearness is the cosine in double precision, ties go to the smaller id, and
    a vector is no neighbour of a query with the same id. Vectors that are
    null, zero or hold null or non-finite components take no part, nor those
    without an id or of another length than the query. Repeated ids count
    once. Other columns are ignored.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
            usable("vector") & F.col("vec_id").isNotNull())

    asked, given = clean(queries).dropDuplicates(["vec_id"]), clean(vectors)
    # Blocks are numbered by hash; each pair of a query block and a vector block is answered once.
    query_blocks = max(1, -(-asked.count() // QUERIES_IN_BLOCK))
    vector_blocks = max(1, -(-given.count() // VECTORS_IN_BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = asked.withColumn("q", block(query_blocks)).withColumn(
        "v", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))
    right = given.withColumn("v", block(vector_blocks)).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def answer(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for length, own in queries.groupby(queries["vector"].map(len)):
            same = vectors[vectors["vector"].map(len) == length].drop_duplicates("vec_id")
            if same.empty:
                continue
            index = SortedProjections(same["vec_id"].to_numpy(), np.stack(same["vector"]))
            for query_id, unit in zip(own["vec_id"], _unit(np.stack(own["vector"]))):
                ids, scores = index.search(query_id, unit, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    pairs = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(
        answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
