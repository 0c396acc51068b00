"""Compress vectors to one codebook index for each of their parts.

Components are integers, so each dimension has few distinct values. For these
a batch tabulates the squared differences to all codebook entries once; the
distance of a part is then a sum of rows gathered from its dimensions' tables.
Codebooks are bounded and are the only thing that reaches Spark's driver: a
batch sends on one sum for each entry, never its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.worker_memory import forget_others

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
ROWS_AT_ONCE = 4096
LARGEST = 2.0**52  # integers beyond this count as this
SMALL = 2**24  # below it, distances fit 64-bit integers; others take Python's own
LONGEST_ERROR = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """For each part, its entries as rows of integers; all vectors have ``length`` components."""

    length: int
    parts: list[np.ndarray]

    def listed(self) -> str:
        """All integers by part, entry and position, joined by commas."""
        return ",".join(str(x) for part in self.parts for entry in part for x in entry)


def _finite(vector: str) -> F.Column:
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & known, F.lit(False))


def _integers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component, as Python integers if any is large."""
    scaled = np.clip(np.floor(np.clip(vectors, -LARGEST, LARGEST) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return scaled if np.abs(scaled).max(initial=0) < SMALL else scaled.astype(object)


def _parts(integers: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(integers, parts, axis=1)


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row (ties to the lower index) and its squared distance."""
    if part.dtype != entries.dtype:
        part, entries = part.astype(object), entries.astype(object)
    distances = np.zeros((len(part), len(entries)), part.dtype)
    for values, own in zip(part.T, entries.T):
        dictionary, codes = np.unique(values, return_inverse=True)
        table = (dictionary[:, None] - own[None, :]) ** 2
        distances += table[codes]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(part)), best]


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as a matrix."""
    forget_others()
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            vectors = rows.column(column)
            yield rows, _integers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Rows that take part, with ``_vector`` as doubles, and the first ENTRIES of their vectors by id.

    Left out are vectors that are null or empty, hold null or non-finite
    components, or have another length than the one with the smallest id.
    """
    kept = vectors.withColumn("_vector", F.col(vector).cast("array<double>")).where(_finite("_vector"))
    order = [F.col(vec_id).asc_nulls_last(), F.col("_vector")]
    first = kept.select(vec_id, "_vector").orderBy(*order).limit(1).collect()
    if not first:
        return kept, np.zeros((0, 0), np.int64)
    kept = kept.where(F.size("_vector") == len(first[0]["_vector"]))
    start = kept.select(vec_id, "_vector").orderBy(*order).limit(ENTRIES).collect()
    return kept, _integers(np.array([r["_vector"] for r in start], np.float64))


def fit(kept: DataFrame, start: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that begin as the parts of ``start`` and move to the means of what is nearest to them.

    Means are rounded down; an entry that is nearest to nothing stays.
    """
    books = Codebooks(start.shape[1], _parts(start, parts))
    for _ in range(rounds if len(start) else 0):

        def sums(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(p.shape, object) for p in books.parts]
            counts = [np.zeros(len(p), np.int64) for p in books.parts]
            for _, integers in _blocks(batches, 0):
                for i, part in enumerate(_parts(integers, len(books.parts))):
                    nearest, _ = nearest_entries(part, books.parts[i])
                    own = np.zeros(books.parts[i].shape, part.dtype)
                    np.add.at(own, nearest, part)
                    totals[i] += own
                    counts[i] += np.bincount(nearest, minlength=len(own))
            rows = [(i, int(e), int(n[e]), [str(x) for x in totals[i][e]])
                    for i, n in enumerate(counts) for e in np.flatnonzero(n)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("part", "entry", "n", "total"), r)) for r in rows],
                pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.string()))]))

        partial = kept.select("_vector").mapInArrow(sums, "part int, entry int, n long, total array<string>")
        each = partial.select("part", "entry", "n", F.posexplode("total").alias("position", "x"))
        # One row for each component of a codebook.
        means = each.groupBy("part", "entry", "position").agg(
            F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).collect()
        moved = [p.astype(object) for p in books.parts]
        for r in means:
            moved[r["part"]][r["entry"], r["position"]] = int(r["total"]) // r["n"]
        small = all(abs(x) < SMALL for p in moved for x in p.flat)
        books = Codebooks(books.length, [p.astype(np.int64) if small else p for p in moved])
    return books


def encode(kept: DataFrame, books: Codebooks) -> DataFrame:
    """``kept`` without ``_vector``, with ``code`` (two hex digits for each part) and ``error``.

    The error is the sum of squared distances to the chosen entries, at most
    the largest BIGINT. Columns of these names are replaced.
    """
    rows = kept.drop("code", "error")
    others = [c for c in rows.columns if c != "_vector"]
    schema = rows.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, integers in _blocks(batches, len(others)):
            found = [nearest_entries(part, entries) for part, entries in zip(_parts(integers, len(books.parts)), books.parts)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            errors = sum(distance for _, distance in found)
            if errors.dtype == object:
                errors = np.minimum(errors, LONGEST_ERROR).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                [*others, "code", "error"])

    return rows.select(*others, "_vector").mapInArrow(assign, schema)


def compress(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks]:
    """``vectors`` with code and error in place of the vector, and the codebooks that decode them.

    Vectors that are null or empty, hold null or non-finite components or
    differ in length from the one with the smallest id are left out. Repeated
    rows count and stay as often as they occur; an empty table gives no rows
    and empty codebooks. A length that ``parts`` does not divide gives the
    first parts one component more.
    """
    kept, start = usable_vectors(vectors, vec_id, vector)
    books = fit(kept.select("_vector"), start, parts, rounds)
    return encode(kept.drop(vector), books), books
