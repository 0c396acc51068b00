"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints that differ in at most three bits differ, in each of
at least two of three segments, in at most one bit. Each segment is read as a
word of the perfect binary Golay code (23, 12): every word lies within three
bits of exactly one codeword. A fingerprint's keys for a segment are the
codeword indices of the segment and of its one-bit neighbours, six or seven
at most, so two segments one bit apart always share one of them. Keys of two segments
together select about one fingerprint in sixteen million; what they bring
together is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.graphs import connected_components
from claimlake.llm.worker_memory import forget_others
from claimlake.sources.warehouse import cut_lineage

SEED = 42
MAX_BITS = 3
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each
SMALL_GROUP = 12


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs of bytes other than ASCII white space, with A-Z lowered.
    Repeated shingles count each time; a text with fewer words than a shingle
    is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    while (hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(grams, 65536), repeat(SEED)), np.uint64)).size:
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _linear_table(first_bit: int, bits: int) -> np.ndarray:
    table = np.zeros(1 << bits, np.int32)
    for i in range(bits):
        table[1 << i : 2 << i] = table[: 1 << i] ^ _remainder(1 << (first_bit + i))
    return table


LOW, HIGH = _linear_table(0, 12), _linear_table(12, 11)
ERRORS = np.zeros(2048, np.int32)
for _weight in (1, 2, 3):
    for _bits in combinations(range(23), _weight):
        _error = sum(1 << b for b in _bits)
        ERRORS[LOW[_error & 4095] ^ HIGH[_error >> 12]] = _error


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[LOW[words & 4095] ^ HIGH[words >> 12]]) >> 11


def _segment_keys(fingerprints: np.ndarray, first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Own index of a segment, and all its keys in rows padded with -1."""
    segment = ((fingerprints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int32)
    near = np.concatenate([[0], 1 << np.arange(width)]).astype(np.int32)
    keys = codeword_index(segment[:, None] ^ near)
    own = keys[:, 0].copy()
    keys.sort(axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    keys = -np.sort(-keys, axis=1)
    return own, keys[:, : (keys >= 0).sum(axis=1).max(initial=1)]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fingerprint, home) rows; home marks the key of the fingerprint's own codewords."""
    for batch in batches:
        everything = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(everything), 4096):
            part = everything[at : at + 4096]
            segments = [_segment_keys(part, first, width) for first, width in SEGMENTS]
            for pair, (a, b) in enumerate(combinations(range(3), 2)):
                (own_a, keys_a), (own_b, keys_b) = segments[a], segments[b]
                keys = (keys_a[:, :, None] << 12) + keys_b[:, None, :]
                row, i, j = np.nonzero((keys_a >= 0)[:, :, None] & (keys_b >= 0)[:, None, :])
                keys = keys[row, i, j]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((pair << 24) + keys, pa.int32()),
                        pa.array(part[row].view(np.int64)),
                        pa.array(keys == ((own_a << 12) + own_b)[row]),
                    ],
                    ["key", "fingerprint", "home"],
                )


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members of a group that near links connect: fewer links than members."""
    links, waiting = [], np.unique(members)
    while waiting.size:
        frontier, waiting = [waiting[:1]], waiting[1:]
        while frontier and waiting.size:
            block = frontier.pop()
            for i, hub in enumerate(block):
                near = np.bitwise_count(waiting ^ hub) <= max_bits
                if near.any():
                    found, waiting = waiting[near], waiting[~near]
                    links.append((np.full(found.size, hub), found))
                    frontier.append(found)
                if not waiting.size:
                    break
    return links


def _linker(max_bits: int):
    def close(key: np.ndarray, value: np.ndarray, home: np.ndarray) -> pa.RecordBatch | None:
        """Links within complete groups of equal keys, which stand together."""
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, key.size))
        row_size = np.repeat(sizes, sizes)
        left, right = [], []
        small = (row_size > 1) & (row_size <= SMALL_GROUP)
        key_s, value_s, home_s = key[small], value[small], home[small]
        for step in range(1, SMALL_GROUP):
            same = (key_s[step:] == key_s[:-step]) & (home_s[step:] | home_s[:-step])
            a, b = value_s[:-step][same], value_s[step:][same]
            near = np.bitwise_count(a ^ b) <= max_bits
            left.append(a[near])
            right.append(b[near])
        for g in np.flatnonzero(sizes > SMALL_GROUP):
            for a, b in _spanning_links(value[starts[g] : starts[g] + sizes[g]], max_bits):
                left.append(a)
                right.append(b)
        src, dst = np.concatenate(left), np.concatenate(right)
        return pa.RecordBatch.from_arrays(
            [pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, value, home = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            last = int(np.searchsorted(key, key[-1]))
            value = value.view(np.uint64)
            if last or (held and held[-1][0][-1] != key[-1]):
                yield close(*(np.concatenate([*(h[i] for h in held), x[:last]]) for i, x in enumerate((key, value, home))))
                held = []
            held.append((key[last:], value[last:], home[last:]))
        if held:
            yield close(*(np.concatenate([h[i] for h in held]) for i in range(3)))

    return link


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect every two distinct fingerprints at most ``max_bits`` (3 or fewer) apart.

    ``fingerprints`` has one column of distinct signed 64-bit values. Small
    key groups give all their links; a large one gives a spanning forest, so
    dense groups of near copies never give all their pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keyed = fingerprints.mapInArrow(_keyed, "key int, fingerprint long, home boolean")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(_linker(max_bits), "src long, dst long").distinct()


def simhash_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Rows whose fingerprints are at most ``max_bits`` apart are linked; the
    component is the smallest doc_id that links reach. A null or blank text
    has fingerprint zero and is linked like any other. Repeated rows stay
    repeated; a null doc_id belongs to its component without naming it (the
    component is null if it has no other). Other columns are ignored.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        forget_others()
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    marked = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), hashed(F.col(text)).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(labels, distinct["fingerprint"] == labels["vertex"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    All columns are kept. Repeated rows of one document are reduced to one;
    rows without a doc_id stay, unless they repeat each other.
    """
    groups = simhash_groups(docs, shingle=shingle, max_bits=max_bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
