"""Exact repeats of long byte strings, found by suffix arrays over anchored suffixes.

Positions whose content hash is smallest in a window are anchors. Equal
strings of the searched length hold the same anchor, so only suffixes that
start at anchors need sorting, and only where an anchor's content occurs
twice. Spark sorts the suffixes; adjacent common prefixes and one scan with a
stack give the interval tree of each group. An interval holds suffixes that
agree for its depth; where they also agree to the left far enough, the string
around the anchor is a repeat. Every occurrence takes part, not just neighbours.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.sources.warehouse import cut_lineage

LENGTH = 200
ANCHOR = 64  # bytes of content that an anchor is chosen by
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
PAD = b"\xff"  # in no UTF-8 text


def _sliding(values: np.ndarray, window: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every full window."""
    size = 1
    while size * 2 <= window:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = window - size
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions in a text's bytes, and the hash of the 64 bytes from each.

    Every string of ``length`` bytes holds at least one anchor with its 64
    bytes, at the same places wherever the string occurs.
    """
    if text.size < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, size, power = text.astype(np.uint64) + np.uint64(1), 1, BASE
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        size, power = size * 2, power * power & MASK
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    window = length - ANCHOR + 1
    lowest = _sliding(hashes, window, np.minimum)
    # A position is the lowest of some window if the highest of its windows' minima is its own hash.
    edge = np.zeros(window - 1, np.uint64)
    highest = _sliding(np.concatenate([edge, lowest, edge]), window, np.maximum)
    found = np.flatnonzero(highest == hashes)
    return found, hashes[found]


def _bytes(column: pa.Array, i: int) -> bytes:
    return column[i].as_py() or b""


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [anchors(np.frombuffer(_bytes(part.column(1), i), np.uint8), length) for i in range(part.num_rows)]
                text = np.repeat(np.arange(part.num_rows), [len(p) for p, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([h for _, h in found]).view(np.int64)), part.column(0).take(pa.array(text)),
                     pa.array(np.concatenate([p for p, _ in found]))],
                    ["anchor", "digest", "at"])
    return rows


def _twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose first column, by which they are sorted, has the same value as a neighbour's."""
    held: pa.RecordBatch | None = None
    previous: int | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        both = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        key = both.column(0).to_numpy()
        same = key[1:] == key[:-1]
        repeated = np.concatenate([[previous == key[0]], same]) | np.concatenate([same, [False]])
        yield both.slice(0, len(key) - 1).filter(pa.array(repeated[:-1]))
        held, previous = both.slice(len(key) - 1), int(key[-2]) if len(key) > 1 else previous
    if held is not None and previous == held.column(0)[0].as_py():
        yield held


def _contexts(length: int):
    """(anchor, digest, start, end, right, left): what surrounds each repeated anchor.

    ``left`` runs backwards from the anchor. Where a text has the same
    surroundings twice, all but the first come as finished spans without them.
    """
    reach = length - ANCHOR
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.binary()), ("start", pa.int64()), ("end", pa.int64()),
                        ("right", pa.binary()), ("left", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i in range(batch.num_rows):
                digest, text = batch.column(0)[i].as_py(), _bytes(batch.column(1), i)
                seen: dict[tuple[bytes, bytes], list[int]] = {}
                for entry in batch.column(2)[i].as_py():
                    at = entry["at"]
                    around = text[at : at + length], text[max(0, at - reach) : at][::-1]
                    seen.setdefault(around, [entry["anchor"]]).append(at)
                for (right, left), (anchor, first, *more) in seen.items():
                    if more and len(left) + len(right) >= length:
                        out.extend((anchor, digest, p - len(left), p + len(right), None, None) for p in (first, *more))
                    out.append((anchor, digest, first, None, right, left))
                if len(out) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
    return rows


def _common(a: int, b: int, width: int) -> int:
    """Leading bytes that two numbers of ``width`` bytes share."""
    return width - ((a ^ b).bit_length() + 7) // 8


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every interval of sorted suffixes, given adjacent common prefixes."""
    stack = [(0, 0)]
    for i, depth in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def repeat_extents(rights: list[bytes], lefts: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far left and right of its anchor each suffix is covered by strings of ``length`` that others share.

    ``rights`` are sorted; ``lefts`` run backwards. In each interval of the
    tree, suffixes sorted by what precedes them have their longest left match
    next to them; an interval whose suffixes are preceded by too few common
    bytes is no repeat for them.
    """
    reach = length - ANCHOR
    right = [int.from_bytes(r.ljust(length, PAD)) for r in rights]
    left = [int.from_bytes(x.ljust(reach, PAD)) for x in lefts]
    prefixes = [min(_common(a, b, length), len(r)) for a, b, r in zip(right, right[1:], rights)]
    extents = [(0, 0)] * len(rights)
    for depth, first, last in intervals(prefixes):
        if depth < ANCHOR:
            continue
        order = sorted(range(first, last + 1), key=left.__getitem__)
        shared = [_common(left[a], left[b], reach) for a, b in zip(order, order[1:])]
        for i, before, after in zip(order, [0, *shared], [*shared, 0]):
            back = min(max(before, after), len(lefts[i]))
            if back + depth >= length:
                extents[i] = max(extents[i][0], back), max(extents[i][1], depth)
    return extents


def _spans(length: int):
    """Repeated spans (digest, start, end) from surroundings sorted by anchor, right and left."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[bytes, int, int]] = []
        group: list[list] = []  # distinct surroundings of the current anchor
        current = None

        def close() -> None:
            if len(group) > 1:
                extents = repeat_extents([g[2] for g in group], [g[3] for g in group], length)
                out.extend((g[0], g[1] - back, g[1] + ahead) for g, (back, ahead) in zip(group, extents) if ahead)
            group.clear()

        for batch in batches:
            for anchor, digest, start, end, right, left in zip(*(c.to_pylist() for c in batch.columns)):
                if right is None:
                    out.append((digest, start, end))
                    continue
                if anchor != current:
                    close()
                    current = anchor
                if group and group[-1][2] == right and group[-1][3] == left:
                    # The same surroundings again: all of them repeat, and one stands for them.
                    if len(left) + len(right) >= length:
                        out.append((digest, start - len(left), start + len(right)))
                        if not group[-1][4]:
                            out.append((group[-1][0], group[-1][1] - len(left), group[-1][1] + len(right)))
                            group[-1][4] = True
                    continue
                group.append([digest, start, right, left, False])
            if len(out) > 10_000:
                yield _span_batch(out)
                out.clear()
        close()
        yield _span_batch(out)
    return rows


def _span_batch(spans: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*spans)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["digest", "start", "end"])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _removed(length: int):
    """(digest, n_bytes, n_removed, n_spans, kept_sha256, spans) of each distinct text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                text = _bytes(batch.column(1), i)
                spans = merged([(s["start"], s["end"]) for s in batch.column(3)[i].as_py() or ()])
                if batch.column(2)[i].as_py() > 1 and len(text) >= length:
                    spans = [(0, len(text))]
                kept, at = hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(text[at:start])
                    at = end
                kept.update(text[at:])
                out.append((batch.column(0)[i].as_py(), len(text), sum(e - s for s, e in spans), len(spans),
                            kept.hexdigest(), [{"start": s, "end": e} for s, e in spans]))
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types)],
                ["digest", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return rows


def repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) for every row of ``docs``.

    ``spans`` are the maximal runs of bytes covered by strings of ``length``
    UTF-8 bytes that also start anywhere else, in the same text or another;
    overlaps count. ``kept_sha256`` is the checksum of the other bytes. A null
    text counts as empty; repeated rows are repeats of each other. Other
    columns are ignored.

    Equal texts are looked at once. The distinct texts are kept in a table
    bucketed by checksum until the result is complete, so that positions and
    spans come to them and they never move again.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    spark = docs.sparkSession
    content = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"distinct_texts_{uuid.uuid4().hex}"
    rows.groupBy("digest").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")).write.bucketBy(
        partitions, "digest").saveAsTable(table)
    try:
        texts = spark.table(table)
        found = texts.select("digest", "text").mapInArrow(_anchor_rows(length), "anchor long, digest binary, at long")
        repeated = found.repartition(partitions, "anchor").sortWithinPartitions("anchor").mapInArrow(_twice, found.schema)
        places = repeated.groupBy("digest").agg(F.collect_list(F.struct("anchor", "at")).alias("places"))
        around = texts.join(places.hint("shuffle_hash"), "digest").select("digest", "text", "places").mapInArrow(
            _contexts(length), "anchor long, digest binary, start long, end long, right binary, left binary")
        spans = around.repartition(partitions, "anchor").sortWithinPartitions("anchor", "right", "left").mapInArrow(
            _spans(length), "digest binary, start long, end long")
        covered = spans.groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        results = texts.join(covered.hint("shuffle_hash"), "digest", "left").select(
            "digest", "text", "copies", "spans").mapInArrow(
            _removed(length), "digest binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                              "spans array<struct<start:long,end:long>>")
        return cut_lineage(rows.select("doc_id", "digest").join(results, "digest").drop("digest"))
    finally:
        spark.sql(f"DROP TABLE {table}")
