"""Packing token pieces into training sequences by planning on lengths.

The best-fit plan looks only at how many pieces there are of each length, so
it is as small for a trillion documents as for a thousand. Pieces are ranked
within their length by Spark, and each rank has its place in the plan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.worker_memory import remembered
from claimlake.sources.warehouse import cut_lineage

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_BYTES = 128 << 20
TEXT_BYTES = 4 << 20  # of texts that are tokenized at once, as they come on average
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
RANK_BITS = 48
BLOCKS = 1024
WORD_END = "</w>"  # closes the last token of every word
WORDS_AT_ONCE = 256
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A mark after a letter. Other capitals stay out: the dot of a lower-cased ``İ`` would join the marks.
WORD_THEN_MARK = rf"([\p{{Ll}}\p{{Lo}}A-ZÀ-ÖØ-Þ])([{re.escape(MARKS)}])"


@dataclass
class ChunkTokens:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never joins across it, so a text's
    ids are those of its parts between spaces and line breaks. Nor does it join
    a word and the marks after it. Each distinct part is tokenized once while it is remembered. What looks like a special
    token, such as ``<|endoftext|>``, is ordinary text.
    """

    path: str
    known: dict[str, bytes] = field(default_factory=dict)
    held: int = 0

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.encode_special_tokens = True
        # Latin words in lower case need no normalizing, and only spaces part them.
        self.latin = Tokenizer(self.tokenizer.model)
        self.latin.normalizer = normalizers.Sequence([])
        self.latin.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; texts are few enough for all their words to be held at once."""
        # The tokenizer lower-cases; doing so for a whole text lets its words share an entry.
        plain = [(t.lower() if t.isascii() else t).replace("\n", " ") for t in (t or "" for t in texts)]
        apart = pc.replace_substring_regex(pa.array(plain, pa.large_string()), WORD_THEN_MARK, r"\1 \2")
        split = pc.split_pattern(apart, " ")
        parts = split.flatten().dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.held > CACHED_BYTES:
            self.known, self.held = {}, 0
        self._learn([p for p in distinct if p not in self.known])
        ids = pa.array([self.known[p] for p in distinct], pa.large_binary()).take(parts.indices)
        edges = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        found = memoryview(ids.buffers()[2] or b"")
        for start, end in zip(edges, edges[1:]):
            yield bytes(found[start:end])

    def _learn(self, parts: list[str]) -> None:
        """Tokenize parts that are not known yet."""
        latin, letters, others = [], [], []
        for part in parts:
            if LATIN_WORD.fullmatch(part):
                latin.append(part)
            elif part.isalpha() and part.lower().isalpha():
                letters.append(part)
            else:
                others.append(part)
        self._remember_words(self.latin, latin, [w.lower() for w in latin])
        self._remember_words(self.tokenizer, letters, letters)
        others += [p for p in letters if p not in self.known]
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._remember(part, np.array(found.ids, "<u4").tobytes())

    def _remember_words(self, tokenizer: Tokenizer, words: list[str], spelled: list[str]) -> None:
        """Tokenize words of letters, many in one text; each ends with the one token that closes it."""
        starts = range(0, len(words), WORDS_AT_ONCE)
        lines = [" ".join(spelled[at : at + WORDS_AT_ONCE]) for at in starts]
        for at, found in zip(starts, tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            line = words[at : at + WORDS_AT_ONCE]
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(line):
                text = ids.tobytes()
                for word, start, end in zip(line, [0, *ends], ends):
                    self._remember(word, text[start:end])

    def _remember(self, part: str, ids: bytes) -> None:
        self.known[part] = ids
        self.held += len(part) + len(ids) + 180


def token_pieces(
    docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row of ``docs``.

    A document is its token ids followed by the end id; only one longer than
    ``capacity`` is cut, into pieces of that length and a rest. ``ids`` holds
    little-endian unsigned 32-bit values. A null text counts as empty: one
    piece with the end id alone. Other columns are ignored.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)
    end = np.array([END_ID], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = remembered(("tokens", path), lambda: ChunkTokens(path))
        for batch in batches:
            some = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, some):
                part = batch.slice(at, some)
                rows: list[int] = []
                starts: list[int] = []
                ids: list[bytes] = []
                for row, encoded in enumerate(tokens.encode(part.column(1).to_pylist())):
                    encoded += end
                    for start in range(0, len(encoded), step):
                        rows.append(row)
                        starts.append(start // 4)
                        ids.append(encoded[start : start + step])
                start = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array((start // capacity).astype(np.int32)),
                        pa.array(start),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit places for ``counts[length]`` pieces of each length, longest first.

    Rows of (length, first rank, first sequence, pieces of this length in each
    sequence, offset). Sequences of equal room stand in runs that are filled
    together, so the plan's size depends on the capacity alone.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, how many)
    made = 0
    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free = capacity
                each = capacity // length
                room[free] = [(made, -(-left // each))]
                made += room[free][0][1]
            first, runs = room[free].pop()
            if not room[free]:
                del room[free]
            each = free // length
            rows.append((length, rank, first, each, capacity - free))
            full, part = divmod(min(left, runs * each), each)
            if full:
                room.setdefault(free - each * length, []).append((first, full))
            if part:
                room.setdefault(free - part * length, []).append((first + full, 1))
            if (used := full + bool(part)) < runs:
                room.setdefault(free, []).append((first + used, runs - used))
            rank += full * each + part
            left -= full * each + part
            room.pop(0, None)
    return np.array(rows, np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """``pieces`` with their rank within their length, counted block by block."""
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_block").orderBy("_key")
    return _blocked(pieces).withColumn("_row", F.row_number().over(within)).join(
        before, ["length", "_block"]).withColumn("_rank", F.col("_before") + F.col("_row") - 1)


def _blocked(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("_key", F.xxhash64("doc_id", "start")).withColumn(
        "_block", F.pmod("_key", F.lit(BLOCKS)).cast("int"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in as few sequences as best-fit finds.

    Needs doc_id, start and length (1 to ``capacity``); other columns are
    carried along. Sequences have no gaps. Any number of pieces may share a
    length or repeat: ranks within a length are counted in blocks. ``pieces``
    is computed twice, once for its lengths, so wide rows need not be stored.
    """
    counts = cut_lineage(_blocked(pieces).groupBy("length", "_block").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_slots(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shipped = pieces.sparkSession.sparkContext.broadcast((plan, (plan[:, 0] << RANK_BITS) + plan[:, 1]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slots, keys = shipped.value
        found = slots[np.searchsorted(keys, (length.to_numpy() << RANK_BITS) + rank.to_numpy(), side="right") - 1]
        item = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({
            "sequence_id": found[:, 2] + item // found[:, 3],
            "offset": found[:, 4] + item % found[:, 3] * found[:, 0],
        })

    placed = _ranked(pieces, counts).withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
