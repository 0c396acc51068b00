"""Group the spelling variants of words by a search in a trie of letter counts.

Words one letter apart have nearly the same letters: of all groups of letters,
at most one is in surplus by one and at most one in deficit by one. Each task
arranges its words as a trie whose levels are the counts of one letter group
after another, searches it depth first with that budget, and compares the
words in the leaves it reaches.

A single changed letter also leaves the first three or the last three letters
of a word as they are. Words are therefore dealt to tasks by these two pieces,
and no task sees all words. A piece that very many words share is dealt
further by the counts of the leading letter groups; a word then also looks
wherever its budget can lead.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.worker_memory import forget_others
from claimlake.sources.warehouse import cut_lineage

LETTERS = "a-zÀ-ÿ"
SHORTEST = 7  # both pieces and a changed letter fit in a word of this length
PIECE = 3
GROUPS, BITS = 16, 3  # counts of 16 letter groups, 7 and more being one
LEAF = 12  # a node with so few words is not divided further
WORDS_IN_TASK = 50_000
HOT_PIECE = 400_000
PAIRS_AT_ONCE = 200_000
COMMONER = 10  # a word's form occurs at least so many times as often
REMEMBERED = 400_000

WORD_SCHEMA = "word string, n long"
NEAR_SCHEMA = "word string, n_near long, form_n long, form string"


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(word, n) of all runs of Latin letters with at least ``shortest`` letters in whole texts.

    Only A-Z is lower-cased. Null texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        held: Counter = Counter()

        def given() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    held.update(run.findall(value.as_buffer().to_pybytes().lower().decode()))
                if len(held) > REMEMBERED:
                    yield given()
                    held.clear()
        yield given()

    return docs.select(F.col(text).cast("string")).mapInArrow(counted, WORD_SCHEMA).groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(word: str, groups: int) -> tuple[int, ...]:
    counts = [0] * groups
    for letter in word:
        if ord(letter) % GROUPS < groups:
            counts[ord(letter) % GROUPS] += 1
    return tuple(counts)


def _reachable(counts: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
    """Counts that differ by a surplus of at most one and a deficit of at most one."""
    steps = range(-1, len(counts))
    for more in steps:
        for fewer in steps:
            if more == fewer and more >= 0:
                continue
            near = list(counts)
            if more >= 0:
                near[more] += 1
            if fewer >= 0:
                near[fewer] -= 1
            if min(near, default=0) >= 0:
                yield tuple(near)


def _dealt(words: DataFrame, buckets: int, divided: dict[str, int]) -> DataFrame:
    """Each word in the tasks of its first and its last letters.

    ``home`` marks the one task for each piece in which others find the word;
    in further tasks of a ``divided`` piece it only looks for others.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for piece in ("<" + word[:PIECE], ">" + word[-PIECE:]):
                    if piece not in divided:
                        rows.append((zlib.crc32(piece.encode()) % buckets, piece, word, n, True))
                        continue
                    counts = _letter_counts(word, divided[piece])
                    home, *others = (zlib.crc32(f"{piece}{c}".encode()) % buckets
                                     for c in [counts, *_reachable(counts)])
                    rows += [(b, piece, word, n, b == home) for b in {home, *others}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()))]
                if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_())],
                ["bucket", "piece", "word", "n", "home"])

    return words.select("word", "n").mapInArrow(deal, "bucket long, piece string, word string, n long, home boolean")


class _Letters:
    """Words as one array of letters (all below 256) with each word's place in it."""

    def __init__(self, words: list[str]):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)

    def counts(self) -> np.ndarray:
        """How many letters of each group every word has."""
        word = np.repeat(np.arange(len(self.length)), self.length)
        flat = np.bincount(word * GROUPS + self.letters % GROUPS, minlength=len(self.length) * GROUPS)
        return flat.reshape(-1, GROUPS)

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words of each pair differ by one inserted, deleted or replaced letter."""
        short, long = np.where(self.length[a] <= self.length[b], (a, b), (b, a))
        size, gap = self.length[short], self.length[long] - self.length[short]
        near = gap <= 1
        # Letters that agree from the left and from the right must leave one place at most.
        left, right = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for agreed, first, step in ((left, self.start, 1), (right, self.start + self.length - 1, -1)):
            going = np.flatnonzero(near)
            at = 0
            while going.size:
                same = self.letters[first[short[going]] + at * step] == self.letters[first[long[going]] + at * step]
                going = going[same]
                agreed[going] += 1
                at += 1
                going = going[size[going] > at]
        return near & (left + right >= size - (gap == 0)) & ~((gap == 0) & (left == size))


def _search(codes: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaves (asking row, first, last) of the trie over sorted ``codes`` that each asked code can reach.

    A code holds a piece's number and the counts of all letter groups, most
    significant first, so a node is a run of neighbouring codes. Nodes wait on
    a stack in blocks, the deepest on top, which bounds what is held.
    """
    def node(prefix: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint64(BITS * (GROUPS - level))
        low = prefix << shift
        return np.searchsorted(codes, low), np.searchsorted(codes, low + ((np.uint64(1) << shift) - np.uint64(1)), "right")

    rows = np.arange(len(asked))
    full = np.ones(len(asked), bool)
    stack = [(0, part, asked[part] >> np.uint64(BITS * GROUPS), full[part], full[part])
             for part in np.array_split(rows, -(-len(rows) // PAIRS_AT_ONCE) or 1)]
    while stack:
        level, row, prefix, surplus, deficit = stack.pop()
        first, last = node(prefix, level)
        leaf = (last - first <= LEAF) | (level == GROUPS)
        done = leaf & (first < last)
        yield row[done], first[done], last[done]
        row, prefix, surplus, deficit = (x[~leaf] for x in (row, prefix, surplus, deficit))
        if not row.size:
            continue
        own = (asked[row] >> np.uint64(BITS * (GROUPS - level - 1))) & np.uint64(2**BITS - 1)
        below = prefix << np.uint64(BITS)
        more, fewer = surplus & (own < 2**BITS - 1), deficit & (own > 0)
        grown = tuple(np.concatenate(x) for x in (
            (row, row[more], row[fewer]),
            (below | own, below[more] | (own[more] + np.uint64(1)), below[fewer] | (own[fewer] - np.uint64(1))),
            (surplus, np.zeros(more.sum(), bool), surplus[fewer]),
            (deficit, deficit[more], np.zeros(fewer.sum(), bool))))
        for part in np.array_split(np.arange(len(grown[0])), -(-len(grown[0]) // PAIRS_AT_ONCE)):
            stack.append((level + 1, *(x[part] for x in grown)))


def _pairs(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with every place from its first to before its last, in bounded blocks."""
    ends = np.cumsum(last - first)
    at = 0
    while at < len(row):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        size = (last - first)[at:until]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[at:until], size)
        yield np.repeat(row[at:until], size), place
        at = until


def _near_in_task(rows: pa.Table) -> pa.Table:
    """What each word of one task has near it: their number, the most frequent one and its count."""
    rows = rows.take(pc.sort_indices(rows, [("word", "ascending"), ("piece", "ascending")]))
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    piece = rows["piece"].combine_chunks().dictionary_encode()
    from_left = np.array([p.startswith("<") for p in piece.dictionary.to_pylist()], bool)[piece.indices.to_numpy()]
    letters = _Letters(words)
    counts = letters.counts()
    order = np.argsort(-counts.var(axis=0), kind="stable")  # what tells words apart best comes first
    codes = piece.indices.to_numpy().astype(np.uint64)
    for group in order:
        codes = (codes << np.uint64(BITS)) | np.minimum(counts[:, group], 2**BITS - 1).astype(np.uint64)
    home = np.flatnonzero(rows["home"].to_numpy(zero_copy_only=False))
    home = home[np.argsort(codes[home], kind="stable")]
    number, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for row, first, last in _search(codes[home], codes):
        for asking, place in _pairs(row, first, last):
            found = home[place]
            near = letters.one_apart(asking, found)
            asking, found = asking[near], found[near]
            # Words that share both pieces meet twice and count where their first letters do.
            ends = [letters.letters[letters.start[x][:, None] + np.arange(PIECE)] for x in (asking, found)]
            keep = from_left[asking] | (ends[0] != ends[1]).any(axis=1)
            asking, found = asking[keep], found[keep]
            number += np.bincount(asking, minlength=len(words))
            # Rows are in word order, so the lower of two equally frequent words wins.
            held = best[asking]
            better = (held < 0) | (n[found] > n[held]) | ((n[found] == n[held]) & (found < held))
            asking, found = asking[better], found[better]
            best_last = np.lexsort((-found, n[found]))
            best[asking[best_last]] = found[best_last]
    got = np.flatnonzero(number)
    return pa.table({
        "word": rows["word"].take(pa.array(got)), "n_near": pa.array(number[got]),
        "form_n": pa.array(n[best[got]]), "form": rows["word"].take(pa.array(best[got]))})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of each word with others one letter apart, and the most frequent of these."""
    spark = words.sparkSession
    pieces = words.select(F.explode(F.array(
        F.concat(F.lit("<"), F.substring("word", 1, PIECE)),
        F.concat(F.lit(">"), F.substring("word", -PIECE, PIECE)))).alias("piece"))
    # Few pieces can be shared by so many different words.
    hot = pieces.groupBy("piece").count().where(F.col("count") > HOT_PIECE).collect()
    divided = {r["piece"]: min(GROUPS, 2 + int(np.log2(r["count"] / HOT_PIECE))) for r in hot}
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * words.count() // WORDS_IN_TASK)
    found = _dealt(words, buckets, divided).groupBy("bucket").applyInArrow(_near_in_task, NEAR_SCHEMA)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form, following forms to the last one.

    Counts grow at least tenfold from word to form, so the paths are short;
    each step doubles the stretch of it that is followed.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        followed = cut_lineage(roots.join(onward, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        roots = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return roots


def spelling_groups(docs: DataFrame, text: str = "text", least: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of all words that occur at least ``least`` times in ``docs``.

    Words are runs of at least seven Latin letters; only A-Z is lower-cased.
    Two words are near if one inserted, deleted or replaced letter separates
    them. A word's ``form`` is the most frequent word near it (ties: the
    smallest) if that is at least ten times as frequent, otherwise null; its
    ``root`` is where the forms lead. ``n_near`` counts the near words. Null
    and empty texts have no words, repeated rows count each time, and an empty
    table gives no rows. Other columns are ignored.
    """
    words = cut_lineage(count_words(docs, text).where(F.col("n") >= least))
    near = near_words(words)
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= COMMONER * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]))
    roots = _with_roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
