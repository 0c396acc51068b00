"""Document probabilities under a subword model that sums over all segmentations.

The pieces and their starting weights come from a published vocabulary;
expectation-maximization over the training corpus's word counts adapts the
weights. A word seen in training is one more arc across its whole lattice,
weighted by its discounted count; the discounts are what the pieces share. A
document's probability is the product of its words' marginal probabilities
and that of its end. Each distinct word is scored once.

Documents reach their words' values without a row for every token: a task
lists each distinct word of a block of documents once, with the documents it
occurs in, and the values come back to the block by joins on word and block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.lattice import lattice, starting_weights
from claimlake.sources.warehouse import cut_lineage

END = b" "  # no word holds a space
ROUNDS = 2
SMOOTHING = 0.1
REMEMBERED = 300_000
COUNT_BITS = 12  # of a posting; the other 19 number the document in its block
BLOCK_DOCUMENTS = 1 << 19
NO_ID = -(1 << 63)


def words_of(text: str | None) -> list[bytes]:
    """Runs of bytes other than ASCII white space, A-Z lowered; none for null."""
    return (text or "").encode().lower().split()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) with n the occurrences in training texts; other texts' words come with 0."""
    held: Counter = Counter()

    def given() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text, training in zip(batch.column(0), batch.column(1).to_pylist()):
            words = words_of(text.as_py())
            if training:
                held.update(words)
                held[END] += 1
            else:
                held.update(dict.fromkeys(words, 0))
                held[END] += 0
            if len(held) > REMEMBERED:
                yield given()
                held.clear()
    yield given()


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, word, postings, ids): where each distinct word of a block of documents occurs.

    A posting is a document's number in the block and a count of up to 4095.
    The end, which every document has once, also lists the documents' ids.
    Both lists are packed as bytes, which pass between processes whole.
    """
    partition = TaskContext.get().partitionId()
    blocks = 0
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words: list[np.ndarray] = []
    postings: list[np.ndarray] = []
    ids: list[int | None] = []

    def given() -> pa.RecordBatch:
        word, posting = np.concatenate(words), np.concatenate(postings)
        order = np.argsort(word, kind="stable")
        offsets = np.searchsorted(word[order], np.arange(len(numbers) + 1))
        lists = pa.Array.from_buffers(pa.binary(), len(numbers), [
            None, pa.py_buffer((offsets * 4).astype("<i4")), pa.py_buffer(posting[order].astype("<i4"))])
        named = [None] * len(numbers)
        named[numbers[END]] = np.array([NO_ID if i is None else i for i in ids], "<i8").tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(numbers), (partition << 32) + blocks)), pa.array(numbers.keys(), pa.binary()),
             lists, pa.array(named, pa.binary())],
            ["block", "word", "postings", "ids"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = words_of(text.as_py())
            found.append(END)
            own, n = np.unique(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)), return_counts=True)
            while (large := n >= 1 << COUNT_BITS).any():  # a larger count takes several postings
                most = (1 << COUNT_BITS) - 1
                words.append(own[large])
                postings.append(np.full(large.sum(), (len(ids) << COUNT_BITS) + most))
                n = n - large * most
            words.append(own)
            postings.append((len(ids) << COUNT_BITS) + n)
            ids.append(doc_id)
            if len(numbers) > REMEMBERED or len(ids) == BLOCK_DOCUMENTS:
                yield given()
                blocks += 1
                numbers.clear()
                words, postings, ids = [], [], []
    if ids:
        yield given()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the values of a block's words by document; whole blocks come to one task."""
    sums: dict[int, np.ndarray] = {}
    ids: dict[int, np.ndarray] = {}
    for batch in batches:
        block = batch.column(0).to_numpy()
        lists = batch.column(1)
        offsets = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1]
        sizes = np.diff(offsets) // 4
        posting = np.frombuffer(lists.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view("<i4")
        document, n = posting >> COUNT_BITS, posting & ((1 << COUNT_BITS) - 1)
        row = np.repeat(np.arange(len(sizes)), sizes)
        values = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64)[row] * n for i in (3, 4, 5)]
        for b in np.unique(block):
            own = block[row] == b
            length = int(document[own].max()) + 1
            new = np.stack([np.bincount(document[own], w[own], length) for w in (n, *values)])
            old = sums.get(b, np.zeros((4, 0)))
            total = np.zeros((4, max(length, old.shape[1])))
            total[:, : old.shape[1]] += old
            total[:, :length] += new
            sums[b] = total
        for i in np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)):
            ids[int(block[i])] = np.frombuffer(batch.column(2)[int(i)].as_py(), "<i8")
    for b, (tokens, known, base, score) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[int(b)], mask=ids[int(b)] == NO_ID), pa.array(tokens.astype(np.int64)), pa.array(known.round().astype(np.int64)),
             pa.array(base), pa.array(score)],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def piece_weights(counts: DataFrame, tokenizer_dir: str, ends: int, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Log weights of the vocabulary's pieces and of the end, fitted to ``counts`` (word, n).

    Starts from the vocabulary's own order; every round replaces the weights
    by the pieces' expected counts over all segmentations of all words.
    """
    size = lattice(tokenizer_dir).size
    weights, end = starting_weights(size), 0.0
    words = counts.where((F.col("n") > 0) & (F.col("word") != F.lit(END)))
    for _ in range(rounds):
        def expect(frames: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            used = np.zeros(size)
            for frame in frames:
                used += lattice(tokenizer_dir).expected_counts(
                    [w + b" " for w in frame["word"]], frame["n"].to_numpy(np.float64), weights)
            piece = np.flatnonzero(used)
            yield pd.DataFrame({"piece": piece, "n": used[piece]})

        # One row for each vocabulary piece at most.
        expected = words.mapInPandas(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        used = np.full(size, SMOOTHING)
        used[expected["piece"]] += expected["n"]
        total = used.sum() + ends + SMOOTHING
        weights, end = np.log(used / total), log((ends + SMOOTHING) / total)
    return weights, end


def score_documents(docs: DataFrame, training: str, tokenizer_dir: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``training`` names a boolean column; only its true rows are learned from.
    Tokens are a text's words and one end. ``base_score`` is the sum of their
    add-one unigram log10 probabilities, ``score`` the subword model's log10
    probability of the text. A null text counts as empty. Repeated rows are
    scored, and learned from, each time. doc_id must be integral; other
    columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    # Tasks have summed their own words; scoring words is heavy for its bytes, so small partitions are not merged.
    counted = texts.mapInArrow(_counts, "word binary, n long").repartition(partitions, "word")
    counts = cut_lineage(counted.groupBy("word").agg(F.sum("n").alias("n")))
    known = F.col("n") > 0
    total = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.when(known, 1)).alias("distinct"),
        F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("n"))), F.lit(0)).alias("ends"),
        F.count(F.when(F.col("n") == 1, 1)).alias("once"), F.count(F.when(F.col("n") == 2, 1)).alias("twice")).first()
    # Of each seen word's count, the part that unseen words are due (estimated from rare words).
    discount = (total["once"] + 1) / (total["once"] + 2 * total["twice"] + 2)
    tokens = max(1, total["tokens"])
    spared = log(discount * total["distinct"] / tokens) if total["distinct"] else 0.0
    weights, end = piece_weights(counts, tokenizer_dir, total["ends"])
    shipped = docs.sparkSession.sparkContext.broadcast(weights)  # one number for each vocabulary piece

    def marginal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [w + b" " for w in frame["word"]]
            found = lattice(tokenizer_dir).log_probabilities(words, shipped.value[:, None])[:, 0]
            found[(frame["word"] == END).to_numpy(bool)] = end
            n = frame["n"].to_numpy(np.float64)
            whole = np.log(np.maximum(n - discount, 0.0) / tokens, where=n > 0, out=np.full(len(n), -np.inf))
            yield frame.assign(score=np.logaddexp(whole, found + spared) / log(10))

    base = F.log10((F.col("n") + 1) / F.lit(float(total["tokens"] + total["distinct"] + 1)))
    values = counts.mapInPandas(marginal, "word binary, n long, score double").select(
        "word", known.cast("int").alias("known"), base.alias("base"), "score")
    listed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _postings, "block long, word binary, postings binary, ids binary")
    valued = listed.join(values, "word").select("block", "postings", "ids", "known", "base", "score")
    scored = valued.repartition("block").mapInArrow(
        _documents, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total["tokens"]).cast("long").alias("train_tokens"),
                         "base_score", "score")
