"""Language identification by piece probabilities summed over all segmentations.

Each language has a probability for every piece of a published vocabulary. A
word's probability in a language is the sum over all ways to cut it into
pieces; a text goes to the language that makes its words most likely.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.lattice import lattice, starting_weights
from claimlake.llm.worker_memory import forget_others
from claimlake.sources.warehouse import cut_lineage

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 4000
ROUNDS = 2
SMOOTHING = 0.5
WORD = re.compile(r"[^\W\d_]+")  # letters, and numbers such as ½ that are no digits
LETTERS = re.compile("".join(("[", "".join(c for c in map(chr, range(0x110000)) if c.isalpha()), "]+")))
REMEMBERED = 100_000
WORDS_AT_ONCE = 10_000


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in a text, in lower case."""
    text = (text or "").lower()
    words = WORD.findall(text)
    if text.isascii():
        return words
    return [w for run in words for w in ([run] if run.isalpha() else LETTERS.findall(run))]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order and, for each vocabulary piece, its log probability in each of them."""

    languages: list[str]
    weights: np.ndarray
    tokenizer_dir: str


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.lattice = lattice(model.tokenizer_dir)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        names, best = [], np.zeros(len(texts))
        for at in range(0, len(texts), 250):
            split = [letter_words(t) for t in texts.iloc[at : at + 250]]
            if len(self.rows) > REMEMBERED:
                self.forget()
            unseen = list(set().union(*split).difference(self.rows))
            if unseen:
                self.rows.update(zip(unseen, range(len(self.rows), len(self.rows) + len(unseen))))
                new = self.lattice.log_probabilities([w.encode() + b" " for w in unseen], self.model.weights)
                self.scores = np.concatenate([self.scores, new])
            for i, words in enumerate(split, at):
                if not words or not self.model.languages:
                    names.append(UNDETERMINED)
                    continue
                total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
                top = int(total.argmax())
                names.append(self.model.languages[top])
                best[i] = 1.0 / np.exp(total - total[top]).sum()
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": best})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) summed over a task's texts, given out whenever many words are held."""
    forget_others()
    held: dict[str, Counter] = {}

    def given() -> Iterator[pa.RecordBatch]:
        for lang, words in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, Counter()).update(letter_words(text.as_py()))
        if sum(map(len, held.values())) > REMEMBERED:
            yield from given()
            held.clear()
    yield from given()


def _joined(frames: Iterator[pd.DataFrame], rows: int = WORDS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Frames put together until they have enough rows for work on whole arrays to pay."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def train(
    labelled: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE, rounds: int = ROUNDS,
) -> LanguageModel:
    """Fit piece probabilities for each non-null ``lang`` by expectation-maximization over segmentations.

    It learns from about ``documents_per_language`` whole documents of each
    language, chosen by a hash of their id (all, if there are fewer): the
    model has one number per piece and language and needs no more. Without
    labelled rows the model has no languages and leaves every text
    undetermined.
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), tokenizer_dir)
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, documents_per_language / n))).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    counted = chosen.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long")
    partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = cut_lineage(counted.repartition(partitions, "word").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    size = lattice(tokenizer_dir).size
    weights = np.repeat(starting_weights(size)[:, None], len(languages), axis=1)
    for _ in range(rounds):
        current = LanguageModel(languages, weights, tokenizer_dir)

        def expect(frames: Iterator[pd.DataFrame], model: LanguageModel = current) -> Iterator[pd.DataFrame]:
            used = np.zeros((len(model.languages), model.weights.shape[0]))
            for frame in _joined(frames):
                for name, own in frame.groupby("lang"):
                    i = model.languages.index(name)
                    used[i] += lattice(model.tokenizer_dir).expected_counts(
                        [w.encode() + b" " for w in own["word"]], own["n"].to_numpy(np.float64), model.weights[:, i])
            i, piece = np.nonzero(used)
            yield pd.DataFrame({"language": i, "piece": piece, "n": used[i, piece]})

        # One row for each language and vocabulary piece at most.
        expected = words.mapInPandas(expect, "language long, piece long, n double").groupBy("language", "piece").agg(
            F.sum("n").alias("n")).toPandas()
        used = np.full((size, len(languages)), SMOOTHING)
        used[expected["piece"], expected["language"]] += expected["n"]
        weights = np.log(used / used.sum(axis=0))
    return LanguageModel(languages, weights, tokenizer_dir)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the predicted language's probability against the others.

    A null text, or one without letters, is ``und`` with score 0. Columns of
    these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # pieces times languages
    scorers: list[_Scorer] = []

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not scorers:
            scorers.append(_Scorer(shipped.value))
        for texts in batches:
            yield scorers[0].predict(texts)

    # A filter on the prediction would otherwise repeat it, with a second set of Python workers.
    once = predict.asNondeterministic()
    found = docs.drop("lang_pred", "score").withColumn("_found", once(F.col(text)))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")
