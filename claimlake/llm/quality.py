"""Text quality from n-grams scaled by how much they tell two classes apart.

Whether a document holds an n-gram is weighted by the log ratio of the n-gram's
counts in good and bad documents. On these features a linear classifier is
trained for the hinge loss by dual coordinate descent, and a logistic curve,
fitted on documents it was not trained on, turns its margin into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.worker_memory import forget_others

TRAINING_DOCUMENTS = 16_000
SLOTS = 1 << 18  # n-grams share this many weights by hash
SMOOTHING = 1.0
COST = 1.0
PASSES = 20
CALIBRATION = 4  # one document in so many only fits the curve
REMEMBERED = 200_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Hasher:
    """The slots of a text's single tokens and neighbouring pairs, each once."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def slots(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall(text or "")
        if not tokens:
            return np.zeros(0, np.int64)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for t in set(tokens).difference(known):
            known[t] = zlib.crc32(t.encode("utf-8", "replace"))
        one = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)
        two[one[:-1] == one[1:]] = 0  # a token said twice is one n-gram, whatever the token
        return np.unique(np.concatenate([one % np.uint64(SLOTS), two % np.uint64(SLOTS)]).astype(np.int64))


@dataclass(frozen=True)
class QualityModel:
    """Weight and log count ratio of each slot, the bias, and the curve from margin to probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, slots: np.ndarray) -> float:
        margin = _margin(slots, self.ratios, self.weights, self.bias)
        return float(1.0 / (1.0 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def _scaled(slots: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Values of a document's slots, scaled to length 1."""
    values = ratios[slots]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def _margin(slots: np.ndarray, ratios: np.ndarray, weights: np.ndarray, bias: float) -> float:
    return float(weights[slots] @ _scaled(slots, ratios)) + bias


def _log_count_ratios(documents: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.full((2, SLOTS), SMOOTHING)
    for slots, label in zip(documents, good):
        counts[int(label), slots] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _train_hinge(documents: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias that minimize the hinge loss, one dual coordinate after another."""
    signs = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in total, however rare one of them is.
    costs = COST * len(good) / 2 / np.where(good, good.sum(), (~good).sum())
    values = [_scaled(slots, ratios) for slots in documents]
    alphas, weights, bias = np.zeros(len(documents)), np.zeros(SLOTS), 0.0
    order = np.random.default_rng(3)
    for _ in range(PASSES):
        largest = 0.0
        for i in order.permutation(len(documents)):
            slots, x, y = documents[i], values[i], signs[i]
            gradient = y * (float(weights[slots] @ x) + bias) - 1.0
            length = float(x @ x) + 1.0
            moved = min(max(alphas[i] - gradient / length, 0.0), costs[i])
            step = moved - alphas[i]
            if step:
                weights[slots] += step * y * x
                bias += step * y
                alphas[i] = moved
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, bias


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    n = np.array([(~good).sum(), good.sum()])
    target = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, np.log((n[1] + 1) / (n[0] + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(at[0]), 0.0), float(at[1])


def fit(documents: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Train on the slots of some documents and whether each is good.

    With only one class, or none, every score is that class's share.
    """
    n_good, n_bad = int(good.sum()), int((~good).sum())
    flat = QualityModel(np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 0.0, float(np.log((n_good + 1) / (n_bad + 1))))
    if min(n_good, n_bad) < 2:
        return flat
    # Every fourth document of each class fits the curve.
    rank = np.zeros(len(good), int)
    for label in (True, False):
        rank[good == label] = np.arange((good == label).sum())
    aside = rank % CALIBRATION == 1
    if good[aside].all() or not good[aside].any():
        return flat

    def trained(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        own = [documents[i] for i in np.flatnonzero(rows)]
        ratios = _log_count_ratios(own, good[rows])
        return ratios, *_train_hinge(own, good[rows], ratios)

    partly = trained(~aside)
    curve = _fit_curve(np.array([_margin(documents[i], *partly) for i in np.flatnonzero(aside)]), good[aside])
    return QualityModel(*trained(np.ones(len(good), bool)), *curve)


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Learn from about ``training_documents`` labelled documents, chosen by a hash of their id (all, if fewer).

    ``labels`` has an id and a label, 1 for good and 0 for bad; rows with
    another label, or for unknown documents, teach nothing. Null texts are empty.
    """
    known = labels.select(F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("good")).where(F.col(label).isin(0, 1))
    share = min(1.0, training_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        hasher = _Hasher()
        for batch in batches:
            slots = [hasher.slots(t.as_py()).astype(np.int32) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([s.tobytes() for s in slots], pa.binary())], ["id", "good", "slots"])

    # The chosen labels are bounded, so each task can hold them.
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("_id")).select(F.col("id").cast("string").alias("id"), "good", "text")
    sample = rows.mapInArrow(features, "id string, good boolean, slots binary").toPandas().sort_values(["id", "slots"])
    return fit([np.frombuffer(s, np.int32).astype(np.int64) for s in sample["slots"]], sample["good"].to_numpy(bool))


def score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; a column of this name is replaced.

    A null or empty text gets what the classifier's bias alone gives.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # one weight and ratio for each slot
    hashers: list[_Hasher] = []

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not hashers:
            forget_others()
            hashers.append(_Hasher())
        for texts in batches:
            yield pd.Series([shipped.value.score(hashers[0].slots(t)) for t in texts], dtype=float)

    return docs.withColumn(name, probability(F.col(text)))
