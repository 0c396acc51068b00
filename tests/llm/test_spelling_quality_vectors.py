"""Spelling variants and vector codes against brute force, text quality on held-out documents.

All rows are made up by the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm import quality, spelling, vector_codes


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def misspelt_words(seed: int) -> Counter:
    """Words of few syllables, so that many have the same letters, with errors of one letter."""
    rng = random.Random(seed)
    counts: Counter = Counter()
    for _ in range(250):
        word = "".join(rng.choice(["an", "the", "ré", "st", "on", "aaaa"]) for _ in range(rng.randrange(3, 7)))
        counts[word] += rng.choice([1, 2, 3, 40, 500])
        for _ in range(rng.randrange(4)):
            at, letter = rng.randrange(len(word)), rng.choice("aeéz")
            counts[rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:],
                               word[:at] + letter + word[at + 1 :]])] += rng.choice([1, 2, 30])
    counts["x" * 300] = counts["x" * 299 + "y"] = 2
    return counts


@pytest.mark.parametrize("hot_piece", [spelling.HOT_PIECE, 20])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, hot_piece):
    monkeypatch.setattr(spelling, "HOT_PIECE", hot_piece)
    counts = misspelt_words(4)
    texts = [(f"{w.upper() if w.isascii() else w}-1 " * n, "clash") for w, n in counts.items()] + [(None, "clash"), ("", None), ("short", None)]
    got = spelling.spelling_groups(spark.createDataFrame(texts, "text string, word string").repartition(4)).collect()
    want = expected_groups({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    assert {r["word"]: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want) and any(r["root"] != r["form"] for r in got if r["form"])


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "text string")).count() == 0


def expected_codes(vectors: dict[int, list[float]], parts: int, rounds: int):
    """(code, error) by id and the codebooks, with plain integers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:64]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            owned = {}
            for v in cut.values():
                owned.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(owned[k]) for c in zip(*owned[k])] if k in owned else e for k, e in enumerate(books[p])]
    best = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in b), sum(e for e, _ in b)) for i, b in best.items()}, books


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_vector_codes_equal_brute_force(spark, scale):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.standard_normal(32).round(2) * scale).tolist() for i in range(300)}
    vectors[40] = vectors[41]
    bad = [(-1, None), (-2, [math.nan] * 32), (-3, [None] * 32), (-4, [math.inf] * 32), (-5, []), (1000, [1.0] * 16)]
    rows = [(i, v, "clash") for i, v in [*vectors.items(), *bad]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(5)
    coded, books = vector_codes.compress(table)
    want, want_books = expected_codes(vectors, 16, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == want
    assert books.listed() == ",".join(str(x) for b in want_books for e in b for x in e)


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = vector_codes.compress(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.listed() == ""
    coded, _ = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 16), (1, [0.5] * 16), (None, [1e30] * 16)], schema))
    assert [(r["code"], r["error"]) for r in coded.orderBy("code").collect()] == [("00" * 16, 0)] * 2 + [("02" * 16, 0)]


def reviews(seed: int, n: int) -> list[tuple]:
    """Sentences, and strings of shouted or listed words in which the same words occur."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))]
        good = int(rng.random() < 0.8)
        rows.append((i, " ".join(words) + "." if good else rng.choice(["!! ", " | "]).join(words), good))
    return rows


def test_quality_of_held_out_documents(spark):
    rows = reviews(1, 900)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(-1, None, None), (-2, "", None), (0, rows[0][1], None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(5000, 1), (6, None), (9, 7)], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    assert len(scored) == len(docs.collect()) and all(0 <= r["score"] <= 1 for r in scored)
    got = {r["doc_id"]: r["score"] for r in scored}
    right = [(got[i] >= 0.3) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.97
    assert got[-1] == got[-2]


def test_quality_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more")], "doc_id long, text string")
    for labels, share in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r["score"] for r in quality.score(docs, model).collect()] == pytest.approx([share] * 2)
    assert quality.score(docs.where(F.lit(False)), model).count() == 0
