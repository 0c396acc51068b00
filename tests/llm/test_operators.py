"""Each operator against a brute-force version or known answers, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm import (
    fingerprints,
    language_id,
    lm_scoring,
    mixing,
    neighbours,
    packing,
    passages,
    private_data,
    repeats,
    simhash,
)
from claimlake.llm.lattice import Lattice
from claimlake.sources.warehouse import session_setting

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, fingerprint string, piece string"


def table(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names operators also give."""
    langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
    return spark.createDataFrame(
        [(i, t, a, s, len(t or ""), "x", "y", "z") for i, (t, a, s) in enumerate(zip(texts, langs, sources))], SCHEMA)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD = [None, "", " \n", "!", "Ünïcödé and more", "a " * 9000, prose(1, 300), prose(1, 300), prose(2, 8)]


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b" "]
    weights = np.log(np.array([0.3, 0.2, 0.1, 0.1, 0.1, 0.2]))

    def total(word):
        return 1.0 if not word else sum(
            math.exp(w) * total(word[len(p):]) for p, w in zip(pieces, weights) if word.startswith(p))

    words = [b"ababa ", b"b ", b"abba "]
    lattice = Lattice(pieces)
    assert np.exp(lattice.log_probabilities(words, weights[:, None])[:, 0]) == pytest.approx([total(w) for w in words])
    used = lattice.expected_counts(words, np.ones(3), weights)
    assert used @ np.array([len(p) for p in pieces]) == pytest.approx(sum(map(len, words)))


def test_languages_of_held_out_texts(spark):
    # Invented text: two languages with their own syllables.
    def line(lang, seed):
        rng = random.Random(seed)
        syllables = {"aa": ["the", "ing", "sh"], "bb": ["zu", "ich", "kei"]}[lang]
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(20))

    docs = table(spark, [line("ab"[i % 2] * 2, i) for i in range(60)], ["ab"[i % 2] * 2 for i in range(60)])
    model = language_id.train(docs.where("doc_id < 40"), TOKENIZERS)
    found = language_id.identify(docs.where("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(table(spark, ODD), model).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4 and odd[5] in ("aa", "bb")
    numbers = language_id.identify(table(spark, ["½ Ⅷ ²", "½zu"]), model).collect()
    assert [r.lang_pred for r in numbers] == ["und", "bb"]
    assert language_id.train(docs.limit(0), TOKENIZERS).languages == []


def test_fingerprints_estimate_likeness():
    a = prose(3, 400, 10**6)
    b = " ".join([*a.split()[:300], *prose(4, 100, 10**6).split()])

    def shingles(t):
        return set(zip(*(t.split()[i:] for i in range(5))))

    true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert fingerprints.similarity(fingerprints.fingerprint(a), fingerprints.fingerprint(b)) == pytest.approx(true, abs=0.1)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(" ")
    assert fingerprints.similarity(fingerprints.fingerprint("one"), fingerprints.fingerprint("two")) < 0.2


def test_next_rows_wrap_around(spark):
    rows = spark.createDataFrame([(i, f"t{i}") for i in [*range(0, 200, 2), None]], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, ["text"]).collect()}
    assert len(got) == 101
    assert all(got[i] == f"t{i - 2}" for i in range(2, 200, 2)) and got[0] == "tNone" and got[None] == "t198"


def test_document_scores(spark):
    texts = [*ODD, prose(5, 200)]
    docs = table(spark, texts).withColumn("training", F.col("doc_id") != 9)
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, "training", TOKENIZERS).collect()}
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for ws in words[:9] for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(words):
        assert got[i].n_tokens == len(ws) and got[i].n_known == sum(w in counts for w in ws)
        assert got[i].train_tokens == total
        assert got[i].base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert math.isfinite(got[i].score) and got[i].score < 0


def test_packed_tokens_give_the_documents_back(spark):
    texts = [*ODD, "İ( İstanbul. İ", "It's THE end... 12a, don't!", *(prose(i, 40 + 37 * i) for i in range(60))]
    rows = packing.pack(packing.token_pieces(table(spark, texts), TOKENIZERS)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, packing.VOCABULARY))
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        documents[r.doc_id][r.start] = list(np.frombuffer(bytes(r.ids), "<u4"))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(documents[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 4096)


def test_mix_meets_its_targets(spark):
    sizes = [7, 20, 3, 50, 11, 0]
    texts = [None if i % 29 == 0 else prose(i, sizes[i % 6]) for i in range(300)]
    docs = table(spark, texts, sources=[["a", "b", "c", None][min(3, i % 7)] for i in range(300)])
    rows = mixing.mix(docs).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 2 * r["size"]
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mixing.mix(docs).collect())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, rows.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(got) == 300 and len(best & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(best)
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_passages_in_common(spark):
    shared = prose(7, 80, 10**6).split()
    changed = [*shared[:40], "other", *shared[41:]]
    texts = [" ".join([*prose(i, 100, 10**6).split(), *part, *prose(50 + i, 60, 10**6).split()])
             for i, part in enumerate([shared, shared, changed, []])]
    rows = passages.shared_passages(table(spark, [*texts, texts[0], *ODD[:5]])).collect()
    linked = {r.doc_id for r in rows} | {r.other_id for r in rows}
    assert linked == {0, 1, 2, 4}
    assert all(r.end - r.start >= 50 and r.likeness >= 0.8 for r in rows)
    assert [list(c) for c in passages.chains([(1, 1), (5, 9), (9, 5), (12, 12)])][0] in ([0, 1, 3], [0, 2, 3])


def test_passage_of_common_lines(spark):
    lines = [prose(200 + i, 30, 10**6) for i in range(2)]
    texts = [" ".join([prose(300 + i, 60, 10**6), *part, prose(400 + i, 60, 10**6)])
             for i, part in enumerate([lines, lines, *([line] for line in lines * 20)])]
    rows = passages.shared_passages(table(spark, texts)).collect()
    assert {frozenset((r.doc_id, r.other_id)) for r in rows} == {frozenset((0, 1))}
    assert all((r.start, r.end, r.other_start, r.other_end) == (60, 120, 60, 120) for r in rows)


def holding(part, count, seed):
    """Texts of their own words around a common part."""
    return [" ".join([prose(seed + 2 * i, 60, 10**6), part, prose(seed + 2 * i + 1, 60, 10**6)]) for i in range(count)]


def test_every_two_texts_with_a_passage_are_linked(spark):
    rows = passages.shared_passages(table(spark, holding(prose(11, 60, 10**6), 12, 1000))).collect()
    assert {frozenset((r.doc_id, r.other_id)) for r in rows} == {frozenset((i, j)) for i in range(12) for j in range(i)}


@pytest.mark.parametrize("batch", [7, 10000])
def test_texts_with_a_widely_held_passage_meet_in_one(spark, batch):
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch)):
        rows = passages.shared_passages(table(spark, holding(prose(12, 60, 10**6), 50, 3000))).collect()
    at = defaultdict(set)
    for r in rows:
        assert (r.start, r.end, r.other_start, r.other_end) == (60, 120, 60, 120)
        at[r.doc_id].add(r.other_id)
        at[r.other_id].add(r.doc_id)
    assert max(map(len, at.values())) == 49 and len(rows) < 50 * 49 / 4


def test_repeated_words_are_no_common_passage(spark):
    line = prose(9, 20, 10**6)
    texts = [f"{line} {f'{word} ' * 200}" for word in ("be", "the", "éé", "éanelle", *(f"word{i}" for i in range(60)))]
    assert passages.shared_passages(table(spark, texts)).isEmpty()
    held = passages.shared_passages(table(spark, [texts[0], f"{texts[0]} more"])).collect()
    assert {frozenset((r.doc_id, r.other_id)) for r in held} == {frozenset((0, 1))}


def test_repeated_words_with_the_same_letter_are_told_apart():
    a, b, both = 0x10007, 0x20007, 0x30008  # a and b end in the same two bytes
    texts = [passages.letters_of(np.array([word] * 9 + [both] * 9, np.uint64) << np.uint64(32)) for word in (a, b)]
    letters, often = zip(*texts)
    first, second = passages.told_apart(*letters, *often)
    assert (first == second).tolist() == [False] * 9 + [True] * 9
    first, second = passages.told_apart(letters[0], letters[0], often[0], often[0])
    assert (first == second).all()


def test_passages_with_scattered_changes(spark):
    texts = []
    for i, every in enumerate([5, 6, 7, 10, 20] * 4):
        words = prose(500 + i, 60, 10**6).split()
        if i < 10:
            other = [f"new{i}x{j}" if j % every == every // 2 else w for j, w in enumerate(words)]
        else:  # left out and put in by turns
            other = [x for j, w in enumerate(words) for x in (
                [w] if j % (2 * every) else [] if j % (4 * every) else [w, f"new{i}x{j}"])]
        texts += [" ".join([prose(600 + 2 * i + k, 80, 10**6), *part, prose(700 + 2 * i + k, 50, 10**6)])
                  for k, part in enumerate([words, other])]
    rows = passages.shared_passages(table(spark, texts)).collect()
    assert {frozenset((r.doc_id, r.other_id)) for r in rows} == {frozenset((i, i + 1)) for i in range(0, 40, 2)}
    assert all(r.likeness >= 0.8 and r.end - r.start >= 50 for r in rows)


def test_simhash_components(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    def classes(pairs):
        root.update({v: v for v in values})
        for a, b in pairs:
            root[find(a)] = find(b)
        found = defaultdict(set)
        for v in values:
            found[find(v)].add(v)
        return {frozenset(s) for s in found.values()}

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert classes((r.src % (1 << 64), r.dst % (1 << 64)) for r in links) == classes(near)
    kept = simhash.without_near_copies(table(spark, ODD)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4, 5, 6, 8]


def test_private_data(spark):
    # Invented contact data.
    texts = ["mail a.b@x.example.com%d@e.fr now", "ip 10.0.0.256 or 10.0.0.25.7", "card 4539 1488 0343 6467, not 4539148803436468",
             "call +1 (502) 555-6996) or +12", "reach jo (at) mail (dot) com", None, "", "é +44 20 7946 0958"]
    rows = private_data.private_spans(table(spark, texts)).collect()
    got = {r.doc_id: [((texts[r.doc_id])[s.start : s.end], s.kind) for s in r.spans if s.base] for r in rows}
    assert got[0] == [("a.b@x.example.com", "email"), ("%d@e.fr", "email")]
    assert got[1] == [("10.0.0.25", "ip")]
    assert got[2] == [("4539 1488 0343 6467", "card")]
    assert got[3] == [("+1 (502) 555-6996", "phone")] and got[5] == got[6] == []
    clean = {r.doc_id: r.text for r in private_data.redacted(table(spark, texts)).collect()}
    assert clean[0] == "mail [email][email] now" and clean[5] is None and clean[7] == "é [phone]"


def test_repeated_bytes(spark):
    rng = random.Random(3)
    parts = [prose(i, rng.randrange(20, 120), 10**6) + "é" for i in range(12)]
    texts = [*ODD, *(" ".join(rng.choices(parts, k=4)) for _ in range(40)), prose(99, 200, 10**6)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for r in repeats.repeated_bytes(table(spark, texts)).collect():
        own = data[r.doc_id]
        gone = np.zeros(len(own) + 1, bool)
        for i in range(len(own) - 199):
            if seen[own[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert (r.n_bytes, r.n_removed) == (len(own), gone.sum())
        assert r.n_spans == len(re.findall(b"\x01+", gone.tobytes()))
        assert r.kept_sha256 == hashlib.sha256(bytes(b for b, g in zip(own, gone) if not g)).hexdigest()


@pytest.mark.parametrize("work", [
    lambda d: simhash.simhash_groups(d), lambda d: repeats.repeated_bytes(d), lambda d: mixing.mix(d),
    lambda d: passages.shared_passages(d), lambda d: private_data.private_spans(d),
    lambda d: packing.pack(packing.token_pieces(d, TOKENIZERS)),
    lambda d: fingerprints.with_next(fingerprints.fingerprints(d), ["text"]),
    lambda d: lm_scoring.score_documents(d.withColumn("training", F.lit(True)), "training", TOKENIZERS),
])
def test_empty_tables_give_no_rows(spark, work):
    assert work(table(spark, ["x"]).limit(0)).count() == 0


def test_a_word_is_tokenized_once_whatever_marks_follow():
    tokens = packing.ChunkTokens(os.path.join(TOKENIZERS, packing.VOCABULARY))
    plain, marked = tokens.encode(["word", "word, word. word!?"])
    assert marked.count(plain) == 3
    assert set(tokens.known) == {"word", ",", ".", "!?"}


def test_shared_passages_free_the_disk_of_seeds(spark):
    def stored():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_"))

    docs = table(spark, [prose(i, 2000, 10**6) for i in range(200)])
    before = stored()
    rows = passages.shared_passages(docs)
    assert rows.count() == 0
    assert stored() - before < 5 * 200 * 2000  # words take up to 4 bytes each, and their seeds as much again or more
