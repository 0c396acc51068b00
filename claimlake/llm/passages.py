"""Passages that documents share, exactly or with small changes, by chaining shared seeds.

Seeds are runs of four words; their own words alone decide which runs count, so
changes around a seed do not hide it. A passage of which four fifths are unchanged
holds such runs. All occurrences of a seed are matched with each other if they are
few. Of many, each is matched with one in a text that they all share, and texts in
which the same long stretch follows are matched through one of them, so matches
grow with the occurrences, however many texts share a passage. The matches
of two texts that follow each other in both are chained: a Fenwick tree over
positions in one text finds the best chain to extend, and words skipped between
matches cost. The words between and beyond a chain's matches are then aligned,
and stretches that are alike enough as a whole are passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.fingerprints import ODD
from claimlake.llm.worker_memory import forget_others
from claimlake.sources.warehouse import cut_lineage, session_setting

SEED_WORDS = 4
STRETCHES = ((16, 8), (44, 16))  # words from a seed's start that its occurrences are sorted by, and bits for each
STRETCH_BITS = sum(bits for _, bits in STRETCHES)
FEW = 16  # occurrences of a seed, or texts with the same stretch, that are all matched with each other
LENGTH_BITS = 5  # of a text's number; the others are its hash
GAP_COST = 0.1  # for each word skipped in either text
SHORTEST = 50
OFTEN = 8
LIKENESS = 0.8


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of a text's seeds; a key's lowest bits stand for the stretches that start there.

    A run of words is a seed if its first or last word has its smallest hash:
    half of all runs, and one of any three in a row.
    """
    count = len(hashes) - SEED_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first, second, third, fourth = (hashes[i : i + count] for i in range(SEED_WORDS))
    at = np.flatnonzero(np.minimum(first, fourth) <= np.minimum(second, third))
    runs = np.zeros(len(at), np.uint64)
    for i in range(SEED_WORDS):
        runs += hashes[at + i] * ODD[i]
    runs ^= runs >> np.uint64(29)
    runs *= ODD[SEED_WORDS]
    keys, own, done = runs >> np.uint64(STRETCH_BITS), np.zeros(len(at), np.uint64), 0
    padded = np.concatenate([hashes, np.zeros(STRETCHES[-1][0], np.uint64)])
    fours = sum(padded[i : len(padded) - 3 + i] * ODD[i] for i in range(4))
    for words, bits in STRETCHES:
        for i in range(done, words, 4):
            own += fours[at + i] * ODD[8 + i]
        keys, done = keys << np.uint64(bits) | (own * ODD[6]) >> np.uint64(64 - bits), words
    return keys, at


def _batch(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        found = [seeds(word_hashes(text.as_py())) for text in part.column(1)]
        text = np.repeat(part.column(0).to_numpy(), [len(k) for k, _ in found])
        keys, at = (np.concatenate(c) for c in zip(*found))
        yield _batch([keys.view(np.int64), text, at.astype(np.int32)], "key text at")


def letters_of(hashes: np.ndarray) -> tuple[bytes, bytes]:
    """Two bytes for each word, and 32 bits of every word that the text has ``OFTEN`` times or more.

    Words that differ have the same letter now and then. That matters only for
    words that a text repeats, so these are told apart by more bits.
    """
    codes = (hashes >> np.uint64(32)).astype(np.uint32)
    words, counts = np.unique(codes, return_counts=True)
    return codes.astype(np.uint16).tobytes(), words[counts >= OFTEN].tobytes()


def told_apart(a: bytes, b: bytes, often_a: bytes, often_b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The letters of two texts; one that stands for different repeated words in them is changed in the first."""
    first, second = (np.frombuffer(x, np.uint16).astype(np.uint32) for x in (a, b))
    ours, theirs = (np.frombuffer(x, np.uint32) for x in (often_a, often_b))
    clash = set((ours & 0xFFFF).tolist()) & set((theirs & 0xFFFF).tolist())
    clash -= {code & 0xFFFF for code in set(ours.tolist()) & set(theirs.tolist())}
    if clash:
        first[np.isin(first, list(clash))] += 1 << 16
    return first, second


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches in parts of few rows, as whole texts and their words are copied for each."""
    forget_others()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        found = [letters_of(word_hashes(t.as_py())) for t in batch.column(1)]
        columns = list(zip(*found)) or [(), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.binary()) for c in columns)], ["text", "letters", "often"])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the row before in any column."""
    new = np.ones(len(columns[0]), bool)
    for i, column in enumerate(columns):
        new[1:] = column[1:] != column[:-1] if not i else new[1:] | (column[1:] != column[:-1])
    return new


def _with_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of seeds that several texts have, each with one in the first of these texts.

    Rows come sorted by seed, text and place. A text's occurrences are held
    until all are there, and those in a seed's first text until the seed ends.
    """
    held, given = np.zeros((3, 0), np.int64), 0  # the first ``given`` rows are out already

    def rows(new: np.ndarray, last: bool) -> pa.RecordBatch | None:
        nonlocal held, given
        both = np.concatenate([held, new], axis=1)
        both = both[:, _starts(*both)]  # copies of a text give the same rows
        if not both.size:
            return None
        key, text, at = both
        seed = key >> STRETCH_BITS
        index = np.arange(len(seed))
        groups, runs = _starts(seed), _starts(seed, text)
        group, run = (np.maximum.accumulate(np.where(x, index, 0)) for x in (groups, runs))
        ends = np.append(np.flatnonzero(runs)[1:], len(seed))
        hub_end = ends[np.cumsum(runs)[group] - 1]
        several = np.append(np.flatnonzero(groups)[1:], len(seed))[np.cumsum(groups) - 1] > hub_end
        hub = np.minimum(group + index - run, hub_end - 1)
        cut = len(seed) if last else run[-1]
        out = several & (index >= given) & (index < cut)
        first = slice(group[-1], hub_end[-1] if cut > group[-1] else group[-1])
        held, given = np.concatenate([both[:, first], both[:, cut:]], axis=1), first.stop - first.start
        return _batch([key[out], text[out], at[out].astype(np.int32), text[hub][out], at[hub][out].astype(np.int32)],
                      "key text at hub hub_at")

    for batch in batches:
        if batch.num_rows and (found := rows(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]), False)):
            yield found
    if found := rows(np.zeros((3, 0), np.int64), True):
        yield found


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match all occurrences of a seed that has up to ``FEW``; rows come sorted by key, text and place.

    In a larger group each occurrence is matched with its hub. Texts in which
    the same stretch follows are matched with each other, first occurrence with
    first and so on: all of the first ``FEW``, and each further one with that of
    them which repeats the stretch most.
    """
    held, given = np.zeros((5, 0), np.int64), 0  # the first ``given`` rows are matched already

    def rows(new: np.ndarray, last: bool) -> pa.RecordBatch:
        nonlocal held, given
        both = np.concatenate([held, new], axis=1)
        key, text, at, hub, hub_at = both
        index = np.arange(len(key))
        groups, stretches, runs = _starts(key >> STRETCH_BITS), _starts(key), _starts(key, text)
        group, run = np.cumsum(groups) - 1, np.cumsum(runs) - 1
        edges = np.append(np.flatnonzero(groups), len(key))
        size, begin = np.diff(edges)[group], edges[group]
        open_from = len(key) if last else edges[-2]  # the last group may go on
        few = (size <= FEW) & (index < open_from)
        pairs = []
        for step in range(1, FEW):
            later = np.flatnonzero(few[step:] & (begin[step:] <= index[:-step])) + step
            pairs.append((later, text[later - step], at[later - step]))
        many = np.flatnonzero((size > FEW) & (index >= given))
        pairs.append((many, hub[many], hub_at[many]))
        turn = many[stretches[many] & ~groups[many]]
        pairs.append((turn, text[turn - 1], at[turn - 1]))
        run_edges = np.append(np.flatnonzero(runs), len(key))
        first_run = run[np.maximum.accumulate(np.where(stretches, index, 0))]
        number, place = run - first_run, index - run_edges[run]
        of = first_run[run_edges[:-1]]
        fullest = np.lexsort((-np.diff(run_edges) * (np.arange(len(of)) - of < FEW), of))  # at each stretch's first text
        early, late = many[number[many] < FEW], many[number[many] >= FEW]
        partners = [(late, fullest[first_run[late]])]
        for step in range(1, FEW):
            early = early[number[early] >= step]
            partners.append((early, run[early] - step))
        for later, other in partners:
            there = run_edges[other] + place[later]
            found = there < run_edges[other + 1]
            pairs.append((later[found], text[there[found]], at[there[found]]))
        if last or size[-1] <= FEW:
            held, given = both[:, open_from:], 0
        else:  # what tells that the group is large, and the texts that the last stretch's next ones are matched with
            kept = (index >= len(key) - FEW - 1) | (run == run[-1]) | (first_run == first_run[-1]) & (number < FEW)
            held, given = both[:, kept], int(kept.sum())
        own, b, b_at = (np.concatenate(c) for c in zip(*pairs))
        far = text[own] != b
        a, a_at, b, b_at = text[own][far], at[own][far], b[far], b_at[far]
        turned = a > b
        a, b, a_at, b_at = (np.where(turned, y, x) for x, y in ((a, b), (b, a), (a_at, b_at), (b_at, a_at)))
        return _batch([a, b, (a_at - b_at).astype(np.int32), b_at.astype(np.int32)], "a b shift at")

    for batch in batches:
        if batch.num_rows:
            yield rows(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]), False)
    if held.size:
        yield rows(np.zeros((5, 0), np.int64), True)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, runs) for every chain of two matches or more; rows come sorted by pair, shift and place.

    Matches with the same shift whose seeds touch are one run: shift, start and end in b.
    """
    def rows(a: np.ndarray, b: np.ndarray, shift: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        kept = _starts(a, b, shift, at)
        a, b, shift, at = a[kept], b[kept], shift[kept], at[kept]
        pairs = _starts(a, b)
        several = np.diff(np.append(np.flatnonzero(pairs), len(a)))[np.cumsum(pairs) - 1] > 1
        a, b, shift, at = a[several], b[several], shift[several], at[several]
        out: list[tuple] = []
        if len(a):
            new = _starts(a, b, shift)
            new[1:] |= np.diff(at) > SEED_WORDS
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(a))
            runs = np.stack([shift[first], at[first], at[last - 1] + SEED_WORDS], axis=1).astype(np.int32)
            counts = last - first
            edges = np.append(np.flatnonzero(_starts(a[first], b[first])), len(first)).tolist()
            for i, j in zip(edges, edges[1:]):
                own, count = runs[i:j], counts[i:j]
                found = [[0]] if j == i + 1 else chains(
                    [(s + p, p) for s, p, _ in own.tolist()], (SEED_WORDS * count).tolist())
                out.extend((a[first[i]], b[first[i]], own[c].tobytes()) for c in found if count[c].sum() > 1)
        columns = list(zip(*out)) or [()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["a", "b", "runs"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        own = [c.to_numpy() for c in batch.columns]
        own = own if held is None else [np.concatenate(c) for c in zip(held, own)]
        cut = np.flatnonzero(_starts(*own[:2]))[-1]
        held = [c[cut:] for c in own]
        if cut:
            yield rows(*(c[:cut] for c in own))
    if held is not None:
        yield rows(*held)


def chains(matches: list[tuple[int, int]], weight: list[int] | None = None, gap_cost: float = GAP_COST) -> list[list[int]]:
    """Best collinear chains of (place in a, place in b), each match in one chain at most, best first.

    Places grow along a chain in both texts. A chain's worth is the ``weight`` of
    every match, one seed's words if not given, less ``gap_cost`` for every word passed in either text.
    """
    places = {a: i + 1 for i, a in enumerate(sorted({a for a, _ in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(places) + 1)  # highest worth, carried to the texts' starts
    worth, previous = [0.0] * len(matches), [-1] * len(matches)
    order = sorted(range(len(matches)), key=lambda i: (matches[i][1], -matches[i][0]))
    for i in order:
        a, b = matches[i]
        best, at = (0.0, -1), places[a] - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        carried = best[0] - gap_cost * (a + b)
        if best[1] >= 0 and carried > 0:
            previous[i] = best[1]
        worth[i] = (weight[i] if weight else SEED_WORDS) + (carried if previous[i] >= 0 else 0.0)
        here, at = (worth[i] + gap_cost * (a + b), i), places[a]
        while at < len(tree):
            tree[at] = max(tree[at], here)
            at += at & -at
    used, found = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=worth.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def aligned(a: np.ndarray, b: np.ndarray, runs: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in both texts and whether their words agree, along a chain of (shift, start, end) and beyond its ends.

    Where the shift changes, words of one text are left out at the place that lets most others agree.
    """
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(start: int, end: int, shift: int) -> None:
        own = np.arange(start, end)
        parts.append((own + shift, own, a[start + shift : end + shift] == b[start:end]))

    shift, _, end = runs[0]
    start = max(0, -shift)
    for later, first, last in runs[1:]:
        if later != shift:
            skipped = max(0, shift - later)  # words of b alone
            high = first - skipped
            low = min(end, high)
            ours = a[low + shift : high + shift] == b[low:high]
            theirs = a[low + skipped + later : high + skipped + later] == b[low + skipped : high + skipped]
            turn = low + int(np.argmax(np.append(0, np.cumsum(ours.astype(int) - theirs))))
            add(start, turn, shift)
            n = abs(shift - later)
            gap = np.arange(n)
            parts.append((turn + shift + gap * (not skipped), turn + gap * bool(skipped), np.zeros(n, bool)))
            start, shift = turn + skipped, later
        end = last
    add(start, min(len(b), len(a) - shift), shift)
    return tuple(np.concatenate(c) for c in zip(*parts))


def alike(agree: np.ndarray, shortest: int = SHORTEST, likeness: float = LIKENESS) -> list[tuple[int, int]]:
    """Longest stretches of at least ``shortest`` of which a share of ``likeness`` agrees, without loose ends.

    A stretch could take in unrelated words around an exact passage; ends of
    which less than half agrees are therefore left out.
    """
    found, open_parts = [], [(0, len(agree))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < shortest:
            continue
        own = agree[low:high]
        sums = np.append(0, np.cumsum(own - likeness)) + 1e-9 * np.arange(len(own) + 1)
        highest = np.maximum.accumulate(sums[::-1])[::-1]
        ends = np.searchsorted(-highest, -sums, side="right") - 1
        start = int(np.argmax(ends - np.arange(len(ends))))
        end = int(ends[start])
        if end - start < shortest:
            continue
        half = np.append(0, np.cumsum(own - 0.5))
        end = start + shortest + int(np.argmax(half[start + shortest : end + 1]))
        start = end - shortest - int(np.argmin(half[start : end - shortest + 1][::-1]))
        found.append((low + start, low + end))
        open_parts += [(low, low + start), (low + end, high)]
    return found


def _by_hash(text: int) -> int:
    """Order of texts by their hash alone, which names the two texts of a passage whatever their lengths."""
    return ((text << LENGTH_BITS) + (1 << 63)) % (1 << 64)


PASSAGE = "a long, b long, a_start int, a_end int, b_start int, b_end int, likeness double"


def _passages(shortest: int, likeness: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align the texts of each chain; rows are (a, b, runs, letters of a and b, repeated words of a and b)."""
        for batch in _parts(batches):
            out: list[tuple] = []
            for a, b, runs, *letters in zip(*(c.to_pylist() for c in batch.columns)):
                runs = np.frombuffer(runs, np.int32).reshape(-1, 3)
                if _by_hash(a) > _by_hash(b):
                    a, b, letters = b, a, [letters[i] for i in (1, 0, 3, 2)]
                    runs = np.stack([-runs[:, 0], runs[:, 1] + runs[:, 0], runs[:, 2] + runs[:, 0]], axis=1)
                own, other, agree = aligned(*told_apart(*letters), runs.tolist())
                for i, j in alike(agree, shortest, likeness):
                    span = int(own[i]), int(own[j - 1]) + 1, int(other[i]), int(other[j - 1]) + 1
                    if min(span[1] - span[0], span[3] - span[2]) >= shortest:
                        out.append((a, b, *span, float(agree[i:j].mean())))
            kinds = (pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 7, kinds)],
                ["a", "b", "a_start", "a_end", "b_start", "b_end", "likeness"])
    return rows


def shared_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = SHORTEST, likeness: float = LIKENESS
) -> DataFrame:
    """(doc_id, start, end, other_id, other_start, other_end, likeness): passages also in another document.

    Positions count words (runs of anything but ASCII white space, A-Z lowered);
    a passage has ``shortest`` words or more in both texts, and a share of
    ``likeness`` of all its words agrees. Equal texts form a class named by its smallest doc_id: every
    other member gives one row, with the whole text as the passage, and
    passages between different texts are given for the classes' names. Every
    two of them have a row if up to ``FEW`` texts hold the passage. If more
    do, they are members of its group: each has a row with a text that
    holds it for all, at the same words of that text. Null
    and short texts share nothing; rows without a doc_id are left out, and
    repeated rows are one document. Other columns are ignored.
    """
    # Shorter texts have smaller numbers: of two texts, a is the one that costs less to bring to the other.
    size_class = F.ceil(F.log2(F.length(text) + 1)) - (1 << LENGTH_BITS - 1)
    number = F.shiftleft(size_class, 64 - LENGTH_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(text), LENGTH_BITS))
    rows = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("words"), number.alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select("text", "words").mapInArrow(_seed_rows, "key long, text long, at int")
    seed = F.shiftright("key", STRETCH_BITS)
    several = found.repartition(partitions, seed).sortWithinPartitions(seed, "text", "at").mapInArrow(
        _with_hub, "key long, text long, at int, hub long, hub_at int")
    matched = several.sortWithinPartitions("key", "text", "at").mapInArrow(
        _matches, "a long, b long, shift int, at int")
    # Seeds and matches take the most disk. Chains are few, so with them stored the rest can go before words are moved.
    with session_setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        chained = cut_lineage(
            matched.repartition(partitions, "a", "b").sortWithinPartitions("a", "b", "shift", "at").mapInArrow(
                _chained, "a long, b long, runs binary"))
    letters = rows.select("text", "words").mapInArrow(_letters, "text long, letters binary, often binary").dropDuplicates(["text"])
    a, b = (letters.select(F.col("text").alias(c), F.col("letters").alias(f"{c}_letters"), F.col("often").alias(f"{c}_often"))
            for c in ("a", "b"))
    passages = chained.join(a, "a").join(b, "b").select(
        "a", "b", "runs", "a_letters", "b_letters", "a_often", "b_often").mapInArrow(
        _passages(shortest, likeness), PASSAGE).distinct()
    size = F.regexp_count("words", F.lit(r"[^\x20\x09-\x0D]++"))
    texts = rows.select("doc_id", "text", size.alias("size"))
    names = texts.groupBy("text").agg(F.min("doc_id").alias("name"))
    a, b = (names.select(F.col("text").alias(c), F.col("name").alias(f"{c}_id")) for c in ("a", "b"))
    between = passages.join(a, "a").join(b, "b").select(
        F.col("b_id").alias("doc_id"), F.col("b_start").alias("start"), F.col("b_end").alias("end"),
        F.col("a_id").alias("other_id"), F.col("a_start").alias("other_start"), F.col("a_end").alias("other_end"), "likeness")
    copies = texts.join(names, "text").where((F.col("doc_id") != F.col("name")) & (F.col("size") >= shortest)).select(
        "doc_id", F.lit(0).alias("start"), F.col("size").alias("end"), F.col("name").alias("other_id"),
        F.lit(0).alias("other_start"), F.col("size").alias("other_end"), F.lit(1.0).alias("likeness")).distinct()
    return between.unionByName(copies)
