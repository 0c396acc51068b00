"""Personal data in texts, found by labelers whose reliability is learned.

Strict patterns give base spans, which always count. Looser patterns propose
further candidates: numbers and addresses written with other separators or
spelled out. Several labelers (shape, check digits, gazetteers, context words)
vote on every candidate; expectation-maximization over the counts of vote
patterns estimates how reliable each labeler is, without any labelled data. A
span classifier is then trained on the estimates and decides which candidates
join the base spans.

All texts are read by Spark SQL functions; only counts of vote patterns and
features, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import exp, log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.sources.warehouse import cut_lineage

KINDS = ("email", "ip", "card", "phone")
LOCAL, LABEL = "A-Za-z0-9._%+-", "[A-Za-z0-9-]++"
OPEN, SHUT = r"[ ]?[\[(]", r"[\])][ ]?"

# Possessive and anchored to the start of a run, so long runs are read once;
# \G lets a match start in a run that the match before it has ended in.
BASE = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@{LABEL}(?:\.{LABEL})++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++{OPEN}at{SHUT}{LABEL}(?:(?:\.|{OPEN}dot{SHUT}){LABEL})++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9.])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
# Marks without which a text can't hold the kind, to spare most texts the pattern.
NEEDS = {("email", True): ("@",), ("phone", True): ("+",), ("email", False): ("(at", "[at"), ("ip", False): ("[.]",)}

# Words that announce personal data of a kind, and words that announce other numbers.
CUES = {
    "email": "mail|contact|write to|reach",
    "ip": r"\bip\b|host|server|address|client|login",
    "card": "card|visa|master|amex|credit|debit|payment",
    "phone": r"call|phone|tel\b|tel[.:]|fax|mobile|cell|contact|reach",
}
OTHER_NUMBERS = r"version|release|isbn|invoice|order|item|sku|serial|ref\b|ticket|section|chapter"
TOP_DOMAINS = "com|org|net|edu|gov|io|info|biz|de|fr|es|uk|eu|us|it|nl|ch|at|ca|au|jp"
LABELERS = ("pattern", "shape", "gazetteer", "context")
CONTEXT = 32
THRESHOLD = 0.9
ROUNDS = 25

SPAN = "struct<kind:string,base:boolean,start:int,end:int,value:string,before:string>"


def _matches(text: Column, kind: str, base: bool) -> Column:
    """The pattern's matches from left to right, with positions in code points and the text before them."""
    pattern = (BASE if base else LOOSE)[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    nothing = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{SPAN}>").alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(
            F.lit(kind).alias("kind"), F.lit(base).alias("base"), start.alias("start"), end.alias("end"),
            part["1"].alias("value"), F.lower(F.right(part["0"], F.lit(CONTEXT))).alias("before"))
        spans = F.coalesce(seen["spans"], F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.when(part["1"].isNull(), spans).otherwise(
            F.concat(spans, F.array(span))).alias("spans"))

    found = F.aggregate(parts, nothing, add, lambda seen: seen["spans"])
    if marks := NEEDS.get((kind, base)):
        possible = F.lit(False)
        for mark in marks:
            possible = possible | F.contains(text, F.lit(mark))
        found = F.when(possible, found)
    return F.coalesce(found, F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.array(*(F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))

    def worth(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(F.element_at(doubled, digit + 1))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match has the lengths, values and check digit of its kind."""
    count = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{PART}(?:\[?\.\]?{PART}){{3}}$")
    if kind == "card":
        return F.when(count.between(16, 19), _luhn(value)).otherwise(F.lit(False))
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def _valid_span(kind: str):
    return lambda span: _valid(kind, span["value"])


def of_kind(kind: str):
    """A test for filters over spans."""
    return lambda span: span["kind"] == kind


def candidates(text: Column) -> Column:
    """All base spans, then looser candidates that no base span of their kind overlaps, by kind and start."""
    text = F.coalesce(text, F.lit(""))
    base = [F.filter(_matches(text, k, True), _valid_span(k)) for k in KINDS]
    loose = [_matches(text, k, False) for k in KINDS]
    return F.concat(*base, *loose)


def _votes(span: Column) -> dict[str, Column]:
    """1 for personal data, -1 against, 0 undecided, by labeler."""
    value, kind = span["value"], span["kind"]
    digits = _digits(value)

    def by_kind(**tests: Column) -> Column:
        vote = F.lit(0)
        for name, test in tests.items():
            vote = F.when(kind == name, F.when(test, 1).otherwise(-1)).otherwise(vote)
        return vote

    known = F.lit(False)
    for name, words in CUES.items():
        known = known | ((kind == name) & span["before"].rlike(words))
    return {
        "pattern": F.when(span["base"], 1).otherwise(0),
        "shape": by_kind(**{k: _valid(k, value) for k in ("ip", "card", "phone")},
                         email=F.length(value).between(6, 254)),
        "gazetteer": by_kind(
            email=F.lower(value).rlike(rf"[. )\]](?:{TOP_DOMAINS})$"),
            ip=~value.rlike(r"^(?:0|22[4-9]|2[34][0-9]|25[0-5])\b"),
            card=digits.rlike("^(?:4|5[1-5]|2[2-7]|3|6)"),
            phone=digits.rlike("^(?:[2-9]|1[2-9])")),
        "context": F.when(known, 1).when(span["before"].rlike(OTHER_NUMBERS), -1).otherwise(0),
    }


def _features(span: Column) -> dict[str, Column]:
    """What the classifier sees of a span; each has a small fixed set of values."""
    value, before = span["value"], span["before"]
    return {
        "digits": F.least(F.length(_digits(value)), F.lit(20)).cast("string"),
        "separators": F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all(
            value, F.lit(r"[ ().@/_\[\]-]"), F.lit(0)))), ""),
        "after": F.when(before == "", "start").when(before.rlike(r"\s$"), "space").when(
            before.rlike(r"[\p{L}\p{N}]$"), "word").otherwise("mark"),
        **{name: vote.cast("string") for name, vote in _votes(span).items() if name != "pattern"},
    }


def estimate_labelers(counts: dict[tuple[int, ...], int], rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Probability that each vote pattern is personal data, from how often the patterns occur.

    Expectation-maximization with one accuracy for each labeler, starting from
    0.8. An undecided vote says nothing.
    """
    accuracy, share = [0.8] * len(LABELERS), 0.5
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes = share * prod(a if v > 0 else 1 - a for a, v in zip(accuracy, votes) if v)
            no = (1 - share) * prod(1 - a if v > 0 else a for a, v in zip(accuracy, votes) if v)
            belief[votes] = yes / (yes + no)
        total = sum(counts.values())
        share = (sum(n * belief[v] for v, n in counts.items()) + 1) / (total + 2)
        for i in range(len(LABELERS)):
            voted = sum(n for v, n in counts.items() if v[i])
            right = sum(n * (belief[v] if v[i] > 0 else 1 - belief[v]) for v, n in counts.items() if v[i])
            accuracy[i] = min(0.99, max(0.5, (right + 4) / (voted + 5)))
    return belief


@dataclass(frozen=True)
class SpanModel:
    """Log odds for each kind: its prior, and those of each feature value."""

    prior: dict[str, float]
    odds: dict[tuple[str, str, str], float]

    def accepts(self, span: Column) -> Column:
        """Whether the classifier takes a candidate for personal data."""
        total = F.lit(0.0)
        for kind, value in self.prior.items():
            total = F.when(span["kind"] == kind, F.lit(value)).otherwise(total)
        for name, feature in _features(span).items():
            entries = [(f"{k}:{v}", odds) for (k, n, v), odds in self.odds.items() if n == name]
            if entries:
                table = F.create_map(*(F.lit(x) for entry in entries for x in entry))
                total = total + F.coalesce(table[F.concat(span["kind"], F.lit(":"), feature)], F.lit(0.0))
        return total > log(THRESHOLD / (1 - THRESHOLD))


def train(found: DataFrame, column: str = "candidates") -> SpanModel:
    """Fit labeler reliabilities and the span classifier on every candidate of ``found``."""
    span = F.col("span")
    rows = found.select(F.explode(column).alias("span"))
    votes, features = _votes(span), _features(span)
    seen = rows.select(span["kind"].alias("kind"), F.array(*votes.values()).alias("votes"), F.array(
        *(F.concat(F.lit(f"{n}:"), f) for n, f in features.items())).alias("features"))
    # Kinds, vote patterns and feature values are few by construction.
    table = seen.select("kind", "votes", F.explode("features").alias("feature")).groupBy("kind", "votes", "feature").agg(
        F.count(F.lit(1)).alias("n")).collect()
    patterns: dict[str, dict[tuple[int, ...], int]] = defaultdict(dict)
    first = f"{next(iter(features))}:"
    for row in table:
        if row["feature"].startswith(first):
            own = patterns[row["kind"]]
            own[tuple(row["votes"])] = own.get(tuple(row["votes"]), 0) + row["n"]
    prior, odds = {}, {}
    for kind, counts in patterns.items():
        belief = estimate_labelers(counts)
        yes = 1 + sum(n * belief[v] for v, n in counts.items())
        no = 1 + sum(n * (1 - belief[v]) for v, n in counts.items())
        prior[kind] = log(yes / no)
        sums: dict[str, list[float]] = defaultdict(lambda: [0.5, 0.5])
        for row in table:
            if row["kind"] == kind:
                p = belief[tuple(row["votes"])]
                sums[row["feature"]][0] += row["n"] * p
                sums[row["feature"]][1] += row["n"] * (1 - p)
        for feature, (a, b) in sums.items():
            name, value = feature.split(":", 1)
            odds[kind, name, value] = log(a / yes) - log(b / no)
    return SpanModel(prior, odds)


def _overlap(a: Column, b: Column) -> Column:
    return (a["kind"] == b["kind"]) & (a["start"] < b["end"]) & (b["start"] < a["end"])


def chosen_spans(candidates_column: Column, model: SpanModel) -> Column:
    """Base spans and the accepted candidates that overlap none of them, by kind as listed, then start."""
    base = F.filter(candidates_column, lambda s: s["base"])
    more = F.filter(candidates_column, lambda s: ~s["base"] & model.accepts(s))
    added = F.when(F.size(more) > 0, F.filter(more, lambda s: ~F.exists(base, lambda b: _overlap(s, b)))).otherwise(more)
    spans = F.concat(base, added)
    return F.concat(*(F.array_sort(F.transform(
        F.filter(spans, of_kind(k)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))))
        for k in KINDS))


def private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row: arrays of (start, end, kind, base), positions in code points.

    A null or empty text has no spans. Repeated rows stay; other columns are ignored.
    """
    found = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), candidates(F.col(text)).alias("candidates")))
    return found.select("doc_id", chosen_spans(F.col("candidates"), train(found)).alias("spans"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of its text replaced by its kind in brackets, such as [email].

    Where spans of two kinds overlap, the one that starts first names the
    place. A null text stays null. All columns are kept.
    """
    model = train(docs.select(candidates(F.col(text)).alias("candidates")))
    # In columns of their own, candidates and spans are found once, however often they are read.
    found = docs.withColumn("_candidates", candidates(F.col(text)))
    spans = F.array_sort(chosen_spans(F.col("_candidates"), model))
    whole = F.col(text)

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(whole, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        name = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, replace, lambda done: F.concat(
        done["out"], F.substring(whole, done["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(whole.isNotNull(), clean)).select(*docs.columns)
