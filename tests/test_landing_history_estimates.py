"""Landed-file parsing against a plain Python parser; history against SQL; estimates against exact counts."""

from __future__ import annotations

import csv
import math
import os
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F
import pytest
from claimlake.plans import duckdb_sql as sql
from claimlake.plans import estimates, history
from tests.compare import assert_matches, duckdb_rows


def _landing_rows(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT source_file, line_number, line FROM read_parquet('{os.path.join(folder, 'landing_lines.parquet')}')"
    ).fetchall()


def _brute_parse(folder, layout):
    """Plain parse of landed lines with Python's csv module, one line at a time."""
    files = defaultdict(dict)
    for f, n, line in _landing_rows(folder):
        if f.startswith(layout.landing_prefix):
            files[f][n] = line
    rows, rejected = [], []
    header = ",".join(layout.columns)
    for f, lines in files.items():
        first = lines.get(1, "")
        first = first[:-1] if first.endswith("\r") else first
        first = first[1:] if first.startswith("\ufeff") else first
        if first != header:
            rejected.append(f)
            continue
        for n, line in lines.items():
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=False))
            fields = [x if x != "" else None for x in fields][: len(layout.columns)]
            fields += [None] * (len(layout.columns) - len(fields))
            rows.append((f, n, *fields))
    return sorted(rows, key=lambda r: (r[0], r[1])), sorted(rejected)


HISTORY_CASES = [
    (history.member_dimension_history, sql.MEMBER_DIMENSION_HISTORY_SQL),
    (history.provider_network_history, sql.PROVIDER_NETWORK_HISTORY_SQL),
    (history.claims_fact_point_in_time, sql.CLAIMS_FACT_POINT_IN_TIME_SQL),
]


@pytest.mark.parametrize("job,statement", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_matches_sql(spark, request, job, statement, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, statement)


def test_current_member_version_matches_staging(spark, mid_dir):
    from claimlake.plans import curated

    current = history.member_dimension_history(spark, mid_dir).where("is_current").drop(
        "version", "valid_from", "valid_to", "is_current")
    staged = curated.staged_members(spark, mid_dir).drop("load_date")
    assert current.count() == staged.count()
    assert current.exceptAll(staged.select(*current.columns)).count() == 0


def _exact(folder, statement):
    return duckdb_rows(folder, statement)[1]


def test_approx_distinct_within_bounds(spark, mid_dir):
    exact = dict(_exact(mid_dir, sql._FACT_CTES + """
        SELECT service_date, count(DISTINCT member_id) FROM fact
        WHERE service_date IS NOT NULL AND member_id IS NOT NULL GROUP BY 1"""))
    got = {r.service_date: r.approx_members for r in estimates.approx_daily_distinct_members(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n <= 20 else abs(got[d] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    """v is a value of the group whose rank interval lies within tolerance of ceil(q * n)."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    tol = 0.01 * n + 1
    return v in values and below + 1 - tol <= target <= at_most + tol


def test_percentiles_within_rank_error(spark, mid_dir):
    rows = _exact(mid_dir, sql._FACT_CTES + """
        SELECT procedure_code, claim_amount FROM fact
        WHERE procedure_code IS NOT NULL AND claim_amount IS NOT NULL AND NOT isnan(claim_amount)""")
    by_code = defaultdict(list)
    for code, amount in rows:
        by_code[code].append(amount)
    got = estimates.approx_amount_percentiles(spark, mid_dir).collect()
    assert {r.procedure_code for r in got} == set(by_code)
    for r in got:
        values = by_code[r.procedure_code]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_lag_distribution_within_rank_error(spark, mid_dir):
    rows = _exact(mid_dir, f"""
        SELECT year(landed_at), month(landed_at), date_diff('day', {sql.date_sql('service_date')}, CAST(landed_at AS DATE))
        FROM claim_feed WHERE ({sql.date_sql('service_date')}) IS NOT NULL""")
    by_month = defaultdict(list)
    for y, m, lag in rows:
        by_month[(y, m)].append(lag)
    got = estimates.claim_lag_distribution(spark, mid_dir).collect()
    assert {(r.landing_year, r.landing_month) for r in got} == set(by_month)
    for r in got:
        values = by_month[(r.landing_year, r.landing_month)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50_lag, 0.5) and _rank_ok(values, r.p95_lag, 0.95)


def test_heavy_hitters_thresholds(spark, mid_dir):
    rows = _exact(mid_dir, f"WITH stg_claims AS ({sql.STAGED_CLAIMS_SQL}) SELECT diagnosis_code, count(*) FROM stg_claims GROUP BY 1")
    total = sum(n for _, n in rows)
    exact = {c: n for c, n in rows if c is not None}
    got = {r.diagnosis_code: r.approx_count for r in estimates.heavy_hitter_diagnoses(spark, mid_dir).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, n in got.items():
        assert abs(n - exact[code]) <= 0.001 * total


def test_audit_sample_sizes_and_repeatability(spark, mid_dir):
    rows = _exact(mid_dir, sql._FACT_CTES + """
        SELECT provider_id, count(*) FROM fact WHERE claim_status = 'approved' AND claim_id IS NOT NULL
        AND provider_id IS NOT NULL GROUP BY 1""")
    first = estimates.audit_sample(spark, mid_dir, seed=11).collect()
    again = estimates.audit_sample(spark, mid_dir, seed=11).collect()
    other = estimates.audit_sample(spark, mid_dir, seed=12).collect()
    assert sorted(first) == sorted(again)
    assert {r.claim_id for r in first} != {r.claim_id for r in other}
    per = Counter(r.provider_id for r in first)
    assert len({r.claim_id for r in first}) == len(first)
    for provider, n in rows:
        assert per.get(provider, 0) == math.ceil(0.01 * n)


def test_stratified_sample_is_the_k_smallest_hashes(spark):
    # Strata made up for the test: one large, one of a single item, and sizes around bucket edges.
    from claimlake.operators.sampling import stratified_sample

    items = [("big", f"c{i}") for i in range(5000)] + [("one", "x")] + [("mid", f"m{i}") for i in range(37)]
    rows = spark.createDataFrame(items, "s string, item string")
    for fraction in (0.01, 0.3, 1.0):
        got = stratified_sample(rows, "s", "item", fraction, 5).collect()
        hashed = spark.createDataFrame(items, "s string, item string").select(
            "s", "item", F.xxhash64(F.lit(5), F.col("item")).bitwiseAND(F.lit((1 << 53) - 1)).alias("h")).collect()
        want = set()
        by = defaultdict(list)
        for r in hashed:
            by[r.s].append((r.h, r.item))
        for s, lst in by.items():
            k = math.ceil(fraction * len(lst))
            want |= {(s, it) for _, it in sorted(lst)[:k]}
        assert {(r.s, r.item) for r in got} == want
        assert len(got) == len(want)


def test_versions_of_a_hot_key_span_segments(spark):
    # Rows made up for the test: one key with most rows and frequent changes, plus small keys.
    import random

    from claimlake.operators.history import versions

    rnd = random.Random(3)
    rows = [("hot", i, rnd.choice(["a", "b", None])) for i in range(3000)]
    rows += [(f"k{j}", i, rnd.choice(["a", "b"])) for j in range(40) for i in range(5)]
    rows += rows[::7]  # exact re-sends: equal rows tie on the whole order
    df = spark.createDataFrame(rows, "key string, t long, attr string").withColumn(
        "t", F.timestamp_seconds("t").cast("timestamp_ntz"))
    got = {(r.key, r.version): (r.attr, r.valid_from, r.valid_to) for r in versions(df, "key", ["attr"], ["attr"], "t").collect()}
    want = {}
    by_key = defaultdict(list)
    for k, t, a in rows:
        by_key[k].append((t, a))
    for k, seq in by_key.items():
        seq.sort(key=lambda x: (x[0], x[1] is None, x[1] or ""))
        starts = []
        for i, (t, a) in enumerate(seq):
            if i == 0 or a != seq[i - 1][1]:
                starts.append((t, a))
        for v, (t, a) in enumerate(starts, 1):
            nxt = starts[v][0] if v < len(starts) else None
            want[(k, v)] = (a, t, nxt)
    import datetime as dt

    def stamp(seconds):
        return None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)

    assert len(got) == len(want)
    for kv, (a, t, nxt) in want.items():
        assert got[kv] == (a, stamp(t), stamp(nxt)), kv
