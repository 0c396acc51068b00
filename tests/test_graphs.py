"""Graph jobs against plain Python versions over the same staged rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from claimlake.operators import graphs as operators
from claimlake.plans import curated
from claimlake.plans import duckdb_sql as sql


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return groups


def _pagerank(adj, d=0.85, rounds=500):
    nodes = sorted(adj)
    n = len(nodes)
    wsum = {p: sum(adj[p].values()) for p in nodes}
    s = {p: 1.0 / n for p in nodes}
    for _ in range(rounds):
        s = {p: (1 - d) / n + d * sum(s[q] * w / wsum[q] for q, w in adj[p].items()) for p in nodes}
    return s


@pytest.mark.parametrize("min_shared", [1, 25])
def test_shared_patient_components_equal_brute_force(spark, odd_dir, min_shared):
    # Made-up visits tie providers together in chains, next to a patient whom everyone has seen.
    visits = [(f"X{i}-{p}", f"Q{p + step}") for p in (0, 1, 5, 6, 7) for step in (0, 1) for i in range(24 + p % 5)]
    visits += [("everyone", f"Q{i}") for i in range(60)] + [(None, "Q1"), ("X1", None)]
    rows = spark.createDataFrame(visits, "patient_id string, provider_id string").unionByName(
        curated.staged_claims(spark, odd_dir).select("patient_id", "provider_id"))
    patients = defaultdict(set)
    for r in rows.collect():
        if r.patient_id is not None and r.provider_id is not None:
            patients[r.provider_id].add(r.patient_id)
    found = _components(patients, [(a, b) for a, b in combinations(patients, 2) if len(patients[a] & patients[b]) >= min_shared])
    want = {(p, min(group), len(group)) for group in found.values() for p in group if len(group) > 1}
    assert {tuple(r) for r in operators.shared_patient_components(rows, min_shared).collect()} == want
    assert len({r[1] for r in want}) > (min_shared > 1)
