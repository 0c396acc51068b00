"""Staged and curated tables against their SQL statements."""

from __future__ import annotations

import pytest

from claimlake.plans import curated, duckdb_sql
from tests.compare import assert_matches

CASES = [
    (curated.staged_claims, duckdb_sql.STAGED_CLAIMS_SQL),
    (curated.staged_members, duckdb_sql.STAGED_MEMBERS_SQL),
    (curated.staged_providers, duckdb_sql.STAGED_PROVIDERS_SQL),
    (curated.claims_fact, duckdb_sql.CLAIMS_FACT_SQL),
    (curated.member_dimension, duckdb_sql.MEMBER_DIMENSION_SQL),
    (curated.provider_dimension, duckdb_sql.PROVIDER_DIMENSION_SQL),
    (curated.claims_summary, duckdb_sql.CLAIMS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert assert_matches(job(spark, folder), folder, sql) > 0
