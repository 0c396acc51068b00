"""Quality jobs over the staged tables and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import CLAIMS, FEEDS, MEMBERS, PROVIDERS
from claimlake.operators import quality
from claimlake.operators.marts import claims_fact, member_dimension, provider_dimension
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.plans.inputs import staged
from claimlake.plans.loads import profile_tables, quarantine
from claimlake.sources.feeds import read_feed
from claimlake.sources.warehouse import Warehouse


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_empty(spark: SparkSession, folder: str, gate: bool = False) -> DataFrame:
    """Each staged table has at least one row; with ``gate`` the run fails otherwise."""
    # A staged table is empty exactly when its feed is, so no feed is deduplicated.
    report = quality.not_empty_report({f.table: read_feed(spark, folder, f) for f in FEEDS})
    return quality.enforce(report, "not_empty") if gate else report


def check_foreign_keys(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, gate: bool = False) -> DataFrame:
    """Orphan staged claims per relationship; with ``gate`` the run fails naming each and up to ten absent keys."""
    tables = staged(spark, folder, as_of)
    report = quality.foreign_key_report(*tables)
    return quality.enforce(report, "foreign_key", quality.orphan_sample(*tables)) if gate else report


def check_required_columns(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, gate: bool = False) -> DataFrame:
    """Missing values per required column; with ``gate`` one failure lists every column."""
    claims, members, providers = staged(spark, folder, as_of)
    report = quality.required_report({
        CLAIMS.table: (claims, CLAIMS.required),
        MEMBERS.table: (members, MEMBERS.required),
        PROVIDERS.table: (providers, PROVIDERS.required),
    })
    return quality.enforce(report, "required") if gate else report


def table_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile of every staged and curated table, one row per table and column."""
    claims, members, providers = staged(spark, folder, as_of)
    tables = {
        CLAIMS.table: claims,
        MEMBERS.table: members,
        PROVIDERS.table: providers,
        "curated_claims_fact": claims_fact(claims, members, providers, as_of),
        "curated_dim_members": member_dimension(members, as_of),
        "curated_dim_providers": provider_dimension(providers, as_of),
    }
    return profile_tables(tables)


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Key duplication in each raw feed."""
    return _union([quality.key_uniqueness(read_feed(spark, folder, f), f) for f in FEEDS])


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and blank values per column of each raw feed."""
    return _union([quality.missing_counts(read_feed(spark, folder, f), f.feed) for f in FEEDS])


def orphan_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged claims referencing an absent member or provider."""
    return quality.orphan_rows(*staged(spark, folder, as_of))


def distinct_orphan_keys(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct orphan keys per relationship with their claim counts."""
    return quality.distinct_orphan_keys(*staged(spark, folder, as_of))


def orphan_sample(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Up to ten orphan keys per relationship, for the referential gate's message."""
    return quality.orphan_sample(*staged(spark, folder, as_of), n=n)


def _quarantined(spark: SparkSession, table: str, rejects: DataFrame) -> DataFrame:
    wh = Warehouse.create(spark)
    quarantine(wh, table, rejects)
    return wh.table(table).select(*rejects.columns)


def claim_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw claim lines that fail validation, with reasons, written to a quarantine table."""
    return _quarantined(spark, "quarantine_claims", quality.claim_rejects(read_feed(spark, folder, CLAIMS)))


def member_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw member lines that fail validation, with reasons, written to a quarantine table."""
    return _quarantined(spark, "quarantine_members", quality.member_rejects(read_feed(spark, folder, MEMBERS)))


def provider_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw provider lines that fail validation, with reasons, written to a quarantine table."""
    return _quarantined(spark, "quarantine_providers", quality.provider_rejects(read_feed(spark, folder, PROVIDERS)))


def domain_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside each documented domain, per feed column."""
    return _union([quality.domain_checks(read_feed(spark, folder, f), f.feed) for f in FEEDS])
