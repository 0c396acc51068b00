"""Quality checks as report DataFrames, plus a gate that raises on failures.

Every check of one table is a single aggregation, so a table is scanned once
per report however many columns are checked; only report rows (a handful per
table) ever reach the driver, and only when a gate is enforced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from claimlake.functions import feed_amount, feed_date, text_is_blank
from claimlake.layouts import (
    CLAIM_STATUSES,
    CLAIMS,
    GENDERS,
    MEMBER_STATUSES,
    MEMBERS,
    NETWORK_STATUSES,
    PLAN_TYPES,
    PROVIDERS,
    FeedLayout,
)
from claimlake.operators.joins import keys_absent

REPORT_COLUMNS = ("table_name", "check_name", "subject", "violations", "passed")


class GateFailure(RuntimeError):
    """Raised when a quality gate finds violations; the message lists them all."""


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report(df: DataFrame) -> DataFrame:
    return df.select(
        "table_name", "check_name", "subject",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating columns; the text 'NaN' is not missing."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def not_empty_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: violations 1 when it has no rows. Stops at the first row."""
    parts = [
        df.limit(1).agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(name).alias("table_name"), F.lit("not_empty").alias("check_name"),
            F.lit("rows").alias("subject"), (F.lit(1) - F.col("_n")).alias("violations"),
        )
        for name, df in tables.items()
    ]
    return _report(_union(parts))


def foreign_key_report(
    claims: DataFrame, members: DataFrame, providers: DataFrame, table_name: str = CLAIMS.table
) -> DataFrame:
    """Orphan claim rows per relationship; a NULL key is always an orphan."""
    rels = (("patient_id", members, "member_id"), ("provider_id", providers, "provider_id"))
    parts = [
        keys_absent(claims.select(child_key), parent, child_key, parent_key)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table_name).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                F.lit(child_key).alias("subject"), "violations")
        for child_key, parent, parent_key in rels
    ]
    return _report(_union(parts))


def required_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Missing values per required column, one aggregation per table."""
    parts = []
    for name, (df, columns) in tables.items():
        wide = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in columns])
        long = wide.unpivot([], list(columns), "subject", "violations")
        parts.append(long.select(F.lit(name).alias("table_name"), F.lit("required").alias("check_name"),
                                 "subject", "violations"))
    return _report(_union(parts))


def enforce(report: DataFrame, context: str = "", orphans: DataFrame | None = None) -> DataFrame:
    """Raise one GateFailure naming every failed check and its count; else return the report.

    ``orphans`` is an ``orphan_sample``, read only on failure: its keys end the message.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        lines = [f"{r.table_name}.{r.subject} {r.check_name}: {r.violations}" for r in failed]
        if orphans is not None:
            lines += [f"{r.relationship} absent: {r.orphan_key}" for r in orphans.collect()]
        prefix = f"{context}: " if context else ""
        raise GateFailure(prefix + "quality gate failed; " + "; ".join(lines))
    return report


def orphan_rows(claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims whose member or provider is absent, one row per relationship and claim."""
    cols = ["claim_id", "patient_id", "provider_id"]
    member = keys_absent(claims.select(*cols), members, "patient_id", "member_id")
    provider = keys_absent(claims.select(*cols), providers, "provider_id", "provider_id")
    return member.select(F.lit("member").alias("relationship"), *cols).unionByName(
        provider.select(F.lit("provider").alias("relationship"), *cols)
    )


def distinct_orphan_keys(claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Each distinct orphan key per relationship with the number of claims carrying it."""
    rows = orphan_rows(claims, members, providers)
    keyed = rows.select(
        "relationship",
        F.when(F.col("relationship") == "member", F.col("patient_id")).otherwise(F.col("provider_id")).alias("orphan_key"),
    )
    return keyed.groupBy("relationship", "orphan_key").agg(F.count(F.lit(1)).alias("orphan_rows"))


def orphan_sample(
    claims: DataFrame, members: DataFrame, providers: DataFrame, n: int = 10
) -> DataFrame:
    """Up to ``n`` distinct orphan keys per relationship, smallest first, NULL last.

    Each relationship is a distributed top-n (per-partition top-n, then a merge).
    """
    keys = distinct_orphan_keys(claims, members, providers)
    parts = [
        keys.where(F.col("relationship") == rel).select("relationship", "orphan_key")
        .orderBy(F.col("orphan_key").asc_nulls_last()).limit(n)
        for rel in ("member", "provider")
    ]
    return _union(parts)


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, columns, key distinctness (NULL as a value) and missing values.

    ``column_position`` (0-based) keeps the table's column order for sorting.
    """
    key = df.columns[0]
    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(F.col(key))).alias("_distinct"),
    ] + [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    long = wide.select(
        "_rows", "_distinct",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
            for i, c in enumerate(df.columns)
        ])).alias("_c"),
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.pos").alias("column_position"),
        F.col("_rows").alias("record_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(key).alias("key_column"),
        F.col("_distinct").alias("distinct_keys"),
        (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"),
        F.col("_c.missing_count").alias("missing_count"),
        percent("_c.missing_count", "_rows").alias("missing_pct"),
    )


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to two decimals; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    # In whole hundredths: twice the share plus one half, divided without a remainder.
    doubled = p * 20000 + w
    parts = F.when(w != 0, w * 2)
    return ((doubled - doubled % parts) / parts / 100).cast("double")


def key_uniqueness(raw: DataFrame, layout: FeedLayout) -> DataFrame:
    """Rows, distinct keys (NULL and '' each one value), surplus rows and exact copies."""
    stats = raw.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct(F.struct(F.col(layout.key))).alias("distinct_keys"),
        F.count_distinct(F.struct(*[F.col(c) for c in raw.columns])).alias("_distinct_rows"),
    )
    return stats.select(
        F.lit(layout.feed).alias("table_name"),
        F.lit(layout.key).alias("key_column"),
        "record_count",
        "distinct_keys",
        (F.col("record_count") - F.col("distinct_keys")).alias("duplicate_rows"),
        (F.col("record_count") - F.col("_distinct_rows")).alias("exact_duplicate_rows"),
    )


def missing_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """Per column of a raw feed: NULLs, empty or blank text, and the NULL share; one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(raw.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if f.dataType.typeName() == "string":
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_e{i}"))
    wide = raw.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("missing_count"),
                 F.col(f"_e{i}").alias("empty_count"))
        for i, f in enumerate(raw.schema.fields)
    ])).alias("_c"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("record_count"),
        F.col("_c.missing_count").alias("missing_count"),
        F.col("_c.empty_count").alias("empty_count"),
        percent("_c.missing_count", "_rows").alias("missing_pct"),
    )


def _reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    return F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in rules])


def _rejects(raw: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    return raw.withColumn("reasons", _reasons(rules)).where(F.col("reasons") != "")


def _outside(c: str, domain: Sequence[str]) -> Column:
    """Not exactly one of the domain values; NULL counts as outside."""
    return F.col(c).isNull() | ~F.col(c).isin(*domain)


def claim_rejects(raw: DataFrame) -> DataFrame:
    """Raw claim lines failing a rule, every repeat kept, with their reasons in rule order."""
    amount = feed_amount("amount")
    return _rejects(raw, [
        ("missing_claim_id", text_is_blank("claim_id")),
        ("missing_patient_id", text_is_blank("patient_id")),
        ("missing_provider_id", text_is_blank("provider_id")),
        ("bad_amount", amount.isNull() | F.isnan(amount)),
        ("bad_service_date", feed_date("service_date").isNull()),
        ("bad_status", _outside("claim_status", CLAIM_STATUSES)),
    ])


def member_rejects(raw: DataFrame) -> DataFrame:
    """Raw member lines failing a rule, with their reasons in rule order."""
    return _rejects(raw, [
        ("missing_first_name", text_is_blank("first_name")),
        ("missing_last_name", text_is_blank("last_name")),
        ("bad_date_of_birth", feed_date("date_of_birth").isNull()),
        ("bad_enrollment_date", feed_date("enrollment_date").isNull()),
        ("bad_gender", _outside("gender", GENDERS)),
        ("bad_plan_type", _outside("plan_type", PLAN_TYPES)),
        ("bad_status", _outside("status", MEMBER_STATUSES)),
    ])


def provider_rejects(raw: DataFrame) -> DataFrame:
    """Raw provider lines failing a rule, with their reasons in rule order."""
    return _rejects(raw, [
        ("bad_npi", F.col("npi").isNull() | ~F.col("npi").rlike(r"^[0-9]{10}\z")),
        ("missing_provider_name", text_is_blank("provider_name")),
        ("missing_specialty", text_is_blank("specialty")),
        ("bad_network_status", _outside("network_status", NETWORK_STATUSES)),
        ("bad_credential_date", feed_date("credential_date").isNull()),
    ])


# Documented domains per feed and column: a list of exact values or a pattern.
DOMAINS = {
    CLAIMS.feed: {"claim_status": CLAIM_STATUSES},
    MEMBERS.feed: {"gender": GENDERS, "zip_code": r"^[0-9]{5}\z", "plan_type": PLAN_TYPES,
                   "status": MEMBER_STATUSES},
    PROVIDERS.feed: {"npi": r"^[0-9]{10}\z", "zip_code": r"^[0-9]{5}\z", "network_status": NETWORK_STATUSES},
}


def domain_checks(raw: DataFrame, table_name: str) -> DataFrame:
    """Per checked column: non-NULL values, values outside the domain, distinct bad values."""
    aggs = []
    columns = list(DOMAINS[table_name].items())
    for i, (c, domain) in enumerate(columns):
        bad = ~F.col(c).rlike(domain) if isinstance(domain, str) else ~F.col(c).isin(*domain)
        bad_value = F.when(F.col(c).isNotNull() & bad, F.col(c))
        aggs += [F.count(c).alias(f"_c{i}"), F.count(bad_value).alias(f"_v{i}"),
                 F.count_distinct(bad_value).alias(f"_d{i}")]
    wide = raw.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("checked"),
                 F.col(f"_v{i}").alias("violations"), F.col(f"_d{i}").alias("distinct_bad"))
        for i, (c, _) in enumerate(columns)
    ])).alias("_c"))
    return long.select(F.lit(table_name).alias("table_name"), "_c.*")
