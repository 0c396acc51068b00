"""End-to-end loads into the warehouse: staging, curated publication, merges and reloads.

Each load is safe to rerun: full loads replace, appends add new keys only,
merges replace by key, and a failed gate or an empty load writes nothing.
The ``(spark, folder)`` jobs at the bottom run a load into a given warehouse, or
a fresh database in the shared folder, and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import as_of_date, as_of_timestamp
from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS, FeedLayout
from claimlake.operators import marts, quality, routing
from claimlake.operators.monitoring import load_watermark, summary_reconciliation
from claimlake.operators.staging import stage_feed
from claimlake.plans.defaults import DEFAULT_AS_OF, DEFAULT_JOB
from claimlake.sources.feeds import read_feed, read_table
from claimlake.sources.landing import read_csv_feed
from claimlake.sources.warehouse import Warehouse, cut_lineage

CURATED_TABLES = ("curated_claims_fact", "curated_dim_members", "curated_dim_providers", "curated_claims_summary")
STAGING_TABLES = tuple(f.table for f in (CLAIMS, MEMBERS, PROVIDERS))


class EmptyLoad(RuntimeError):
    """Raised when a staging load has no rows; nothing is written."""


def stored_staging(wh: Warehouse, layout: FeedLayout) -> DataFrame:
    return wh.table(layout.table).select(*layout.staged_columns)


def stored(wh: Warehouse, table: str, columns) -> DataFrame:
    return wh.table(table).select(*columns)


def staging_load(wh: Warehouse, raw: DataFrame, layout: FeedLayout, as_of, mode: str = "full") -> DataFrame:
    """Type and deduplicate a feed, refuse an empty load, then write the staging table.

    ``full`` replaces the table; ``append`` adds keys not stored yet. Keeping
    the latest version of each key never empties a feed, so the raw feed tells
    whether there is anything to load.
    """
    if mode not in ("full", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    if raw.isEmpty():
        raise EmptyLoad(f"{layout.table}: the load has no rows; nothing was written")
    staged = stage_feed(raw, layout, as_of)
    if mode == "full":
        wh.replace_all(layout.table, staged)
    else:
        wh.append_new_keys(layout.table, staged, layout.key)
    return stored_staging(wh, layout)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, in table order then column order."""
    parts = [quality.table_profile(df, name).withColumn("_table_position", F.lit(i))
             for i, (name, df) in enumerate(tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_table_position", "column_position").drop("_table_position", "column_position")


def publish_curated(wh: Warehouse, claims: DataFrame, members: DataFrame, providers: DataFrame, as_of) -> None:
    """Replace both dimensions, then the fact, then the summary computed from the stored fact."""
    wh.replace_all("curated_dim_members", marts.member_dimension(members, as_of))
    wh.replace_all("curated_dim_providers", marts.provider_dimension(providers, as_of))
    wh.replace_all("curated_claims_fact", marts.claims_fact(claims, members, providers, as_of))
    fact = stored(wh, "curated_claims_fact", marts.FACT_COLUMNS)
    wh.replace_all("curated_claims_summary", marts.claims_summary(fact, as_of))


PROFILES_TABLE = "load_profiles"
PROFILE_COLUMNS = (
    "stage STRING, table_name STRING, column_name STRING, record_count BIGINT, column_count INT, "
    "key_column STRING, distinct_keys BIGINT, duplicate_rows BIGINT, missing_count BIGINT, missing_pct DOUBLE, "
    "load_timestamp TIMESTAMP_NTZ"
)


def record_profiles(wh: Warehouse, stage: str, tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Profile tables (one aggregation each), store the rows and return them as stored."""
    if PROFILES_TABLE not in wh.tables:
        wh.declare(PROFILES_TABLE, PROFILE_COLUMNS)
    rows = profile_tables(tables).select(F.lit(stage).alias("stage"), "*", as_of_timestamp(as_of).alias("load_timestamp"))
    kept = wh.table(PROFILES_TABLE).where(F.col("stage") != stage)
    wh.replace_all(PROFILES_TABLE, cut_lineage(kept.unionByName(rows)))
    return wh.table(PROFILES_TABLE).where(F.col("stage") == stage)


def gates_from_profile(profile: DataFrame, claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """The seventeen gate rows; emptiness and required columns come from the stored profile.

    Only the foreign-key check reads data again: the two key columns of the
    claims and the key columns of the parents.
    """
    required = []
    for layout in (CLAIMS, MEMBERS, PROVIDERS):
        required += [(layout.table, c) for c in layout.required]
    req = F.struct(F.col("table_name"), F.col("column_name"))
    wanted = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in required])
    not_empty = profile.groupBy("table_name").agg(F.max("record_count").alias("_n")).select(
        "table_name", F.lit("not_empty").alias("check_name"), F.lit("rows").alias("subject"),
        F.when(F.col("_n") > 0, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("violations"))
    missing = profile.where(F.array_contains(wanted, req)).select(
        "table_name", F.lit("required").alias("check_name"), F.col("column_name").alias("subject"),
        F.col("missing_count").alias("violations"))
    fk = quality.foreign_key_report(claims.select("patient_id", "provider_id"), members, providers)
    parts = not_empty.unionByName(missing).select(
        "table_name", "check_name", "subject", "violations", (F.col("violations") == 0).alias("passed"))
    return parts.unionByName(fk)


def curated_load(wh: Warehouse, as_of) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Gate the stored staging tables and publish the curated tables only when every gate passes.

    The staging tables are profiled once and stored in load_profiles; the
    gates reuse the profile and run completely before any curated write.
    Returns the gate report, the staging profile and, after publication, the
    curated profile. Only the seventeen report rows come back to the driver.
    """
    spark = wh.spark
    claims, members, providers = (stored_staging(wh, f) for f in (CLAIMS, MEMBERS, PROVIDERS))
    staging_profile = record_profiles(
        wh, "staging", {CLAIMS.table: claims, MEMBERS.table: members, PROVIDERS.table: providers}, as_of)
    report = gates_from_profile(staging_profile, claims, members, providers)
    rows = report.collect()
    report = spark.createDataFrame(rows, report.schema)
    if not all(r.passed for r in rows):
        return report, staging_profile, None
    publish_curated(wh, claims, members, providers, as_of)
    curated_profile = record_profiles(wh, "curated", {
        "curated_claims_fact": stored(wh, "curated_claims_fact", marts.FACT_COLUMNS),
        "curated_dim_members": stored(wh, "curated_dim_members", marts.MEMBER_DIM_COLUMNS),
        "curated_dim_providers": stored(wh, "curated_dim_providers", marts.PROVIDER_DIM_COLUMNS),
    }, as_of)
    return report, staging_profile, curated_profile


QUARANTINE_TABLES = {f.table: f"quarantined_{f.table.removeprefix('stg_')}" for f in (CLAIMS, MEMBERS, PROVIDERS)}


def publish_clean(
    wh: Warehouse, claims: DataFrame, members: DataFrame, providers: DataFrame, as_of, strict: bool = False
) -> None:
    """Publish the staged rows that pass every gate and quarantine the others with all their reasons.

    With ``strict`` the load fails, before anything is written, when a claim
    has no staged member or provider; the failure names up to ten absent keys
    of each relationship.
    """
    if strict:
        quality.enforce(quality.foreign_key_report(claims, members, providers), "foreign_key",
                        quality.orphan_sample(claims, members, providers))
    routed = [cut_lineage(rows) for rows in routing.with_reasons(claims, members, providers)]
    for table, rows in zip(QUARANTINE_TABLES.values(), routed):
        quarantine(wh, table, routing.held_back(rows))
    publish_curated(wh, *(routing.published(rows) for rows in routed), as_of)


def load_report(wh: Warehouse) -> DataFrame:
    """Row count of every staging and curated table, read back from storage."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(t).alias("table_name"), "record_count") for t in STAGING_TABLES + CURATED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_listing(wh: Warehouse) -> DataFrame:
    """Loaded (service_year, service_month) partitions of the stored fact, NULLs included, as the catalog lists them."""
    listed = wh.spark.sql(f"SHOW PARTITIONS {wh.name('curated_claims_fact')}")
    return listed.select(*[
        F.regexp_extract("partition", f"{c}=([^/]*)", 1).try_cast("int").alias(c) for c in wh.partitions("curated_claims_fact")])


def merge_fact(wh: Warehouse, batch_fact: DataFrame) -> None:
    """Replace stored fact rows of the batch's claims and insert new claims.

    A claim whose service month changed leaves its old partition; only
    partitions holding an old or a new version are rewritten.
    """
    wh.upsert("curated_claims_fact", batch_fact, "claim_id")


def reload_fact_month(wh: Warehouse, fact: DataFrame, year: int, month: int) -> None:
    """Replace exactly one service month of the stored fact with that month of ``fact``."""
    month_rows = fact.where((F.col("service_year") == year) & (F.col("service_month") == month))
    wh.replace_partition("curated_claims_fact", {"service_year": year, "service_month": month}, month_rows)


def set_watermark(wh: Warehouse, job: str, day) -> None:
    """Leave exactly one watermark row for ``job``, at ``day``; other jobs' rows stay."""
    current = wh.table("etl_metadata")
    others = current.where(~(F.col("job_name") == F.lit(job)) | F.col("job_name").isNull())
    mark = wh.spark.range(1).select(F.lit(job).alias("job_name"), as_of_date(day).alias("last_processed_date"))
    wh.replace_all("etl_metadata", cut_lineage(others.unionByName(mark)))


def landed_between(raw: DataFrame, after_day, until_day) -> DataFrame:
    """Feed rows landed on a day after ``after_day`` (all when NULL) and not after ``until_day``."""
    day = F.to_date("landed_at")
    cond = day <= as_of_date(until_day)
    if after_day is not None:
        cond = cond & (day > F.lit(after_day))
    return raw.where(cond)


def incremental_claims_load(wh: Warehouse, raw: DataFrame, as_of, job: str = DEFAULT_JOB) -> DataFrame:
    """Stage claims landed after the job's watermark, upsert them by claim_id, advance the mark.

    Returns the staged batch that was written; a rerun with the same ``as_of``
    finds no qualifying rows and writes nothing.
    """
    mark = load_watermark(wh.table("etl_metadata"), job).first().last_processed_date
    batch = stage_feed(landed_between(raw, mark, as_of), CLAIMS, as_of)
    batch = cut_lineage(batch)
    if not batch.isEmpty():
        wh.upsert(CLAIMS.table, batch, CLAIMS.key)
    set_watermark(wh, job, as_of)
    return batch


# ------------------------------------------------------------------ jobs


def _full_staging(spark: SparkSession, folder: str, as_of, warehouse: Warehouse | None = None) -> Warehouse:
    wh = warehouse or Warehouse.create(spark)
    for layout in (CLAIMS, MEMBERS, PROVIDERS):
        staging_load(wh, read_feed(spark, folder, layout), layout, as_of)
    return wh


def claims_staging_load(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, mode: str = "full", warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the claims feed into stg_claims and return the stored table."""
    return staging_load(warehouse or Warehouse.create(spark), read_feed(spark, folder, CLAIMS), CLAIMS, as_of, mode)


def members_staging_load(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, mode: str = "full", warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the members feed into stg_members and return the stored table."""
    return staging_load(warehouse or Warehouse.create(spark), read_feed(spark, folder, MEMBERS), MEMBERS, as_of, mode)


def providers_staging_load(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, mode: str = "full", warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the providers feed into stg_providers and return the stored table."""
    return staging_load(warehouse or Warehouse.create(spark), read_feed(spark, folder, PROVIDERS), PROVIDERS, as_of, mode)


def staging_load_from_csv(
    wh: Warehouse, spark: SparkSession, path: str, layout: FeedLayout, as_of, mode: str = "full"
) -> DataFrame:
    """Load a folder of the feed's CSV files (strict header) into its staging table."""
    return staging_load(wh, read_csv_feed(spark, path, layout), layout, as_of, mode)


def staging_freshness(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest load date and row count of stg_claims after a claims load."""
    stg = claims_staging_load(spark, folder, as_of)
    return stg.agg(F.max("load_date").alias("last_load"), F.count(F.lit(1)).alias("record_count"))


def curated_load_job(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all feeds, gate them and publish the curated tables when every gate passes."""
    report, _, _ = curated_load(_full_staging(spark, folder, as_of, warehouse), as_of)
    return report


def clean_claims_publish(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, strict: bool = False, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish what passes every gate, quarantine the rest, and return the published fact."""
    wh = warehouse or Warehouse.create(spark)
    staged = (stage_feed(read_feed(spark, folder, f), f, as_of) for f in (CLAIMS, MEMBERS, PROVIDERS))
    publish_clean(wh, *staged, as_of, strict)
    return stored(wh, "curated_claims_fact", marts.FACT_COLUMNS)


def load_report_job(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Row counts of every stored table after a full build without gates."""
    wh = _full_staging(spark, folder, as_of, warehouse)
    publish_curated(wh, *(stored_staging(wh, f) for f in (CLAIMS, MEMBERS, PROVIDERS)), as_of)
    return load_report(wh)


def partition_listing_job(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Service months stored in the claims fact after it is written."""
    wh = warehouse or Warehouse.create(spark)
    claims, members, providers = (stage_feed(read_feed(spark, folder, f), f, as_of) for f in (CLAIMS, MEMBERS, PROVIDERS))
    wh.replace_all("curated_claims_fact", marts.claims_fact(claims, members, providers, as_of))
    return partition_listing(wh)


DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def fact_claim_upsert(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the claims landed after ``cutoff`` into the stored fact and return it.

    The fact of a given ``warehouse`` is merged into as it is; a new one is
    first filled with the claims landed up to the cutoff.
    """
    wh = warehouse or Warehouse.create(spark)
    raw = read_feed(spark, folder, CLAIMS)
    members = stage_feed(read_feed(spark, folder, MEMBERS), MEMBERS, as_of)
    providers = stage_feed(read_feed(spark, folder, PROVIDERS), PROVIDERS, as_of)
    limit = F.lit(dt.datetime.fromisoformat(str(cutoff)).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if warehouse is None:
        before = stage_feed(raw.where(F.col("landed_at") <= limit), CLAIMS, as_of)
        wh.replace_all("curated_claims_fact", marts.claims_fact(before, members, providers, as_of))
    batch = stage_feed(raw.where(F.col("landed_at") > limit), CLAIMS, as_of)
    merge_fact(wh, marts.claims_fact(batch, members, providers, as_of))
    return stored(wh, "curated_claims_fact", marts.FACT_COLUMNS)


def fact_month_reload(
    spark: SparkSession, folder: str, year: int = 2025, month: int = 6, as_of=DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild one service month of the stored fact and return that month as stored.

    Other months of a given ``warehouse`` stay as they are; a new one is filled first.
    """
    wh = warehouse or Warehouse.create(spark)
    claims, members, providers = (stage_feed(read_feed(spark, folder, f), f, as_of) for f in (CLAIMS, MEMBERS, PROVIDERS))
    fact = marts.claims_fact(claims, members, providers, as_of)
    if warehouse is None:
        wh.replace_all("curated_claims_fact", fact)
    reload_fact_month(wh, fact, year, month)
    return stored(wh, "curated_claims_fact", marts.FACT_COLUMNS).where(
        (F.col("service_year") == year) & (F.col("service_month") == month)
    )


def claims_incremental_load_job(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, job: str = DEFAULT_JOB, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the claims landed since the job's watermark into stg_claims and advance the watermark.

    A given ``warehouse`` goes on from its own watermark; a new one takes the
    watermark from ``folder`` and is first caught up to it.
    """
    if warehouse is not None:
        return incremental_claims_load(warehouse, read_feed(spark, folder, CLAIMS), as_of, job)
    wh = Warehouse.create(spark)
    wh.replace_all("etl_metadata", read_table(spark, folder, "etl_metadata"))
    raw = read_feed(spark, folder, CLAIMS)
    mark = load_watermark(wh.table("etl_metadata"), job).first().last_processed_date
    if mark is not None:
        previous = stage_feed(landed_between(raw, None, mark), CLAIMS, mark)
        if not previous.isEmpty():
            wh.replace_all(CLAIMS.table, previous)
    return incremental_claims_load(wh, raw, as_of, job)


def summary_reconciliation_job(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish fact and summary, then reconcile the stored summary with the stored fact by day."""
    wh = _full_staging(spark, folder, as_of, warehouse)
    publish_curated(wh, *(stored_staging(wh, f) for f in (CLAIMS, MEMBERS, PROVIDERS)), as_of)
    return summary_reconciliation(
        stored(wh, "curated_claims_fact", marts.FACT_COLUMNS),
        stored(wh, "curated_claims_summary", marts.SUMMARY_COLUMNS),
    )


def quarantine(wh: Warehouse, table: str, rejects: DataFrame) -> None:
    """Replace a quarantine table (created on first use) with rejected raw lines and their reasons."""
    name = wh.name(table)
    if not wh.spark.catalog.tableExists(f"{wh.database}.{table}"):
        rejects.limit(0).write.format("parquet").saveAsTable(name)
    rejects.select(*wh.table(table).columns).write.insertInto(name, overwrite=True)
