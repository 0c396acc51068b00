"""Dated versions of dimension attributes (type 2 history) and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.layouts import MEMBERS
from claimlake.operators.staging import type_feed
from claimlake.sources.warehouse import cut_lineage

MEMBER_ATTRIBUTES = tuple(c for c in MEMBERS.columns if c != MEMBERS.key)


def versions(
    rows: DataFrame,
    key: str,
    attributes: Sequence[str],
    tie_columns: Sequence[str],
    time_column: str = "landed_at",
    largest_tie_first: bool = False,
) -> DataFrame:
    """Collapse each key's rows, in landing order, into runs of unchanged attributes.

    Rows are ordered by ``time_column`` then ``tie_columns``: ascending text,
    NULLs last, or just the reverse with ``largest_tie_first``. A row opens a new version when its attributes differ from the
    previous row's, NULLs comparing equal. Each version keeps its attributes,
    ``valid_from`` (first row's time), ``valid_to`` (next version's start) and
    ``is_current``.

    A key's rows are never gathered in one task: the rows are range
    partitioned on (key, order), so a hot key spans several segments; runs
    are found inside each segment, and a small table of segment ends
    stitches neighbouring segments of a key and offsets the version numbers.
    ``valid_to`` comes from a join on (key, version + 1).
    """
    order = [F.col(time_column).asc()] + [
        F.col(c).desc_nulls_first() if largest_tie_first else F.col(c).asc_nulls_last() for c in tie_columns]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = list(dict.fromkeys([key, time_column, *tie_columns, *attributes]))
    # Segment numbers depend on the sampled range bounds, so they are fixed
    # once, in a reliable checkpoint, before the two branches that use them.
    ranged = cut_lineage(rows.select(*cols).repartitionByRange(parts, F.col(key).asc_nulls_last(), *order).withColumns({
        "_seg": F.spark_partition_id(),
        "_attrs": F.struct(*[F.col(c) for c in attributes]),
    }))
    in_seg = Window.partitionBy(key, "_seg").orderBy(*order)
    marked = ranged.withColumn("_pos", F.row_number().over(in_seg)).withColumn(
        "_inner_new", (F.col("_pos") > 1) & ~F.lag("_attrs").over(in_seg).eqNullSafe(F.col("_attrs")))
    ends = marked.groupBy(key, "_seg").agg(
        F.min(F.struct("_pos", "_attrs")).getField("_attrs").alias("_first"),
        F.max(F.struct("_pos", "_attrs")).getField("_attrs").alias("_last"),
        F.count_if("_inner_new").alias("_inner"),
    )
    by_seg = Window.partitionBy(key).orderBy("_seg")
    stitched = ends.withColumn(
        "_first_new", ~F.lag("_last").over(by_seg).eqNullSafe(F.col("_first"))
    ).withColumn(
        "_offset", F.coalesce(F.sum(F.col("_inner") + F.col("_first_new").cast("long")).over(
            by_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(key, "_seg", "_first_new", "_offset")
    flagged = marked.join(stitched, [key, "_seg"]).withColumn(
        "_new", F.when(F.col("_pos") == 1, F.col("_first_new")).otherwise(F.col("_inner_new")).cast("long"))
    # Rows that tie on the order keep the order of _pos, so the running count
    # follows exactly the rows whose change flags were computed.
    by_pos = Window.partitionBy(key, "_seg").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("version", (F.col("_offset") + F.sum("_new").over(by_pos)).cast("int"))
    per_version = numbered.groupBy(key, "version").agg(
        F.min(time_column).alias("valid_from"), F.first("_attrs", ignorenulls=True).alias("_attrs"))
    following = per_version.select(
        F.col(key).alias("_next_key"), (F.col("version") - 1).alias("_prev_version"), F.col("valid_from").alias("valid_to"))
    dated = per_version.join(
        following,
        (per_version[key] == following["_next_key"]) & (per_version["version"] == following["_prev_version"]),
        "left",
    )
    return dated.select(
        key, "version", *[F.col(f"_attrs.{c}").alias(c) for c in attributes], "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def member_history(member_feed: DataFrame) -> DataFrame:
    """Type 2 history of member attributes, typed as in staging.

    Landing-time ties are broken on the raw text of the remaining columns, so
    the raw text rides along next to the typed attributes. The smallest text
    comes last, because that is the row staging keeps.
    """
    ties = list(MEMBER_ATTRIBUTES) + ["source_file"]
    raw = member_feed.select(MEMBERS.key, "landed_at", *MEMBER_ATTRIBUTES, "source_file",
                             *[F.col(c).alias(f"_raw_{c}") for c in ties])
    typed = type_feed(raw, MEMBERS)
    out = versions(typed, MEMBERS.key, MEMBER_ATTRIBUTES, [f"_raw_{c}" for c in ties], largest_tie_first=True)
    return out.select(MEMBERS.key, "version", *MEMBER_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def provider_network_history(provider_feed: DataFrame) -> DataFrame:
    """Versions of each provider's raw network status, in landing order."""
    out = versions(provider_feed, "provider_id", ["network_status"], ["network_status"])
    return out.select("provider_id", "version", "network_status", "valid_from", "valid_to", "is_current")


def as_of_version(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    history_key: str,
    day_column: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Attach the history version on record on each fact's day (left join).

    The version is the one with the greatest ``valid_from`` before the start
    of the following day, or version 1 when the day precedes all versions.
    Versions are contiguous, so exactly one matches: an equi-join on the key
    with a range condition, no pairs beyond a key's own versions.
    """
    side = history.select(
        F.col(history_key).alias("_hkey"), F.col("version").alias("_hversion"),
        F.col("valid_from").alias("_hfrom"), F.col("valid_to").alias("_hto"),
        *[F.col(a).alias(f"_h_{a}") for a in attributes],
    )
    next_day = F.date_add(F.col(day_column), 1).cast("timestamp_ntz")
    in_force = (side["_hfrom"] < next_day) & (side["_hto"].isNull() | (side["_hto"] >= next_day))
    before_all = (side["_hversion"] == 1) & (side["_hfrom"] >= next_day)
    cond = (facts[fact_key] == side["_hkey"]) & F.col(day_column).isNotNull() & (in_force | before_all)
    joined = facts.join(side, cond, "left")
    return joined.drop("_hkey", "_hversion", "_hfrom", "_hto")


def claims_point_in_time(claims: DataFrame, members_history: DataFrame, network_history: DataFrame) -> DataFrame:
    """Each staged claim with the member plan and provider network status in force on its service date."""
    base = claims.select("claim_id", "patient_id", "provider_id", "service_date")
    with_member = as_of_version(base, members_history, "patient_id", "member_id", "service_date", ["plan_type"])
    with_both = as_of_version(with_member, network_history, "provider_id", "provider_id", "service_date",
                              ["network_status"])
    return with_both.select(
        "claim_id", F.col("patient_id").alias("member_id"), "provider_id", "service_date",
        F.col("_h_plan_type").alias("member_plan_type"),
        F.col("_h_network_status").alias("provider_network_status"),
    )


def extend_member_history(history: DataFrame, new_feed_rows: DataFrame) -> DataFrame:
    """History after member feed rows that landed later than everything in ``history``.

    Each affected member's current version is carried in as the first row of
    its new sequence (its tie columns are NULL): an unchanged row extends it, a changed one closes it
    and opens the next version number. Closed versions and members without
    new rows are kept as they are.
    """
    ties = list(MEMBER_ATTRIBUTES) + ["source_file"]
    raw_ties = [f"_raw_{c}" for c in ties]
    fresh = type_feed(
        new_feed_rows.select(MEMBERS.key, "landed_at", *MEMBER_ATTRIBUTES, "source_file",
                             *[F.col(c).alias(f"_raw_{c}") for c in ties]),
        MEMBERS,
    ).select(MEMBERS.key, "landed_at", *MEMBER_ATTRIBUTES, *raw_ties, F.lit(None).cast("int").alias("_base"))
    affected = fresh.select(MEMBERS.key).distinct()
    seed = history.where(F.col("is_current")).join(affected, MEMBERS.key, "left_semi").select(
        MEMBERS.key, F.col("valid_from").alias("landed_at"), *MEMBER_ATTRIBUTES,
        *[F.lit(None).cast("string").alias(c) for c in raw_ties], F.col("version").alias("_base"))
    combined = seed.unionByName(fresh)
    redone = versions(combined, MEMBERS.key, MEMBER_ATTRIBUTES, raw_ties, largest_tie_first=True)
    base = combined.groupBy(MEMBERS.key).agg(F.max("_base").alias("_base"))
    renumbered = redone.join(base, MEMBERS.key, "left").select(
        MEMBERS.key, (F.col("version") + F.coalesce(F.col("_base"), F.lit(1)) - 1).cast("int").alias("version"),
        *MEMBER_ATTRIBUTES, "valid_from", "valid_to", "is_current")
    untouched = history.join(affected, MEMBERS.key, "left_anti")
    closed = history.where(~F.col("is_current")).join(affected, MEMBERS.key, "left_semi")
    return untouched.unionByName(closed).unionByName(renumbered)
