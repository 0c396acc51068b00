"""Jobs that look behind the claims fact: where its rows come from, what repairs would change, who is one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import as_of_date
from claimlake.layouts import CLAIMS, FACT_TABLE, FEEDS, MEMBERS, PROVIDERS, FeedLayout
from claimlake.operators import marts, merging
from claimlake.operators.formats import format_drift
from claimlake.operators.graphs import member_identity_clusters
from claimlake.operators.lineage import LINEAGE, fact_lineage
from claimlake.operators.repairs import repaired_claims_fact as repaired_fact
from claimlake.operators.staging import kept_lines, stage_feed, type_feed
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed
from claimlake.sources.warehouse import TABLES, Warehouse, cut_lineage

LINEAGE_TABLE = "claims_fact_lineage"
REPAIRED_TABLE = "repaired_claims_fact"
SURVIVORS_TABLE = "surviving_members"


def _typed(lines: DataFrame, layout: FeedLayout, as_of) -> DataFrame:
    return type_feed(lines, layout).withColumn("load_date", as_of_date(as_of))


def claims_fact_lineage(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the claims fact and, from the same lines, a table of the files and landing times behind every row."""
    wh = warehouse or Warehouse.create(spark)
    wh.declare(LINEAGE_TABLE, LINEAGE)
    count = [F.count(F.lit(1)).alias("line_count")]
    lines = {f: cut_lineage(kept_lines(read_feed(spark, folder, f), f, count if f is CLAIMS else ())) for f in FEEDS}
    wh.replace_all(FACT_TABLE, marts.claims_fact(*(_typed(lines[f], f, as_of) for f in FEEDS), as_of))
    wh.replace_all(LINEAGE_TABLE, fact_lineage(*(lines[f] for f in FEEDS)))
    return wh.table(LINEAGE_TABLE)


def repaired_claims_fact(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """The claims fact with known wrong formats put right, stored by service month, and the columns this changed."""
    wh = warehouse or Warehouse.create(spark)
    data, partitions = TABLES[FACT_TABLE]
    wh.declare(REPAIRED_TABLE, f"repaired_columns STRING, {data}", partitions)
    # The claims are read for their wrong ids, and once more for the fact.
    claims = cut_lineage(kept_lines(read_feed(spark, folder, CLAIMS), CLAIMS))
    parties = (cut_lineage(kept_lines(read_feed(spark, folder, f), f)) for f in (MEMBERS, PROVIDERS))
    wh.replace_all(REPAIRED_TABLE, repaired_fact(claims, *parties, as_of))
    return wh.table(REPAIRED_TABLE).select(*marts.FACT_COLUMNS, "repaired_columns")


def feed_format_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the formats of every feed column moved each month from those of all earlier deliveries."""
    return reduce(DataFrame.unionByName, (format_drift(read_feed(spark, folder, f), f) for f in FEEDS))


def member_merge(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """One record per person, with the number of records and claims it takes over.

    Writes a map from every member_id to the surviving one, and the claims
    fact with surviving ids and merged attributes.
    """
    wh = warehouse or Warehouse.create(spark)
    wh.declare(SURVIVORS_TABLE, "member_id STRING, surviving_id STRING")
    members = cut_lineage(_typed(kept_lines(read_feed(spark, folder, MEMBERS), MEMBERS), MEMBERS, as_of))
    wh.replace_all(SURVIVORS_TABLE, merging.surviving_ids(members, member_identity_clusters(members)))
    survivors = wh.table(SURVIVORS_TABLE)
    people = cut_lineage(merging.merged_members(members, survivors))
    claims = merging.claims_of_survivors(stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, as_of), survivors)
    wh.replace_all(FACT_TABLE, marts.claims_fact(
        claims, people, stage_feed(read_feed(spark, folder, PROVIDERS), PROVIDERS, as_of), as_of))
    counts = wh.table(FACT_TABLE).groupBy(F.col("member_id").alias("_id")).agg(F.count(F.lit(1)).alias("claim_count"))
    return people.join(counts, F.col("member_id") == F.col("_id"), "left").select(
        "member_id", "record_count", F.coalesce("claim_count", F.lit(0)).alias("claim_count"), *merging.ATTRIBUTES)
