"""Merge the records of one person into a single member record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import text_is_blank
from claimlake.functions.parsing import instant_order_key
from claimlake.layouts import MEMBERS
from claimlake.operators.joins import lookup_join

PLACE = ("address", "city", "state", "zip_code")  # parts of one address stay together
ATTRIBUTES = tuple(c for c in MEMBERS.columns if c != MEMBERS.key)


def surviving_ids(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """(member_id, surviving_id) of every member: the smallest id of its cluster, or its own."""
    known = clusters.select(F.col("member_id").alias("_member"), F.col("cluster_id"))
    return lookup_join(members.select("member_id"), known, "member_id", "_member").select(
        "member_id", F.coalesce("cluster_id", "member_id").alias("surviving_id"))


def merged_members(members: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per person with its ``record_count``; each attribute is the latest that isn't blank.

    ``members`` are staged members with the ``landed_at`` of the line they were
    kept from; ties go to the smallest member_id. An address is taken whole,
    from the latest record that has one. All picks are minimums over structs,
    so they are part-way done before rows are shuffled.
    """
    order = (-instant_order_key("landed_at", members.schema["landed_at"].dataType)).alias("_order")

    def first(*columns: str, given: Column | None = None) -> Column:
        row = F.struct(order, F.col("member_id"), *columns)
        return F.min(row if given is None else F.when(given, row))

    def present(column: str) -> Column:
        return F.col(column).isNotNull() if column in MEMBERS.date_columns else ~text_is_blank(column)

    picks = {c: first(c, given=present(c)) for c in ATTRIBUTES if c not in PLACE}
    place = F.coalesce(first(*PLACE, given=present("address")), first(*PLACE))
    own = survivors.select(F.col("member_id").alias("_id"), "surviving_id")
    people = lookup_join(members, own, "member_id", "_id").groupBy("surviving_id").agg(
        F.count(F.lit(1)).alias("record_count"), place.alias("_place"), *[p.alias(f"_{c}") for c, p in picks.items()])
    return people.select(
        F.col("surviving_id").alias("member_id"), "record_count",
        *[F.col(f"_place.{c}" if c in PLACE else f"_{c}.{c}").alias(c) for c in ATTRIBUTES])


def claims_of_survivors(claims: DataFrame, survivors: DataFrame) -> DataFrame:
    """Claims with the surviving id of their member as ``patient_id``; those without a member stay as they are."""
    own = survivors.select(F.col("member_id").alias("_id"), "surviving_id")
    moved = lookup_join(claims, own, "patient_id", "_id")
    return moved.withColumn("patient_id", F.coalesce("surviving_id", "patient_id")).drop("surviving_id")
