"""Repair of known wrong formats: ids, amounts, dates and coded values that typing alone would lose."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import feed_amount, feed_date
from claimlake.layouts import CLAIM_STATUSES, NETWORK_STATUSES, PLAN_TYPES
from claimlake.operators.joins import keys_absent, lookup_join
from claimlake.operators.marts import FACT_COLUMNS, fact_fields

# An amount whose whole digits are parted into groups of three by commas.
GROUPED_AMOUNT = r"^[+-]?\d{1,3}(?:,\d{3})+(?:[.eE][^,]*)?\z"
MONTH_FIRST_DATE = r"^\d{2}/\d{2}/\d{4}\z"


def repaired_amount(text: Column) -> Column:
    """Feed text to DOUBLE; a leading dollar sign and commas between thousands are no hindrance."""
    plain = F.regexp_replace(F.trim(text), r"^\$", "")
    plain = F.when(plain.rlike(GROUPED_AMOUNT), F.replace(plain, F.lit(","))).otherwise(plain)
    return F.coalesce(feed_amount(text), feed_amount(plain))


def repaired_date(text: Column) -> Column:
    """Feed text to DATE; MM/dd/yyyy is read too."""
    return F.coalesce(feed_date(text), F.when(text.rlike(MONTH_FIRST_DATE), F.try_to_date(text, "MM/dd/yyyy")))


def repaired_value(text: Column, domain: Sequence[str]) -> Column:
    """The value of ``domain`` that the text equals but for case and surrounding blanks, else the text."""
    bare = F.lower(F.trim(text))
    return F.coalesce(*[F.when(bare == value.lower(), F.lit(value)) for value in domain], text)


def repaired_id(text: Column) -> Column:
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def with_repaired_key(rows: DataFrame, column: str, parties: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the party's key that ``column`` equals, or equals once repaired; else ``column`` itself.

    Only distinct ids that a repair changes are looked up, a small part of all.
    """
    wrong = rows.select(F.col(column).alias("_wrong")).where(repaired_id(F.col(column)) != F.col(column)).distinct()
    wrong = keys_absent(wrong, parties, "_wrong", key).withColumn("_right", repaired_id(F.col("_wrong")))
    found = wrong.join(parties.select(F.col(key).alias("_party")), F.col("_right") == F.col("_party"), "left_semi")
    return lookup_join(rows, found, column, "_wrong").withColumn(name, F.coalesce("_right", column)).drop("_right")


def repaired_claims_fact(claims: DataFrame, members: DataFrame, providers: DataFrame, as_of) -> DataFrame:
    """The claims fact from repaired values, and ``repaired_columns``: which ones differ from the plain fact.

    Takes the lines that staging keeps, as raw text. The plain and the repaired
    row are worked out side by side, so every table is joined once.
    """
    member_side = members.select(
        F.col("member_id").alias("_member_key"), F.col("plan_type").alias("_plan"), F.col("date_of_birth").alias("_born"))
    provider_side = providers.select(
        F.col("provider_id").alias("_provider_key"), F.col("specialty").alias("_specialty"),
        F.col("network_status").alias("_network"))
    rows = with_repaired_key(claims, "patient_id", members, "member_id", "_patient")
    rows = with_repaired_key(rows, "provider_id", providers, "provider_id", "_provider")
    rows = lookup_join(lookup_join(rows, member_side, "_patient", "_member_key"), provider_side, "_provider", "_provider_key")
    raw = rows.select("*", *[F.col(c).alias(f"_{c}") for c in ("amount", "service_date", "claim_status")])

    own_member, own_provider = F.col("patient_id") == F.col("_patient"), F.col("provider_id") == F.col("_provider")
    plain = raw.withColumns({
        "amount": feed_amount("_amount"),
        "service_date": feed_date("_service_date"),
        "member_plan_type": F.when(own_member, F.col("_plan")),
        "_date_of_birth": F.when(own_member, feed_date("_born")),
        "provider_specialty": F.when(own_provider, F.col("_specialty")),
        "provider_network_status": F.when(own_provider, F.col("_network")),
    }).withColumn("_plain", F.struct(*fact_fields(as_of)))
    repaired = plain.withColumns({
        "patient_id": F.col("_patient"),
        "provider_id": F.col("_provider"),
        "amount": repaired_amount(F.col("_amount")),
        "service_date": repaired_date(F.col("_service_date")),
        "claim_status": repaired_value(F.col("_claim_status"), CLAIM_STATUSES),
        "member_plan_type": repaired_value(F.col("_plan"), PLAN_TYPES),
        "_date_of_birth": repaired_date(F.col("_born")),
        "provider_specialty": F.col("_specialty"),
        "provider_network_status": repaired_value(F.col("_network"), NETWORK_STATUSES),
    }).select(*fact_fields(as_of), "_plain")
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_plain.{c}")), F.lit(c)) for c in FACT_COLUMNS]
    return repaired.select(*FACT_COLUMNS, F.concat_ws(",", *differing).alias("repaired_columns"))
