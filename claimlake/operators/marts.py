"""Curated star schema: claims fact, member and provider dimensions, daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import (
    as_of_date,
    as_of_timestamp,
    elapsed_days,
    elapsed_years,
    exact_flag,
    full_address,
    full_name,
    is_valid_amount,
    money_sum,
)
from claimlake.operators.joins import lookup_join

FACT_COLUMNS = (
    "claim_id", "member_id", "provider_id", "diagnosis_code", "procedure_code",
    "claim_amount", "claim_status", "service_date", "member_age_at_service",
    "member_plan_type", "provider_specialty", "provider_network_status",
    "days_to_process", "load_timestamp", "service_year", "service_month",
)

MEMBER_DIM_COLUMNS = (
    "member_id", "full_name", "date_of_birth", "age", "gender", "full_address",
    "city", "state", "zip_code", "contact_phone", "contact_email", "plan_type",
    "enrollment_date", "status", "is_active", "load_timestamp",
)

PROVIDER_DIM_COLUMNS = (
    "provider_id", "npi", "provider_name", "specialty", "provider_type",
    "full_address", "city", "state", "zip_code", "contact_phone",
    "contact_email", "network_status", "is_in_network", "credential_date",
    "years_credentialed", "load_timestamp",
)

SUMMARY_COLUMNS = (
    "summary_date", "total_claims", "total_amount", "avg_claim_amount",
    "approved_claims", "pending_claims", "unique_members", "unique_providers",
    "top_diagnosis_code", "top_procedure_code", "load_timestamp",
    "summary_year", "summary_month",
)


def fact_fields(as_of) -> list[Column]:
    """The fact's columns, from staged claims with the attributes of their member and provider."""
    return [
        F.col("claim_id"),
        F.col("patient_id").alias("member_id"),
        F.col("provider_id"),
        F.col("diagnosis_code"),
        F.col("procedure_code"),
        F.col("amount").alias("claim_amount"),
        F.col("claim_status"),
        F.col("service_date"),
        elapsed_years("_date_of_birth", "service_date").alias("member_age_at_service"),
        F.col("member_plan_type"),
        F.col("provider_specialty"),
        F.col("provider_network_status"),
        elapsed_days("service_date", as_of_date(as_of)).alias("days_to_process"),
        as_of_timestamp(as_of).alias("load_timestamp"),
        F.year("service_date").alias("service_year"),
        F.month("service_date").alias("service_month"),
    ]


def claims_fact(claims: DataFrame, members: DataFrame, providers: DataFrame, as_of) -> DataFrame:
    """One row per staged claim, whatever its status, with member and provider attributes.

    Both lookups are left joins on exact text; an unmatched claim keeps its
    row with NULL attributes. The dimension sides are narrow projections.
    """
    member_side = members.select(
        F.col("member_id").alias("_member_key"),
        F.col("plan_type").alias("member_plan_type"),
        F.col("date_of_birth").alias("_date_of_birth"),
    )
    provider_side = providers.select(
        F.col("provider_id").alias("_provider_key"),
        F.col("specialty").alias("provider_specialty"),
        F.col("network_status").alias("provider_network_status"),
    )
    enriched = lookup_join(claims, member_side, "patient_id", "_member_key")
    enriched = lookup_join(enriched, provider_side, "provider_id", "_provider_key")
    return enriched.select(*fact_fields(as_of))


def member_dimension(members: DataFrame, as_of) -> DataFrame:
    """Current member snapshot: one row per staged member."""
    return members.select(
        "member_id",
        full_name("first_name", "last_name").alias("full_name"),
        "date_of_birth",
        elapsed_years("date_of_birth", as_of_date(as_of)).alias("age"),
        "gender",
        full_address("address", "city", "state", "zip_code").alias("full_address"),
        "city",
        "state",
        "zip_code",
        F.col("phone").alias("contact_phone"),
        F.col("email").alias("contact_email"),
        "plan_type",
        "enrollment_date",
        "status",
        exact_flag("status", "active").alias("is_active"),
        as_of_timestamp(as_of).alias("load_timestamp"),
    )


def provider_dimension(providers: DataFrame, as_of) -> DataFrame:
    """Current provider snapshot: one row per staged provider."""
    return providers.select(
        "provider_id",
        "npi",
        "provider_name",
        "specialty",
        "provider_type",
        full_address("address", "city", "state", "zip_code").alias("full_address"),
        "city",
        "state",
        "zip_code",
        F.col("phone").alias("contact_phone"),
        F.col("email").alias("contact_email"),
        "network_status",
        exact_flag("network_status", "in-network").alias("is_in_network"),
        "credential_date",
        elapsed_years("credential_date", as_of_date(as_of)).alias("years_credentialed"),
        as_of_timestamp(as_of).alias("load_timestamp"),
    )


# Grouping sets of the daily summary, in grouping-id order of the columns
# (service_date, diagnosis_code, procedure_code, member_id, provider_id).
_DAY_SETS = {
    "day": ["service_date"],
    "diagnosis": ["service_date", "diagnosis_code"],
    "procedure": ["service_date", "procedure_code"],
    "member": ["service_date", "member_id"],
    "provider": ["service_date", "provider_id"],
}
_DAY_COLUMNS = ["service_date", "diagnosis_code", "procedure_code", "member_id", "provider_id"]


def _grouping_id(columns: list[str]) -> int:
    """The grouping id Spark assigns to a set: one bit per column left out, first column highest."""
    gid = 0
    for c in _DAY_COLUMNS:
        gid = (gid << 1) | (0 if c in columns else 1)
    return gid


def claims_summary(fact: DataFrame, as_of) -> DataFrame:
    """One row per non-NULL service date: counts, money, status counts, parties, top codes.

    The fact is read once. A grouping-sets aggregation (per day; per day and
    code; per day and party) shuffles once with map-side combining, and a
    second, much smaller aggregation per day picks totals, distinct counts and
    the most frequent codes (ties to the smallest text) from its rows.
    """
    dated = fact.where(F.col("service_date").isNotNull()).select(*_DAY_COLUMNS, "claim_amount", "claim_status")
    sets = dated.groupingSets(list(_DAY_SETS.values()), *_DAY_COLUMNS).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_n"),
        money_sum("claim_amount").alias("_amount"),
        F.count(F.when(is_valid_amount("claim_amount"), F.lit(1))).alias("_valid"),
        F.count_if(F.col("claim_status") == F.lit("approved")).alias("_approved"),
        F.count_if(F.col("claim_status") == F.lit("pending")).alias("_pending"),
    )
    gid = {name: _grouping_id(cols) for name, cols in _DAY_SETS.items()}

    def of(kind: str, value, present: str | None = None):
        cond = F.col("_gid") == F.lit(gid[kind])
        if present:
            cond = cond & F.col(present).isNotNull()
        return F.when(cond, value)

    def top(kind: str, code: str):
        return F.min(of(kind, F.struct((-F.col("_n")).alias("n"), F.col(code).alias("v")), code)).getField("v")

    daily = sets.groupBy("service_date").agg(
        F.max(of("day", F.col("_n"))).cast("int").alias("total_claims"),
        F.max(of("day", F.col("_amount"))).alias("total_amount"),
        F.max(of("day", F.col("_valid"))).alias("_valid_amounts"),
        F.max(of("day", F.col("_approved"))).cast("int").alias("approved_claims"),
        F.max(of("day", F.col("_pending"))).cast("int").alias("pending_claims"),
        F.count(of("member", F.lit(1), "member_id")).cast("int").alias("unique_members"),
        F.count(of("provider", F.lit(1), "provider_id")).cast("int").alias("unique_providers"),
        top("diagnosis", "diagnosis_code").alias("top_diagnosis_code"),
        top("procedure", "procedure_code").alias("top_procedure_code"),
    )
    return daily.select(
        F.col("service_date").alias("summary_date"),
        "total_claims",
        "total_amount",
        (F.col("total_amount") / F.col("_valid_amounts")).alias("avg_claim_amount"),
        "approved_claims",
        "pending_claims",
        "unique_members",
        "unique_providers",
        "top_diagnosis_code",
        "top_procedure_code",
        as_of_timestamp(as_of).alias("load_timestamp"),
        F.year("service_date").alias("summary_year"),
        F.month("service_date").alias("summary_month"),
    )
