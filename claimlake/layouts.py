"""Table layouts: the single description that drives every generic operator.

A feed layout names the raw text columns in file order, the business key, the
columns that get typed, the staging table and its partition column, and the
columns the quality gate requires.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedLayout:
    feed: str
    table: str
    key: str
    columns: tuple[str, ...]
    date_columns: tuple[str, ...]
    amount_columns: tuple[str, ...]
    partition_column: str
    required: tuple[str, ...]
    landing_prefix: str | None = None

    @property
    def lineage_columns(self) -> tuple[str, ...]:
        return ("source_file", "landed_at")

    @property
    def staged_columns(self) -> tuple[str, ...]:
        return self.columns + ("load_date",)


CLAIMS = FeedLayout(
    feed="claim_feed",
    table="stg_claims",
    key="claim_id",
    columns=(
        "claim_id", "patient_id", "provider_id", "diagnosis_code",
        "procedure_code", "amount", "service_date", "claim_status",
    ),
    date_columns=("service_date",),
    amount_columns=("amount",),
    partition_column="service_date",
    required=("claim_id", "patient_id", "provider_id", "amount", "service_date"),
    landing_prefix="claims_",
)

MEMBERS = FeedLayout(
    feed="member_feed",
    table="stg_members",
    key="member_id",
    columns=(
        "member_id", "first_name", "last_name", "date_of_birth", "gender",
        "address", "city", "state", "zip_code", "phone", "email",
        "plan_type", "enrollment_date", "status",
    ),
    date_columns=("date_of_birth", "enrollment_date"),
    amount_columns=(),
    partition_column="enrollment_date",
    required=("member_id", "first_name", "last_name", "date_of_birth"),
    landing_prefix="members_",
)

PROVIDERS = FeedLayout(
    feed="provider_feed",
    table="stg_providers",
    key="provider_id",
    columns=(
        "provider_id", "npi", "provider_name", "specialty", "provider_type",
        "address", "city", "state", "zip_code", "phone", "email",
        "network_status", "credential_date",
    ),
    date_columns=("credential_date",),
    amount_columns=(),
    partition_column="credential_date",
    required=("provider_id", "provider_name", "specialty"),
)

FEEDS = (CLAIMS, MEMBERS, PROVIDERS)

# Curated tables: name -> (key column, partition columns).
FACT_TABLE = "curated_claims_fact"
MEMBER_DIM_TABLE = "curated_dim_members"
PROVIDER_DIM_TABLE = "curated_dim_providers"
SUMMARY_TABLE = "curated_claims_summary"
WATERMARK_TABLE = "etl_metadata"

FACT_PARTITIONS = ("service_year", "service_month")
SUMMARY_PARTITIONS = ("summary_year", "summary_month")

# Documented value domains of the feeds (exact text).
CLAIM_STATUSES = ("approved", "pending", "denied")
GENDERS = ("M", "F")
PLAN_TYPES = ("PPO", "HMO", "EPO")
MEMBER_STATUSES = ("active", "inactive")
NETWORK_STATUSES = ("in-network", "out-of-network")
