"""Analytics jobs over the claims fact, staged tables, feeds and audit outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.layouts import CLAIMS
from claimlake.operators import analytics
from claimlake.plans import inputs
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed, read_table


def monthly_plan_costs(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims, members and billed money per service month and plan type."""
    return analytics.monthly_plan_costs(inputs.fact(spark, folder, as_of))


def provider_monthly_billing(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per provider and service month: claims, billed total and mean, denials."""
    return analytics.provider_monthly_billing(inputs.fact(spark, folder, as_of))


def provider_billing_outliers(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, min_claims: int = 20, factor: float = 2.0
) -> DataFrame:
    """Providers billing a procedure far above its overall mean."""
    return analytics.provider_billing_outliers(inputs.fact(spark, folder, as_of), min_claims, factor)


def top_members_by_spend(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The hundred members with the highest approved amounts."""
    return analytics.top_members_by_spend(inputs.fact(spark, folder, as_of), k)


def top_procedures_by_specialty(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The five most billed procedures of every specialty."""
    return analytics.top_procedures_by_specialty(inputs.fact(spark, folder, as_of), k)


def network_leakage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Out-of-network share of billed money per plan type and service year."""
    return analytics.network_leakage(inputs.fact(spark, folder, as_of))


def denial_rates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, min_claims: int = 50) -> DataFrame:
    """Denial rate of every provider with enough claims."""
    return analytics.denial_rates(inputs.fact(spark, folder, as_of), min_claims)


def age_band_utilization(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims, members and money by age band and plan type."""
    return analytics.age_band_utilization(inputs.fact(spark, folder, as_of))


def member_monthly_utilization(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member and service month: claims, money and providers seen."""
    return analytics.member_monthly_utilization(inputs.fact(spark, folder, as_of))


def provider_daily_volume_spikes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Provider days far above the preceding four weeks."""
    return analytics.provider_daily_volume_spikes(inputs.fact(spark, folder, as_of))


def eligibility_exceptions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims of members not enrolled on the service date or not active."""
    claims, members, _ = inputs.staged(spark, folder, as_of)
    return analytics.eligibility_exceptions(claims, members)


def audit_outcomes_by_provider(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audited and fraudulent claims per provider, from the latest closed audit of each claim."""
    claims, _, _ = inputs.staged(spark, folder, as_of)
    return analytics.audit_outcomes_by_provider(read_table(spark, folder, "audit_findings"), claims)


def claim_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Claims received in several versions and how their status moved."""
    return analytics.claim_resubmissions(read_feed(spark, folder, CLAIMS))


def late_claims(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, limit_days: int = 365) -> DataFrame:
    """Claims first received more than a filing limit after service."""
    return analytics.late_claims(read_feed(spark, folder, CLAIMS), as_of, limit_days)


def duplicate_billing(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct claims billing the same member, provider, procedure and day."""
    claims, _, _ = inputs.staged(spark, folder, as_of)
    return analytics.duplicate_billing(claims)


def pending_claims_aging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pending claims by specialty and days since service: the backlog a claims team works down."""
    return analytics.pending_claims_aging(inputs.fact(spark, folder, as_of))
