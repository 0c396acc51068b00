"""Analytics jobs against their SQL statements."""

from __future__ import annotations

import pytest

from claimlake.plans import analytics
from claimlake.plans import duckdb_sql as sql
from tests.compare import assert_matches

CASES = [
    (analytics.monthly_plan_costs, sql.MONTHLY_PLAN_COSTS_SQL),
    (analytics.provider_monthly_billing, sql.PROVIDER_MONTHLY_BILLING_SQL),
    (analytics.provider_billing_outliers, sql.PROVIDER_BILLING_OUTLIERS_SQL),
    (analytics.top_members_by_spend, sql.TOP_MEMBERS_BY_SPEND_SQL),
    (analytics.top_procedures_by_specialty, sql.TOP_PROCEDURES_BY_SPECIALTY_SQL),
    (analytics.network_leakage, sql.NETWORK_LEAKAGE_SQL),
    (analytics.denial_rates, sql.DENIAL_RATES_SQL),
    (analytics.age_band_utilization, sql.AGE_BAND_UTILIZATION_SQL),
    (analytics.member_monthly_utilization, sql.MEMBER_MONTHLY_UTILIZATION_SQL),
    (analytics.provider_daily_volume_spikes, sql.PROVIDER_DAILY_VOLUME_SPIKES_SQL),
    (analytics.eligibility_exceptions, sql.ELIGIBILITY_EXCEPTIONS_SQL),
    (analytics.audit_outcomes_by_provider, sql.AUDIT_OUTCOMES_BY_PROVIDER_SQL),
    (analytics.claim_resubmissions, sql.CLAIM_RESUBMISSIONS_SQL),
    (analytics.late_claims, sql.LATE_CLAIMS_SQL),
    (analytics.duplicate_billing, sql.DUPLICATE_BILLING_SQL),
    (analytics.pending_claims_aging, sql.PENDING_CLAIMS_AGING_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, statement, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, statement)
