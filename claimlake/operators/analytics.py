"""Analytics over the claims fact and the feeds: costs, billing, rankings, utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import is_valid_amount, money_mean, money_sum
from claimlake.functions.parsing import instant_order_key
from claimlake.layouts import CLAIM_STATUSES, CLAIMS
from claimlake.operators.dedup import version_order
from claimlake.operators.joins import lookup_join
from claimlake.operators.staging import stage_feed


def _status_is(value: str):
    return F.col("claim_status") == F.lit(value)


def monthly_plan_costs(fact: DataFrame) -> DataFrame:
    """Claims, members and money per service month and member plan (NULL plan its own group)."""
    return fact.where(F.col("service_date").isNotNull()).groupBy(
        "service_year", "service_month", "member_plan_type"
    ).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct("member_id").alias("member_count"),
        money_sum("claim_amount").alias("total_amount"),
        money_sum(F.when(_status_is("approved"), F.col("claim_amount"))).alias("approved_amount"),
    )


def provider_monthly_billing(fact: DataFrame) -> DataFrame:
    """Per provider and service month: claims, billed total and mean, denials."""
    return fact.where(F.col("provider_id").isNotNull() & F.col("service_date").isNotNull()).groupBy(
        "provider_id", "service_year", "service_month"
    ).agg(
        F.count(F.lit(1)).alias("claim_count"),
        money_sum("claim_amount").alias("total_amount"),
        money_mean("claim_amount").alias("mean_amount"),
        F.count_if(_status_is("denied")).alias("denied_count"),
    )


def provider_billing_outliers(fact: DataFrame, min_claims: int = 20, factor: float = 2.0) -> DataFrame:
    """Provider-procedure pairs whose mean bill is at least ``factor`` times the procedure mean."""
    rows = fact.where(
        F.col("provider_id").isNotNull() & F.col("procedure_code").isNotNull() & is_valid_amount("claim_amount")
    )
    per_pair = rows.groupBy("provider_id", "procedure_code").agg(
        F.count(F.lit(1)).alias("claim_count"), money_mean("claim_amount").alias("provider_mean")
    )
    per_procedure = rows.groupBy("procedure_code").agg(money_mean("claim_amount").alias("procedure_mean"))
    joined = per_pair.where(F.col("claim_count") >= min_claims).join(per_procedure, "procedure_code")
    return joined.where(
        (F.col("procedure_mean") > 0) & (F.col("provider_mean") >= F.lit(factor) * F.col("procedure_mean"))
    ).select(
        "provider_id", "procedure_code", "claim_count", "provider_mean", "procedure_mean",
        (F.col("provider_mean") / F.col("procedure_mean")).alias("ratio"),
    )


def top_members_by_spend(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` members with the highest approved amounts (ties by member id).

    A distributed top-k: each partition keeps its best ``k`` before the merge.
    """
    per_member = fact.where(
        _status_is("approved") & F.col("member_id").isNotNull() & is_valid_amount("claim_amount")
    ).groupBy("member_id").agg(money_sum("claim_amount").alias("total_amount"), F.count(F.lit(1)).alias("claim_count"))
    order = [F.col("total_amount").desc(), F.col("member_id").asc()]
    top = per_member.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "member_id", "total_amount", "claim_count",
    )


def top_procedures_by_specialty(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per specialty, the ``k`` most billed procedure codes (ties by code)."""
    counts = fact.where(F.col("provider_specialty").isNotNull() & F.col("procedure_code").isNotNull()).groupBy(
        "provider_specialty", "procedure_code"
    ).agg(F.count(F.lit(1)).alias("claim_count"))
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("provider_specialty").orderBy(
            F.col("claim_count").desc(), F.col("procedure_code").asc()
        )).cast("int"),
    )
    return ranked.where(F.col("rank") <= k).select("provider_specialty", "rank", "procedure_code", "claim_count")


def network_leakage(fact: DataFrame) -> DataFrame:
    """Share of billed money going out of network, per plan type and service year."""
    rows = fact.where(F.col("service_date").isNotNull() & is_valid_amount("claim_amount"))
    status = F.col("provider_network_status")
    agg = rows.groupBy("member_plan_type", "service_year").agg(
        money_sum("claim_amount").alias("total_amount"),
        F.coalesce(money_sum(F.when(status == "out-of-network", F.col("claim_amount"))), F.lit(0.0)).alias(
            "out_of_network_amount"),
        F.coalesce(money_sum(F.when(status.isNull(), F.col("claim_amount"))), F.lit(0.0)).alias(
            "unknown_network_amount"),
    )
    return agg.withColumn(
        "leakage_share", F.col("out_of_network_amount") / F.when(F.col("total_amount") != 0, F.col("total_amount"))
    )


def denial_rates(fact: DataFrame, min_claims: int = 50) -> DataFrame:
    """Denial rate per provider with at least ``min_claims`` claims."""
    known = F.col("claim_status").isin(*CLAIM_STATUSES)
    agg = fact.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(_status_is("denied")).alias("denied_count"),
        F.count_if(F.col("claim_status").isNull() | ~known).alias("unknown_status_count"),
    )
    return agg.where(F.col("claim_count") >= min_claims).withColumn(
        "denial_rate", F.col("denied_count") / F.col("claim_count")
    )


def age_band(age) -> F.Column:
    """Age bands at service with inclusive bounds; 'unknown' for NULL or negative."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a.isNull() | (a < 0), "unknown")
        .when(a <= 17, "0-17").when(a <= 34, "18-34").when(a <= 49, "35-49").when(a <= 64, "50-64")
        .otherwise("65+")
    )


def age_band_utilization(fact: DataFrame) -> DataFrame:
    """Claims, members and money by age band at service and plan type."""
    return fact.withColumn("age_band", age_band("member_age_at_service")).groupBy(
        "age_band", "member_plan_type"
    ).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct("member_id").alias("member_count"),
        money_sum("claim_amount").alias("total_amount"),
        money_mean("claim_amount").alias("mean_amount"),
    )


def member_monthly_utilization(fact: DataFrame) -> DataFrame:
    """Per member and service month: claims, money and distinct providers seen."""
    return fact.where(F.col("member_id").isNotNull() & F.col("service_date").isNotNull()).groupBy(
        "member_id", "service_year", "service_month"
    ).agg(
        F.count(F.lit(1)).alias("claim_count"),
        money_sum("claim_amount").alias("total_amount"),
        F.count_distinct("provider_id").alias("provider_count"),
    )


def provider_daily_volume_spikes(
    fact: DataFrame, min_claims: int = 10, multiple: float = 3.0, trailing_days: int = 28
) -> DataFrame:
    """Provider days with at least ``min_claims`` claims and ``multiple`` times the trailing mean.

    Counts are aggregated per provider and day first; the trailing window then
    runs over at most one row per calendar day of each provider.
    """
    daily = fact.where(F.col("provider_id").isNotNull() & F.col("service_date").isNotNull()).groupBy(
        "provider_id", "service_date"
    ).agg(F.count(F.lit(1)).alias("claim_count"))
    trailing = Window.partitionBy("provider_id").orderBy(F.unix_date("service_date")).rangeBetween(-trailing_days, -1)
    with_mean = daily.withColumn(
        "trailing_mean", F.coalesce(F.sum("claim_count").over(trailing), F.lit(0)) / F.lit(float(trailing_days))
    )
    return with_mean.where(
        (F.col("claim_count") >= min_claims) & (F.col("claim_count") >= F.lit(multiple) * F.col("trailing_mean"))
    ).select("provider_id", "service_date", "claim_count", "trailing_mean")


def eligibility_exceptions(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claims of known members served before enrollment or while not active; one row per reason."""
    member_side = members.select(
        F.col("member_id").alias("_member_key"), "enrollment_date", "status"
    )
    dated = claims.where(F.col("service_date").isNotNull()).select("claim_id", "patient_id", "service_date")
    joined = lookup_join(dated, member_side, "patient_id", "_member_key", how="inner")
    reasons = F.filter(
        F.array(
            F.when(F.col("service_date") < F.col("enrollment_date"), F.lit("before_enrollment")),
            F.when(F.col("status").isNull() | (F.col("status") != "active"), F.lit("not_active")),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.select(
        "claim_id", F.col("patient_id").alias("member_id"), "service_date", "enrollment_date", "status",
        F.explode(reasons).alias("reason"),
    )


def latest_closed_audits(audits: DataFrame) -> DataFrame:
    """Per claim, the closed audit with the latest audited_on (ties: greatest audit_id)."""
    closed = audits.where(F.col("is_fraud").isNotNull())
    best = closed.groupBy("claim_id").agg(F.max(F.struct("audited_on", "audit_id", "is_fraud")).alias("_a"))
    return best.select("claim_id", F.col("_a.audited_on").alias("audited_on"),
                       F.col("_a.audit_id").alias("audit_id"), F.col("_a.is_fraud").alias("is_fraud"))


def audit_outcomes_by_provider(audits: DataFrame, claims: DataFrame) -> DataFrame:
    """Per provider: audited claims, claims found fraudulent, and the fraud rate."""
    outcomes = latest_closed_audits(audits).select(F.col("claim_id").alias("_audited"), "is_fraud")
    joined = claims.select("claim_id", "provider_id").where(F.col("provider_id").isNotNull()).join(
        outcomes, F.col("claim_id") == F.col("_audited")
    )
    agg = joined.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("audited_claims"), F.count_if(F.col("is_fraud") == 1).alias("fraud_claims")
    )
    return agg.withColumn("fraud_rate", F.col("fraud_claims") / F.col("audited_claims"))


def claim_resubmissions(raw: DataFrame) -> DataFrame:
    """Claims received in at least two distinct versions, with first and last status."""
    cols = list(CLAIMS.columns)
    keyed = raw.where(F.col("claim_id").isNotNull())
    first = version_order(keyed, ["claim_status"], None)
    t = instant_order_key("landed_at", keyed.schema["landed_at"].dataType)
    agg = keyed.groupBy("claim_id").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min(F.struct(t.alias("_t"), *first)).alias("_first"),
        F.min(F.struct((-t).alias("_t"), *first)).alias("_last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "claim_id", "versions", "first_landed_at", "last_landed_at",
        F.col("_first.claim_status").alias("first_status"), F.col("_last.claim_status").alias("last_status"),
    )


def late_claims(raw: DataFrame, as_of, limit_days: int = 365) -> DataFrame:
    """Staged claims first received more than ``limit_days`` after their service date.

    First receipt is computed in the same aggregation that stages the claims.
    """
    staged = stage_feed(raw, CLAIMS, as_of, [F.min("landed_at").alias("first_landed_at")])
    lagged = staged.where(F.col("claim_id").isNotNull() & F.col("service_date").isNotNull()).withColumn(
        "lag_days", F.datediff(F.to_date("first_landed_at"), F.col("service_date")).cast("int")
    )
    return lagged.where(F.col("lag_days") > limit_days).select(
        "claim_id", "provider_id", "service_date", "first_landed_at", "lag_days"
    )


def duplicate_billing(claims: DataFrame) -> DataFrame:
    """Groups of distinct claims with equal member, provider, procedure and service date."""
    group = ["patient_id", "provider_id", "procedure_code", "service_date"]
    rows = claims.where(F.col("claim_id").isNotNull())
    for c in group:
        rows = rows.where(F.col(c).isNotNull())
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("claim_count"),
        money_sum("amount").alias("total_amount"),
        F.array_sort(F.collect_list("claim_id")).alias("claim_ids"),
    )
    return agg.where(F.col("claim_count") >= 2)


def aging_band(days) -> F.Column:
    """Days since service in bands: 'future', '0-30', '31-60', '61-90', '91+'; NULL stays NULL."""
    d = F.col(days) if isinstance(days, str) else days
    return (
        F.when(d.isNull(), F.lit(None).cast("string")).when(d < 0, "future")
        .when(d <= 30, "0-30").when(d <= 60, "31-60").when(d <= 90, "61-90").otherwise("91+")
    )


def pending_claims_aging(fact: DataFrame) -> DataFrame:
    """Claims still pending, by provider specialty and days since service, with money and oldest date."""
    pending = fact.where(_status_is("pending") & F.col("days_to_process").isNotNull())
    return pending.withColumn("aging_band", aging_band("days_to_process")).groupBy(
        "provider_specialty", "aging_band"
    ).agg(
        F.count(F.lit(1)).alias("claim_count"),
        money_sum("claim_amount").alias("total_amount"),
        F.min("service_date").alias("oldest_service_date"),
    )
