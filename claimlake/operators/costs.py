"""Cost measures over time: per enrolled member and month, per episode of care, and not yet reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import as_of_date, is_valid_amount, money_sum
from claimlake.layouts import CLAIMS
from claimlake.operators.staging import stage_feed

ALWAYS, NEVER = -(10**9), 10**9  # months before and after all others


def month_number(day: str | Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def _year_and_month(number: str) -> list[Column]:
    month = F.col(number)
    return [F.floor(month / 12).cast("int").alias("service_year"), (month % 12 + 1).cast("int").alias("service_month")]


def enrolled_spans(history: DataFrame) -> DataFrame:
    """(member_id, plan_type, first, until): the months, up to before ``until``, a version counts as enrolled.

    In a month, the last version that began by its end counts; version 1 also
    counts before it began. A version is enrolled when its status is exactly
    ``active``, from the month of its enrollment date on.
    """
    began = F.when(F.col("version") == 1, F.lit(ALWAYS)).otherwise(month_number("valid_from"))
    spans = history.where((F.col("status") == "active") & F.col("enrollment_date").isNotNull()).select(
        "member_id", "plan_type", F.greatest(began, month_number("enrollment_date")).alias("first"),
        F.coalesce(month_number("valid_to"), F.lit(NEVER)).alias("until"))
    return spans.where(F.col("first") < F.col("until"))


def member_month_costs(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Approved cost per enrolled member by service month and plan type, members without claims included.

    Members are counted by a sweep: one more at the start of a span, one fewer
    at its end, summed up over the months. No member is repeated for every
    month, and a plan type has no more rows than there are months.
    """
    spans = enrolled_spans(history)
    month = month_number("service_date")
    months = [r[0] for r in claims.where(F.col("service_date").isNotNull()).select(month).distinct().collect()]
    steps = spans.select("plan_type", F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")))).alias("_s")).select("plan_type", "_s.*")
    steps = steps.groupBy("plan_type", "month").agg(F.sum("step").alias("step"))
    asked = steps.select("plan_type").distinct().select(
        "plan_type", F.explode(F.lit(months).cast("array<int>")).alias("month"), F.lit(0).cast("long").alias("step"))
    so_far = Window.partitionBy("plan_type").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True))).withColumn(
        "member_count", F.sum("step").over(so_far)).where("asked and member_count > 0")

    paid = claims.where((F.col("claim_status") == "approved") & is_valid_amount("amount") & F.col("service_date").isNotNull())
    paid = paid.groupBy("patient_id", month.alias("paid_month")).agg(money_sum("amount").alias("amount"))
    within = (F.col("patient_id") == F.col("member_id")) & F.col("paid_month").between(F.col("first"), F.col("until") - 1)
    totals = paid.join(spans, within).groupBy(F.col("plan_type").alias("paid_plan"), "paid_month").agg(
        money_sum("amount").alias("paid"))
    total = F.coalesce("paid", F.lit(0.0))
    return counts.join(
        totals, F.col("plan_type").eqNullSafe(F.col("paid_plan")) & (F.col("month") == F.col("paid_month")), "left"
    ).select(*_year_and_month("month"), "plan_type", "member_count", total.alias("total_amount"),
             (total / F.col("member_count")).alias("cost_per_member"))


def care_episodes(claims: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each member's claims grouped into episodes: a pause of more than ``gap_days`` days starts a new one.

    Claims are first summed up by member, day and provider, so what is put in
    order for a member is days, however many claims there are. Claims without
    a patient_id or service_date are left out.
    """
    by_day = claims.where(F.col("patient_id").isNotNull() & F.col("service_date").isNotNull()).groupBy(
        F.col("patient_id").alias("member_id"), "service_date", "provider_id").agg(
        F.count(F.lit(1)).alias("claim_count"), money_sum("amount").alias("amount"))
    in_order = Window.partitionBy("member_id").orderBy("service_date")
    pause = F.date_diff("service_date", F.lag("service_date").over(in_order))
    days = by_day.select("member_id", "service_date").distinct().withColumn(
        "_starts", F.when(pause <= gap_days, 0).otherwise(1)).withColumn(
        "episode", F.sum("_starts").over(in_order).cast("int")).drop("_starts")
    by_provider = by_day.join(days, ["member_id", "service_date"]).groupBy("member_id", "episode", "provider_id").agg(
        F.min("service_date").alias("first"), F.max("service_date").alias("last"),
        F.sum("claim_count").alias("claim_count"), money_sum("amount").alias("amount"))
    return by_provider.groupBy("member_id", "episode").agg(
        F.min("first").alias("first_service_date"), F.max("last").alias("last_service_date"),
        F.sum("claim_count").alias("claim_count"), F.count("provider_id").alias("provider_count"),
        money_sum("amount").alias("total_amount"))


def unreported_claims_estimate(raw_claims: DataFrame, valuation) -> DataFrame:
    """Final billed amount of each service month, claims not yet received included, by the chain ladder.

    ``valuation`` is the last day of a month; only lines landed by its end
    count. How much service months grew from one month of age to the next,
    all months taken together, gives a factor for each age; a month's estimate
    is what has been reported times the factors of the ages still before it.
    """
    day = as_of_date(valuation)
    landed = raw_claims.where(F.col("landed_at") < F.date_add(day, 1).cast("timestamp_ntz"))
    claims = stage_feed(landed, CLAIMS, valuation, [F.min("landed_at").alias("first_landed")]).where(
        F.col("claim_id").isNotNull() & is_valid_amount("amount") & (F.col("service_date") <= day))
    reported = claims.groupBy(
        month_number("service_date").alias("month"),
        F.greatest(month_number("first_landed") - month_number("service_date"), F.lit(0)).alias("age"),
    ).agg(money_sum("amount").alias("amount"))
    # One row for each service month and age it has reached; both are bounded by the calendar.
    ages = reported.select("month").distinct().select("month", F.explode(F.sequence(F.lit(0), month_number(day) - F.col("month"))).alias("age"))
    by_age = Window.partitionBy("month").orderBy("age")
    triangle = ages.join(reported, ["month", "age"], "left").withColumn(
        "amount", F.sum(F.coalesce("amount", F.lit(0.0))).over(by_age)).withColumn("next", F.lead("amount").over(by_age))
    growth = triangle.where(F.col("next").isNotNull()).groupBy("age").agg(
        F.sum("amount").alias("amount"), F.sum("next").alias("next"))
    factor = F.when(F.col("amount") == 0, F.lit(1.0)).otherwise(F.col("next") / F.col("amount"))
    onward = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = growth.select("age", F.product(factor).over(onward).alias("factor"))
    factor = F.coalesce("factor", F.lit(1.0))
    return triangle.where(F.col("next").isNull()).select("month", "age", "amount").join(factors, "age", "left").select(
        *_year_and_month("month"), F.col("amount").alias("reported_amount"), factor.alias("development_factor"),
        (F.col("amount") * factor).alias("estimated_amount"))
