"""Cost and research jobs: member months, episodes of care, unreported claims, a release without identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS, MEMBERS, FeedLayout
from claimlake.operators import costs, forecast, privacy
from claimlake.operators.history import member_history
from claimlake.operators.staging import stage_feed
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.sources.feeds import read_feed
from claimlake.sources.warehouse import cut_lineage

DEFAULT_VALUATION = "2026-06-30"


def member_month_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Approved cost per enrolled member, by service month and plan type."""
    claims = stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, DEFAULT_AS_OF)
    return costs.member_month_costs(cut_lineage(claims), cut_lineage(member_history(read_feed(spark, folder, MEMBERS))))


def care_episodes(spark: SparkSession, folder: str, gap_days: int = 30) -> DataFrame:
    """Episodes of care of every member, separated by pauses of more than ``gap_days`` days."""
    return costs.care_episodes(stage_feed(read_feed(spark, folder, CLAIMS), CLAIMS, DEFAULT_AS_OF), gap_days)


def unreported_claims_estimate(spark: SparkSession, folder: str, valuation=DEFAULT_VALUATION) -> DataFrame:
    """Reported and estimated final amount of every service month as of a month's end."""
    return costs.unreported_claims_estimate(read_feed(spark, folder, CLAIMS), valuation)


def deidentified_claims(spark: SparkSession, folder: str, k: int = 10, secret: bytes | None = None) -> DataFrame:
    """Claims for research: no keys, and no combination of traits that fewer than ``k`` people share."""
    claims, members = (stage_feed(read_feed(spark, folder, f), f, DEFAULT_AS_OF) for f in (CLAIMS, MEMBERS))
    return privacy.deidentified_claims(cut_lineage(claims), members, k, secret)


def high_cost_member_forecast(spark: SparkSession, folder: str, cutoff="2026-01-01", months: int = 6) -> DataFrame:
    """Members known at ``cutoff``, the first day of a month, by how costly their coming ``months`` are likely to be."""
    end = F.lit(str(cutoff)).cast("date")
    split, start = F.add_months(end, -months), F.add_months(end, -2 * months)

    def known(layout: FeedLayout) -> DataFrame:
        return read_feed(spark, folder, layout).where(F.col("landed_at") < end.cast("timestamp_ntz"))

    histories = forecast.cost_histories(stage_feed(known(CLAIMS), CLAIMS, cutoff), start, split, end)
    members = known(MEMBERS).select("member_id").distinct()
    return forecast.cost_scores(cut_lineage(members), cut_lineage(histories))
