"""Forecast of members' costs in the coming months, learned from the months before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import is_valid_amount, money_sum
from claimlake.operators.joins import lookup_join

FEATURES = ("claims", "recent_claims", "approved", "recent_approved")
LARGEST = 1e9  # a feature's largest amount, so that one wrong line can't outweigh all others


def _log(amount: Column) -> Column:
    return F.log1p(F.least(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0)), F.lit(LARGEST)))


def cost_histories(claims: DataFrame, start: Column, split: Column, end: Column) -> DataFrame:
    """Per patient: ``known_amount`` of approved claims, features before ``split`` and before ``end``, and the cost between.

    ``start`` begins the months that are recent at ``split``, which begins
    those recent at ``end``. Claims without a service date count as old ones.
    One aggregation gives all, so claims are shuffled once, after partial sums.
    """
    day = F.col("service_date")
    approved = F.when((F.col("claim_status") == "approved") & is_valid_amount("amount"), F.col("amount"))

    def features(name: str, recent: Column, until: Column) -> list[Column]:
        old = F.coalesce(day < until, F.lit(True))
        late = (day >= recent) & (day < until)
        return [
            F.log1p(F.count_if(old)).alias(f"{name}_claims"), F.log1p(F.count_if(late)).alias(f"{name}_recent_claims"),
            _log(money_sum(F.when(old, approved))).alias(f"{name}_approved"),
            _log(money_sum(F.when(late, approved))).alias(f"{name}_recent_approved")]

    return claims.groupBy("patient_id").agg(
        money_sum(approved).alias("known_amount"), *features("then", start, split), *features("now", split, end),
        _log(money_sum(F.when((day >= split) & (day < end), approved))).alias("cost"))


def cost_scores(members: DataFrame, histories: DataFrame) -> DataFrame:
    """(member_id, known_amount, cost_score) of every member, higher meaning costlier in the coming months.

    A linear model learns the log of the latest months' cost from what was
    known before them, and is applied to what is known now.
    """
    rows = lookup_join(members.select("member_id"), histories, "member_id", "patient_id").fillna(0.0)

    def of(name: str) -> DataFrame:
        return rows.select("member_id", "known_amount", "cost", *[F.col(f"{name}_{c}").alias(c) for c in FEATURES])

    if members.isEmpty():
        return rows.select("member_id", "known_amount", F.lit(0.0).alias("cost_score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(labelCol="cost", predictionCol="cost_score", regParam=0.01),
    ]).fit(of("then"))
    return model.transform(of("now")).select("member_id", "known_amount", "cost_score")
