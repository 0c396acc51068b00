"""Formats of feed values, month by month, against all earlier deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.layouts import FeedLayout


def value_format(text: Column) -> Column:
    """Digits become 9, runs of A-Z one A and runs of a-z one a; all else stays."""
    digits = F.translate(text, "012345678", "9" * 9)
    return F.regexp_replace(F.regexp_replace(digits, "[A-Z]+", "A"), "[a-z]+", "a")


def format_drift(raw: DataFrame, layout: FeedLayout) -> DataFrame:
    """One row per feed column and landing month: how far its formats moved from those of earlier months.

    ``drift`` is half the sum of differences between a format's shares, which
    equals what the formats of this month gain; so formats that only earlier
    months had need no rows. Values are counted by format first, and all
    later steps work on these counts.
    """
    month = F.trunc("landed_at", "month")
    formats = raw.select(month.alias("month"), *[value_format(F.col(c)).alias(c) for c in layout.columns])
    counts = formats.unpivot("month", list(layout.columns), "column_name", "format").groupBy(
        "column_name", "month", "format").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    # Every column has a month's rows, so totals are one row per month.
    months = raw.groupBy(month.alias("_month")).agg(F.count(F.lit(1)).alias("record_count"))
    earlier_rows = F.sum("record_count").over(Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1))
    months = months.withColumn("earlier_rows", earlier_rows)
    seen = F.coalesce(F.sum("n").over(before.partitionBy("column_name", "format")), F.lit(0))
    shares = counts.withColumn("seen", seen).join(months, F.col("month") == F.col("_month"))
    gain = F.col("n") / F.col("record_count") - F.col("seen") / F.col("earlier_rows")
    new = (F.col("seen") == 0) & F.col("earlier_rows").isNotNull()
    return shares.groupBy("column_name", "month").agg(
        F.first("record_count").alias("record_count"),
        F.sum(F.greatest(gain, F.when(gain.isNotNull(), F.lit(0.0)))).alias("drift"),
        F.sum(F.when(F.col("earlier_rows").isNotNull(), F.when(new, F.col("n")).otherwise(0))).alias("new_format_rows"),
        F.min(F.when(new & F.col("format").isNotNull(), F.struct(-F.col("n"), F.col("format")))).alias("_new"),
    ).select(
        F.lit(layout.feed).alias("table_name"), "column_name",
        F.year("month").alias("landing_year"), F.month("month").alias("landing_month"),
        "record_count", "drift", "new_format_rows", F.col("_new.format").alias("new_format"))
