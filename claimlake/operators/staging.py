"""Staging: type a raw feed, keep the latest version per key, stamp the load date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from claimlake.functions import as_of_date, feed_amount, feed_date
from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS, FeedLayout
from claimlake.operators.dedup import latest_per_key


def type_feed(df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Cast the layout's date and amount columns; other text is kept unchanged."""
    typed = {c: feed_date(c) for c in layout.date_columns}
    typed.update({c: feed_amount(c) for c in layout.amount_columns})
    return df.withColumns(typed) if typed else df


def version_tie_columns(df: DataFrame, layout: FeedLayout) -> list[str]:
    """Columns that break landing-time ties: the rest of the feed row, in feed order."""
    rest = [c for c in layout.columns if c != layout.key]
    if "source_file" in df.columns:
        rest.append("source_file")
    return rest


def kept_lines(raw: DataFrame, layout: FeedLayout, extra_aggregates=()) -> DataFrame:
    """The feed row that staging keeps of each key, as raw text, with its file and landing time."""
    return latest_per_key(
        raw, layout.key, version_tie_columns(raw, layout), (*layout.columns, *layout.lineage_columns), "landed_at",
        extra_aggregates)


def stage_feed(
    raw: DataFrame,
    layout: FeedLayout,
    as_of: str | dt.date | dt.datetime,
    extra_aggregates=(),
) -> DataFrame:
    """Typed, deduplicated staging rows of one feed.

    The latest landed version of each key survives (ties: remaining raw
    columns smallest as text, NULLs last); dates and amounts are then typed,
    which touches only the surviving rows. ``extra_aggregates`` over each
    key's raw rows ride along in the same aggregation.
    """
    time_column = "landed_at" if "landed_at" in raw.columns else None
    latest = latest_per_key(
        raw, layout.key, version_tie_columns(raw, layout), layout.columns, time_column, extra_aggregates
    )
    staged = type_feed(latest, layout).withColumn("load_date", as_of_date(as_of))
    extra = [c for c in latest.columns if c not in layout.columns]
    return staged.select(*layout.staged_columns, *extra)


def stage_claims(raw: DataFrame, as_of) -> DataFrame:
    return stage_feed(raw, CLAIMS, as_of)


def stage_members(raw: DataFrame, as_of) -> DataFrame:
    return stage_feed(raw, MEMBERS, as_of)


def stage_providers(raw: DataFrame, as_of) -> DataFrame:
    return stage_feed(raw, PROVIDERS, as_of)

