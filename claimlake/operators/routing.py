"""Tell rows that may be published from rows that are held back, with every reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS, MEMBERS, PROVIDERS, FeedLayout
from claimlake.operators.quality import is_missing

REASONS = "reasons"


def _with_reasons(rows: DataFrame, layout: FeedLayout, more: tuple[Column, ...] = ()) -> DataFrame:
    missing = [F.when(is_missing(rows, c), F.lit(f"missing_{c}")) for c in layout.required]
    return rows.withColumn(REASONS, F.array_compact(F.array(*missing, *more)))


def with_reasons(claims: DataFrame, members: DataFrame, providers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three staged tables with the reasons that hold each row back; an empty list lets it through.

    A row is held back for each required column without a value (NULL or
    NaN; the empty text is a value). A claim is also held back when its member
    or provider is unknown, or is itself held back. Keys are compared as exact
    text.
    """
    members, providers = _with_reasons(members, MEMBERS), _with_reasons(providers, PROVIDERS)
    linked, more = claims, []
    for reference, parents, key, name in (
        ("patient_id", members, "member_id", "member"), ("provider_id", providers, "provider_id", "provider")):
        held = f"_{name}_held"
        side = parents.select(F.col(key).alias(f"_{name}"), (F.size(REASONS) > 0).alias(held))
        linked = linked.join(side, F.col(reference) == F.col(f"_{name}"), "left")
        known = F.col(reference).isNotNull()
        more.append(F.when(known & F.col(held).isNull(), F.lit(f"unknown_{name}")).when(F.col(held), F.lit(f"{name}_held_back")))
    return _with_reasons(linked, CLAIMS, tuple(more)).select(*claims.columns, REASONS), members, providers


def published(rows: DataFrame) -> DataFrame:
    return rows.where(F.size(REASONS) == 0).drop(REASONS)


def held_back(rows: DataFrame) -> DataFrame:
    return rows.where(F.size(REASONS) > 0)
