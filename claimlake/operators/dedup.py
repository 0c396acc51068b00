"""Keep one row per business key: the latest version received."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.parsing import instant_order_key

_BEST = "_best"
_ORDER_TIME = "_order_time"


def version_order(df: DataFrame, tie_columns: Sequence[str], time_column: str | None) -> list:
    """Struct fields whose minimum is the preferred version.

    Latest time first (the time is negated), then each tie column ascending as
    text with NULLs last (an is-null flag precedes every value).
    """
    fields = []
    if time_column is not None:
        key = instant_order_key(time_column, df.schema[time_column].dataType)
        fields.append((-key).alias(_ORDER_TIME))
    for i, c in enumerate(tie_columns):
        fields.append(F.col(c).isNull().alias(f"_null_{i}"))
        fields.append(F.col(c).alias(c))
    return fields


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    tie_columns: Sequence[str],
    keep_columns: Sequence[str],
    time_column: str | None = "landed_at",
    extra_aggregates: Sequence = (),
) -> DataFrame:
    """One row per distinct key; NULL keys form one group.

    The surviving row has the latest ``time_column``; ties go to the row whose
    ``tie_columns`` are smallest as text, NULLs last. The choice is a ``min``
    over a struct, i.e. an aggregation with a map-side partial step: a hot key
    or the NULL group is collapsed inside every map task before the shuffle,
    so no single task ever holds the whole group. ``extra_aggregates`` are
    computed in the same aggregation and kept as columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = version_order(df, tie_columns, time_column)
    carried = [c for c in keep_columns if c not in keys and c not in tie_columns]
    fields += [F.col(c).alias(c) for c in carried]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(_BEST), *extra_aggregates)
    out = [c for c in keep_columns if c not in keys]
    extra = [c for c in best.columns if c not in keys and c != _BEST]
    return best.select(*keys, *[F.col(f"{_BEST}.{c}").alias(c) for c in out], *extra)
