"""Lookup joins against dimensions.

No side is forced into a broadcast. Spark broadcasts a dimension when the
stored size of its columns is below ``spark.sql.autoBroadcastJoinThreshold``,
or when its measured size is at run time; otherwise the join shuffles and
adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left") -> DataFrame:
    """Attach dimension columns by exact key equality; NULL keys match nothing.

    ``dim`` must be unique on ``dim_key`` and its other column names must not
    clash with ``facts``; ``dim_key`` is dropped from the result.
    """
    return facts.join(dim, facts[fact_key] == dim[dim_key], how).drop(dim[dim_key])


def keys_absent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key equals no parent key; a NULL child key is always absent."""
    parents = parent.select(F.col(parent_key).alias("_parent_key"))
    return child.join(parents, child[child_key] == parents["_parent_key"], "left_anti")


def having_key(rows: DataFrame, keys: DataFrame, key: str, present: bool = True) -> DataFrame:
    """Rows whose ``key`` is in the like-named column of ``keys`` (or is not), NULL being one value."""
    wanted = keys.select(F.col(key).alias("_wanted"))
    return rows.join(wanted, rows[key].eqNullSafe(wanted["_wanted"]), "left_semi" if present else "left_anti")
