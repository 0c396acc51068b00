"""Edge cases of the column functions and the latest-version dedup."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from claimlake.functions import (
    elapsed_days,
    elapsed_years,
    exact_flag,
    feed_amount,
    feed_date,
    full_address,
    full_name,
)
from claimlake.operators.dedup import latest_per_key
from claimlake.operators.joins import keys_absent


def _one_column(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_amount_text(spark):
    got = _one_column(spark, ["  1.5 ", "1e3", "1,200", "NaN", "$5.00", "n/a", "", None, "-2.25", ".5", "+3."],
                      feed_amount("v"))
    assert got[0] == 1.5 and got[1] == 1000.0 and got[2] is None and math.isnan(got[3])
    assert got[4] is None and got[5] is None and got[6] is None and got[7] is None
    assert got[8] == -2.25 and got[9] == 0.5 and got[10] == 3.0


def test_date_text(spark):
    got = _one_column(spark, ["2020-1-2", "2020-01-02T10:00", "2020-01-02 10:00:30", "2020", "2020-02-30",
                              "01/02/2020", " 2020-01-02", "2020-01-02x", None, "2024-02-29"], feed_date("v"))
    assert got[0] == dt.date(2020, 1, 2) and got[1] == dt.date(2020, 1, 2) and got[2] == dt.date(2020, 1, 2)
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None and got[7] is None
    assert got[8] is None and got[9] == dt.date(2024, 2, 29)


def test_flags_names_addresses(spark):
    assert _one_column(spark, ["active", "Active", None, "active "], exact_flag("v", "active")) == [
        True, False, None, False]
    df = spark.createDataFrame([(None, None), ("Ann", None), ("Ann", "Lee")], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["", "Ann", "Ann Lee"]
    df = spark.createDataFrame([("a", None, "", "b")], "a string, b string, c string, d string")
    assert df.select(full_address("a", "b", "c", "d")).first()[0] == "a, , b"


def test_elapsed_days_and_years(spark):
    rows = [("2001-03-01", "2002-03-01"), ("2000-03-01", "2018-03-01"), ("2000-03-01", "2020-03-01"),
            ("2020-01-02", "2020-01-01"), (None, "2020-01-01")]
    df = spark.createDataFrame(rows, "a string, b string").select(F.col("a").cast("date"), F.col("b").cast("date"))
    assert [r[0] for r in df.select(elapsed_years("a", "b")).collect()] == [0, 17, 20, -1, None]
    ts = spark.createDataFrame([("2020-01-01", "2020-01-02 23:59:00")], "a string, b string").select(
        F.col("a").cast("date").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert ts.select(elapsed_days("a", "b")).first()[0] == 1


def test_dedup_is_order_free_and_groups_null_keys(spark):
    rows = [("a", "x", "2024-01-01 00:00:00"), ("a", "y", "2024-01-01 00:00:00"), ("a", "z", "2023-01-01 00:00:00"),
            ("b", None, "2024-01-01 00:00:00"), ("b", "q", "2024-01-01 00:00:00"),
            (None, "n1", "2024-01-01 00:00:00"), (None, "n2", "2024-02-01 00:00:00")]
    base = spark.createDataFrame(rows, "k string, v string, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    results = set()
    for parts in (1, 3, 7):
        shuffled = base.repartition(parts).orderBy(F.rand(parts))
        results.add(tuple(sorted(((r.k or "~"), r.v) for r in latest_per_key(shuffled, "k", ["v"], ["k", "v"], "t").collect())))
    assert results == {(("a", "x"), ("b", "q"), ("~", "n2"))}


def test_null_child_keys_are_orphans(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), (None,)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "p string")
    assert keys_absent(child, parent, "k", "p").count() == 3


from hypothesis import given, settings
from hypothesis import strategies as st

_keys = st.sampled_from(["a", "b", "", None])
_texts = st.sampled_from(["x", "y", "Y", " x", "", None])
_times = st.integers(min_value=0, max_value=3)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(_keys, _texts, _texts, _times), min_size=1, max_size=25))
def test_dedup_matches_brute_force(spark, rows):
    # Rows generated for the test: few keys and values, so ties are common.
    df = spark.createDataFrame(rows, "k string, a string, b string, t long").withColumn(
        "t", F.timestamp_seconds("t").cast("timestamp_ntz"))
    got = sorted(((r.k, r.a, r.b) for r in latest_per_key(df, "k", ["a", "b"], ["k", "a", "b"], "t").collect()),
                 key=repr)

    def text_order(v):
        return (v is None, (v or "").encode())

    best = {}
    for k, a, b, t in rows:
        rank = (-t, text_order(a), text_order(b))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, a, b))
    assert got == sorted((v for _, v in best.values()), key=repr)
