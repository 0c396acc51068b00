"""Merges that empty a partition, reruns on one warehouse, and inputs at the edge of what parsing accepts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.functions import feed_amount, feed_date, money_sum
from claimlake.operators.graphs import connected_components
from claimlake.operators.quality import percent
from claimlake.operators.sketches import approx_daily_distinct_members
from claimlake.plans import history, loads
from claimlake.sources.warehouse import Warehouse
from tests.made_up_feeds import claim, member, provider, write_feeds


@pytest.mark.parametrize("old", [dt.date(2025, 1, 5), None])
def test_a_moved_row_leaves_its_old_partition(spark, old):
    wh = Warehouse.create(spark)
    schema = wh.table("stg_claims").schema
    row = dict.fromkeys(schema.names)
    for day in (old, dt.date(2025, 2, 1)):
        batch = spark.createDataFrame([tuple({**row, "claim_id": "C1", "service_date": day}.values())], schema)
        wh.upsert("stg_claims", batch, "claim_id")
    assert [(r.claim_id, r.service_date) for r in wh.table("stg_claims").collect()] == [("C1", dt.date(2025, 2, 1))]
    wh.drop()


def test_loads_go_on_in_a_given_warehouse(spark, small_dir):
    wh = Warehouse.create(spark)
    first = loads.claims_staging_load(spark, small_dir, warehouse=wh).count()
    assert loads.claims_staging_load(spark, small_dir, mode="append", warehouse=wh).count() == first
    # Lines that land after the run time wait for a later run.
    assert 0 < loads.claims_incremental_load_job(spark, small_dir, warehouse=wh).count() <= first
    assert loads.claims_incremental_load_job(spark, small_dir, warehouse=wh).count() == 0
    assert wh.table("stg_claims").count() == first
    wh.drop()


def test_money_sums_keep_very_large_and_very_small_amounts(spark):
    def total(*xs):
        return spark.createDataFrame([(x,) for x in xs], "a double").agg(money_sum("a")).first()[0]

    assert total(1e33, 5.0, None, float("nan")) == 1e33 + 5.0
    assert total(2e-7, 5.0) == pytest.approx(5.0000002, abs=1e-12)
    assert total(None) is None


def test_text_with_line_breaks_or_impossible_times_is_no_value(spark):
    dates = ["2025-01-02", "2025-01-02T23:59", "2025-01-02\n", "2025-01-02\r", "2025-01-02T99:99"]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "d string").select(feed_date("d")).collect()]
    assert got == [dt.date(2025, 1, 2)] * 2 + [None] * 3
    assert spark.createDataFrame([("1.5\n",)], "a string").select(feed_amount("a")).first()[0] is None


def test_percentages_round_once(spark):
    rows = spark.createDataFrame([(1000, 20_000_001), (1, 8), (1, 3), (0, 0)], "p long, w long")
    assert [r[0] for r in rows.select(percent("p", "w")).collect()] == [0.0, 12.5, 33.33, None]


def test_small_days_are_counted_exactly(spark):
    day = F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") / 20).cast("int"))
    rows = spark.range(20_000).select(day.alias("service_date"), F.concat(F.lit("M"), "id").alias("member_id"))
    assert approx_daily_distinct_members(rows).where("approx_members != 20").count() == 0


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(60).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [tuple(r) for r in connected_components(chain).groupBy("component").count().collect()] == [(0, 61)]


def test_rerun_of_merge_and_history_changes_nothing(spark, tmp_path):
    claims = [claim("C1"), claim("C2"), claim("C2", amount="12", day=9), claim("C3", day=9)]
    members = [member("M1"), member("M1", "HMO", day=5), member("M1", "HMO", day=9), member("M2", day=9), member("M2", day=9)]
    folder = write_feeds(spark, tmp_path, claims, members, [provider("P1")])
    wh = Warehouse.create(spark)
    cutoff = "2026-01-03 00:00:00"

    def run():
        fact = loads.fact_claim_upsert(spark, folder, cutoff, warehouse=wh).collect()
        return sorted(map(str, fact)), sorted(map(str, history.member_dimension_history(spark, folder, cutoff, wh).collect()))

    first = run()
    assert len(first[0]) == 2 and len(first[1]) == 3
    assert run() == first
