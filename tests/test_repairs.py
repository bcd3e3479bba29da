"""Repairs, high-water syncs and whole-row comparison."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordersync import queries
from ordersync.operators import compare
from ordersync.operators.compare import row_surplus
from ordersync.operators.reports import grocery_product_sales
from ordersync.plans import sync
from ordersync.plans.presets import FOOD, SyncPreset
from ordersync.sinks.partitioned_table import create_partitioned_table, read_partitioned_table, replace_table_rows
from support import data_dir


def test_second_repair_writes_nothing(spark, scratch):
    path = f"{scratch}/target"
    sync.seed_target(spark, spark.read.parquet(f"{data_dir('odd')}/food_sync_target.parquet"), path)
    first = sync.repair_target(spark, path, FOOD)
    files = sorted(read_partitioned_table(spark, path).inputFiles())
    second = sync.repair_target(spark, path, FOOD)
    assert first.rewritten_partitions and second == type(second)((), (), 0)
    assert sorted(read_partitioned_table(spark, path).inputFiles()) == files


def test_replace_clears_emptied_partitions_and_keeps_others(spark, scratch):
    path = f"{scratch}/table"
    rows = [(1, date(2024, 1, 1)), (2, date(2024, 1, 2)), (3, None), (4, date(2024, 1, 4))]
    create_partitioned_table(spark.createDataFrame(rows, "id int, dt date"), path)
    kept = os.listdir(f"{path}/dt=2024-01-01")
    moved = spark.createDataFrame([rows[0], (2, date(2024, 1, 3)), (3, date(2024, 1, 3)), rows[3], rows[3]], "id int, dt date")
    result = replace_table_rows(spark, path, moved, f"{scratch}/work")
    assert sorted(map(tuple, read_partitioned_table(spark, path).collect())) == sorted(map(tuple, moved.collect()))
    assert set(result.cleared_partitions) == {None, date(2024, 1, 2)} and result.source_rows == 4
    assert os.listdir(f"{path}/dt=2024-01-01") == kept


def test_high_water_sync_reads_late_versions_and_never_goes_back(spark, scratch):
    tables = data_dir("odd")
    before = spark.read.parquet(f"{tables}/food_sync_target.parquet")
    after = queries.food_high_water_sync(spark, tables)
    newest = lambda table, name: table.where("id IS NOT NULL").groupBy("id").agg(F.max("updated_on").alias(name), F.count("*").alias(f"{name}_rows"))
    both = newest(after, "now").join(newest(before, "then"), "id", "left")
    assert both.where("now < then OR now_rows > coalesce(then_rows, 1)").count() == 0
    mark = before.agg(F.max("updated_on")).first()[0]
    late = after.where((F.col("updated_on") > F.lit(mark).cast("timestamp_ntz")) & (F.col("created_on") < F.lit("2025-03-21").cast("timestamp_ntz")))
    assert late.count() > 0


@pytest.mark.parametrize("few", [compare.FEW_ROWS, 0])
def test_row_surplus_counts_repeats_and_nulls(spark, monkeypatch, few):
    monkeypatch.setattr(compare, "FEW_ROWS", few)
    schema = "a int, b string"
    one = spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, None)], schema)
    other = spark.createDataFrame([(1, "x"), (None, None), (2, "y"), (2, "y")], schema)
    got = sorted((r.a, r.b or "", r.surplus) for r in row_surplus(one, other).collect())
    assert got == [(1, "x", 1), (2, "", 1), (2, "y", -2)]


def test_one_bad_item_zeroes_only_itself(spark):
    # Payloads made up for the test.
    items = """{"bill": {"billedItems": [
        {"name": "Milk", "bill": {"itemBasePrice": "20", "quantity": 2}},
        {"name": "Milk", "bill": {"itemBasePrice": 30, "quantity": 2}},
        {"name": "Tea", "bill": {"itemBasePrice": 5, "quantity": 1, "bill": {"itemBasePrice": 7, "quantity": 1}}},
        {"bill": {"itemBasePrice": 1, "quantity": 3}}, null]}}"""
    at = datetime(2025, 3, 1, 8)
    rows = spark.createDataFrame([(at, items), (at, '{"bill": {"billedItems": 3}}'), (at, None)], "created_at timestamp_ntz, metadata string")
    got = {r["product"]: (r.orders, r["items"], r.value) for r in grocery_product_sales(rows).collect()}
    assert got == {"Milk": (1, 2, 60.0), "Tea": (1, 1, 12.0), None: (1, 2, 3.0)}


def test_few_files_per_date(spark, scratch):
    rows = spark.range(0, 4000, 1, 16).select("id", F.expr("date_add(DATE'2024-01-01', cast(id % 20 AS int))").alias("dt"))
    create_partitioned_table(rows, f"{scratch}/table")
    per_date = [len([f for f in os.listdir(f"{scratch}/table/{d}") if f.endswith(".parquet")])
                for d in os.listdir(f"{scratch}/table") if d.startswith("dt=")]
    assert len(per_date) == 20 and max(per_date) == 1


def test_replay_check_prepares_rows_once_per_run(spark, scratch, monkeypatch):
    runs, prepare = [], SyncPreset.prepare
    monkeypatch.setattr(SyncPreset, "prepare", lambda *args: (runs.append(1), prepare(*args))[1])
    orders, target = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("food_orders", "food_sync_target"))
    create_partitioned_table(target, f"{scratch}/target")
    counts, _ = sync.replay_differences(spark, orders, f"{scratch}/target", FOOD, queries.STANDARD_AS_OF, queries.BACKFILL_MINUTES)
    assert len(runs) == 2 and counts.agg(F.sum("differing")).first()[0] == 0
