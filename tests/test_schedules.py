"""Run schedules and catch-ups: equal to folding the merge run by run, in memory and on tables."""

from __future__ import annotations

from ordersync import queries
from ordersync.operators.merge import horizon_cutoff, merge_upsert
from ordersync.operators.schedule import pipeline_of
from ordersync.plans import sync
from ordersync.plans.presets import FOOD, GROCERY
from ordersync.sinks.partitioned_table import read_partitioned_table
from support import data_dir, row_set_difference

SCALE = "sf0.001"


def fold_runs(spark, preset, runs):
    """The target after applying each run's merge to an in-memory DataFrame, no table in between."""
    base = data_dir(SCALE)
    source = spark.read.parquet(f"{base}/{preset.source_table}.parquet")
    target = spark.read.parquet(f"{base}/{preset.target_table}.parquet")
    for as_of, minutes in runs:
        batch = preset.prepare(sync.window_rows(source, preset, as_of, minutes), as_of)
        merged = merge_upsert(target, batch, preset.key, cutoff=horizon_cutoff(as_of, 3))
        # Rebuild from the collected rows so the plan does not grow with every run (tiny test tables).
        target = spark.createDataFrame(merged.collect(), merged.schema)
    return target


def test_food_catchup_equals_folded_merges(spark):
    got = queries.food_hourly_catchup(spark, data_dir(SCALE))
    runs = [(t, 60) for t in sync.hourly_run_times(queries.CATCHUP_FIRST, queries.CATCHUP_LAST)]
    expected = fold_runs(spark, FOOD, runs).select(*got.columns)
    assert row_set_difference(got.collect(), expected.collect()) == []


def test_grocery_schedule_equals_folded_merges(spark):
    got = queries.grocery_run_schedule(spark, data_dir(SCALE))
    schedule = spark.read.parquet(f"{data_dir(SCALE)}/sync_runs.parquet")
    runs = [(r.as_of, r.minutes) for r in
            schedule.where(pipeline_of(schedule.source_table) == "grocery").orderBy("run_id").collect()]
    expected = fold_runs(spark, GROCERY, runs).select(*got.columns)
    assert row_set_difference(got.collect(), expected.collect()) == []


def test_the_target_is_persisted_after_every_run(spark, scratch, monkeypatch):
    base = data_dir(SCALE)
    source = spark.read.parquet(f"{base}/food_orders.parquet")
    path = f"{scratch}/food"
    sync.seed_target(spark, spark.read.parquet(f"{base}/food_sync_target.parquet"), path)
    runs = [(t, 60) for t in sync.hourly_run_times("2025-03-22 09:00:00", "2025-03-22 12:00:00")]
    left = []
    one_run = sync.run_sync

    def watched(*args, **kwargs):
        result = one_run(*args, **kwargs)
        left.append(read_partitioned_table(spark, path).collect())
        return result

    monkeypatch.setattr(sync, "run_sync", watched)
    results = sync.run_in_order(spark, source, path, FOOD, runs)
    assert len(results) == len(left) == len(runs)
    columns = read_partitioned_table(spark, path).columns
    for n in (2, len(runs)):
        assert row_set_difference(left[n - 1], fold_runs(spark, FOOD, runs[:n]).select(*columns).collect()) == []


def test_runs_are_routed_by_the_given_food_table(spark):
    runs = spark.createDataFrame([(1, "Orders_Food"), (2, "orders_grocery")], "run_id bigint, source_table string")
    of = {p.name: [r.run_id for r in sync.scheduled_runs(runs, p, "orders_food").collect()] for p in (FOOD, GROCERY)}
    assert of == {"food": [1], "grocery": [2]}
