"""Physical plans: pushdown, pruning, broadcast merges and no Python evaluation."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from ordersync import queries
from ordersync.operators.merge import merge_upsert
from ordersync.sinks.partitioned_table import create_partitioned_table, read_partitioned_table
from support import data_dir


def plan_of(df) -> str:
    """The executed plan as text, without expression ids."""
    return re.sub(r"#\d+", "", df._jdf.queryExecution().executedPlan().toString())


def test_enrichment_runs_without_python(spark):
    for job in (queries.food_full_rebuild, queries.grocery_order_totals, queries.grocery_payload_fields):
        df = job(spark, data_dir("sf0.001"))
        text = plan_of(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_window_read_prunes_columns_and_pushes_filters(spark):
    df = queries.lookback_window_filter_grocery(spark, data_dir("sf0.001")).select("id")
    text = plan_of(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in text
    assert "ReadSchema: struct<id:bigint,created_at:timestamp_ntz>" in text


def test_broadcast_merge_does_not_shuffle_target(spark, scratch):
    path = f"{scratch}/t"
    t = spark.range(1000).select(F.col("id"), (F.lit(date(2024, 1, 18)) + (F.col("id") % 4).cast("int")).alias("dt"),
                                 F.lit("old").alias("v"))
    create_partitioned_table(t, path)
    target = read_partitioned_table(spark, path)
    s = spark.createDataFrame([(1, date(2024, 1, 20), "new")], "id bigint, dt date, v string")
    merged = merge_upsert(target, s, ["id"], cutoff=date(2024, 1, 19), broadcast_source=True)
    merged.collect()
    text = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_touched_partitions_prune_the_target_scan(spark, scratch):
    path = f"{scratch}/t"
    t = spark.range(100).select(F.col("id"), (F.lit(date(2024, 1, 1)) + F.col("id").cast("int")).alias("dt"))
    create_partitioned_table(t, path)
    target = read_partitioned_table(spark, path)
    s = spark.createDataFrame([(5, date(2024, 1, 20))], "id bigint, dt date")
    merged = merge_upsert(target, s, ["id"], cutoff=date(2024, 1, 19)).where(F.col("dt").isin([date(2024, 1, 20)]))
    merged.collect()
    scans = [line for line in plan_of(merged).splitlines() if "FileScan parquet" in line]
    # Rows that stay put are read from the touched partition only; rows that may be
    # replaced are read from the partitions inside the horizon only.
    assert scans and all("PartitionFilters: []" not in line for line in scans)
    assert any("(dt = 2024-01-20)" in line for line in scans)
    assert any("(dt >= 2024-01-19)" in line for line in scans)
