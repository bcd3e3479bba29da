"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from ordersync import queries
from ordersync.sql import reference_sql
from support import data_dir, duckdb_rows, row_set_difference

SQL = reference_sql()
SLOW = {"food_order_sync_replay", "grocery_order_sync_replay",
        "sync_idempotence_check"}


@pytest.mark.parametrize("preset_name", ["food", "grocery"])
def test_backfill_through_shuffled_merge_matches_reference_sql(spark, scratch, preset_name):
    from ordersync.plans import sync
    from ordersync.plans.presets import PRESETS
    from ordersync.sinks.partitioned_table import read_partitioned_table

    preset = PRESETS[preset_name]
    tables = data_dir("odd")
    path = f"{scratch}/target"
    sync.seed_target(spark, spark.read.parquet(f"{tables}/{preset.target_table}.parquet"), path)
    source = spark.read.parquet(f"{tables}/{preset.source_table}.parquet")
    sync.run_sync(spark, source, path, preset, queries.STANDARD_AS_OF, queries.BACKFILL_MINUTES,
                  broadcast_max_rows=0)
    df = read_partitioned_table(spark, path)
    names, rows = duckdb_rows(tables, SQL[f"{preset_name}_order_backfill"])
    idx = [names.index(c) for c in df.columns]
    assert row_set_difference([tuple(r) for r in df.collect()], [tuple(r[i] for i in idx) for r in rows]) == []
