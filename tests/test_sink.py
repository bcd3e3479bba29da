"""The date-partitioned table: in-place upserts, untouched partitions, cleared partitions."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from ordersync.operators.merge import horizon_cutoff, merge_upsert
from ordersync.sinks.partitioned_table import (
    TargetMissingError,
    create_partitioned_table,
    read_partitioned_table,
    upsert_into_table,
)

SCHEMA = "id bigint, v string, dt date, w string"
CUTOFF = horizon_cutoff(datetime(2024, 1, 20, 12), 3)


def d(day):
    return None if day is None else date(2024, 1, day)


def files_of(path, dt):
    folder = os.path.join(path, f"dt={dt}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_upsert_in_place(spark, scratch):
    path = f"{scratch}/table"
    t = spark.createDataFrame([(1, "old", d(10), "a"), (2, "old", d(18), "b"), (5, "old", d(18), "c"),
                               (5, "old", d(19), "c"), (8, "old", None, "z")], SCHEMA)
    create_partitioned_table(t, path)
    untouched = files_of(path, "2024-01-10")
    s = spark.createDataFrame([(2, "new", d(20), 1.5), (5, "new", d(19), 2.5), (9, "new", d(20), None)],
                              "id bigint, v string, dt date, extra double")
    result = upsert_into_table(spark, s, path, f"{scratch}/work", ["id"], cutoff=CUTOFF)
    got = read_partitioned_table(spark, path)
    assert got.columns == ["id", "v", "dt", "w", "extra"]
    expected = merge_upsert(t, s, ["id"], cutoff=CUTOFF)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert files_of(path, "2024-01-10") == untouched
    # Partition 18 lost all its rows to 19 and 20, so it is cleared rather than left stale.
    assert d(18) in result.cleared_partitions and not os.path.exists(os.path.join(path, "dt=2024-01-18"))


def test_missing_target_fails(spark, scratch):
    s = spark.createDataFrame([(1, "new", d(20), "x")], SCHEMA)
    with pytest.raises(TargetMissingError):
        upsert_into_table(spark, s, f"{scratch}/absent", f"{scratch}/work", ["id"], cutoff=CUTOFF)


def test_empty_source_changes_nothing(spark, scratch):
    path = f"{scratch}/table"
    create_partitioned_table(spark.createDataFrame([(1, "old", d(20), "a")], SCHEMA), path)
    before = files_of(path, "2024-01-20")
    result = upsert_into_table(spark, spark.createDataFrame([], SCHEMA), path, f"{scratch}/work", ["id"], cutoff=CUTOFF)
    assert result.source_rows == 0 and files_of(path, "2024-01-20") == before


def test_large_source_takes_shuffled_plan(spark, scratch):
    path = f"{scratch}/table"
    t = spark.createDataFrame([(i, "old", d(19 + i % 2), "w") for i in range(50)], SCHEMA)
    create_partitioned_table(t, path)
    s = spark.createDataFrame([(i, "new", d(20), "w") for i in range(0, 80, 2)], SCHEMA)
    upsert_into_table(spark, s, path, f"{scratch}/work", ["id"], cutoff=CUTOFF, broadcast_max_rows=5)
    got = sorted(map(tuple, read_partitioned_table(spark, path).collect()), key=str)
    expected = sorted(map(tuple, merge_upsert(t, s, ["id"], cutoff=CUTOFF).collect()), key=str)
    assert got == expected
