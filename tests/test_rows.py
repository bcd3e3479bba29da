"""Creation-time window, latest version per key, and the column passes."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersync.functions.times import window_bounds
from ordersync.operators.rows import (
    dedup_by_key,
    latest_per_key,
    lookback_window_filter,
    payload_null_out,
    time_window_filter,
)

SCHEMA = "id bigint, v timestamp_ntz, note string"


def ts(s):
    return None if s is None else datetime.fromisoformat(s)


def test_window_is_half_open_and_drops_null(spark):
    df = spark.createDataFrame(
        [(1, ts("2025-03-22 11:00:00"), "lo"), (2, ts("2025-03-22 12:00:00"), "hi"), (3, None, "null"),
         (4, ts("2025-03-22 11:59:59.999999"), "in")],
        SCHEMA,
    )
    got = sorted(r.note for r in lookback_window_filter(df, "v", datetime(2025, 3, 22, 12), "UTC", 60).collect())
    assert got == ["in", "lo"]


def test_adjacent_windows_neither_overlap_nor_gap(spark):
    rows = [(i, datetime(2025, 3, 22, 8) + (datetime(2025, 3, 22, 0, 0, 7) - datetime(2025, 3, 22)) * i, "x")
            for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    covered = []
    for h in range(9, 15):
        lo, hi = window_bounds(datetime(2025, 3, 22, h), 60, "UTC")
        covered += [r.id for r in time_window_filter(df, "v", lo, hi).collect()]
    lo_all, hi_all = datetime(2025, 3, 22, 8), datetime(2025, 3, 22, 14)
    expected = [r[0] for r in rows if lo_all <= r[1] < hi_all]
    assert sorted(covered) == expected


def test_window_filter_reaches_parquet_scan(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, ts("2025-03-22 11:30:00"), "a")], SCHEMA).write.parquet(path)
    plan = lookback_window_filter(spark.read.parquet(path), "v", datetime(2025, 3, 22, 12))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PushedFilters: [IsNotNull(v), GreaterThanOrEqual(v," in text


def test_latest_keeps_greatest_version_and_null_lowest(spark):
    df = spark.createDataFrame(
        [(1, ts("2024-01-10 10:00:00"), "a"), (1, ts("2024-01-10 11:00:00"), "b"), (1, None, "c"),
         (2, None, "only-null"), (None, ts("2024-01-01 00:00:00"), "n1"), (None, ts("2024-01-02 00:00:00"), "n2")],
        SCHEMA,
    )
    got = {r.id: r.note for r in latest_per_key(df, "id", "v", ["note"]).collect()}
    assert got == {1: "b", 2: "only-null", None: "n2"}
    assert latest_per_key(df, "id", "v").columns == df.columns


def test_latest_uses_window_group_limit(spark):
    df = spark.createDataFrame([(1, ts("2024-01-10 10:00:00"), "a")], SCHEMA)
    plan = latest_per_key(df, "id", "v", ["note"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 4), st.sampled_from(["a", "b", "c"])), min_size=1,
                max_size=40), st.randoms())
def test_latest_ignores_input_order(spark, rows, rnd):
    data = [(k, datetime(2024, 1, 1, v), n) for k, v, n in rows]
    shuffled = data[:]
    rnd.shuffle(shuffled)
    a = latest_per_key(spark.createDataFrame(data, SCHEMA), "id", "v", ["note"]).collect()
    b = latest_per_key(spark.createDataFrame(shuffled, SCHEMA).repartition(3), "id", "v", ["note"]).collect()
    expected = {}
    for k, v, n in data:
        if k not in expected or (v, n) > expected[k]:
            expected[k] = (v, n)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == sorted((k, v, n) for k, (v, n) in expected.items())


def test_dedup_by_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (None, None, "c"), (None, None, "d")], SCHEMA)
    assert sorted((r.id is None, r.id) for r in dedup_by_key(df, "id").collect()) == [(False, 1), (True, None)]


def test_payload_null_out_keeps_type_and_position(spark):
    df = spark.createDataFrame([(1, None, "x")], SCHEMA)
    out = payload_null_out(df, "note")
    assert out.columns == df.columns and out.schema["note"].dataType == df.schema["note"].dataType
    assert out.first().note is None
    assert out.select(F.count("note")).first()[0] == 0
