"""Approximate results: distinct orders per partition and percentiles, against exact brute force."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ordersync import queries
from ordersync.operators.audits import customer_cross_vertical, target_distinct_ids_approx
from support import data_dir


def test_distinct_ids_within_five_percent_and_exact_when_small(spark):
    got = {(r.target, r.dt): r.approx_orders for r in queries.target_distinct_ids_approx(spark, data_dir("odd")).collect()}
    exact = {}
    for label, table in (("food", "food_sync_target"), ("grocery", "grocery_sync_target")):
        df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
        for r in df.where("dt IS NOT NULL").groupBy("dt").agg(F.count_distinct("id")).collect():
            exact[(label, r[0])] = r[1]
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_distinct_ids_large_partition(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 20_000).alias("id"), F.lit("2024-01-01").cast("date").alias("dt"))
    est = target_distinct_ids_approx([("t", df)]).first().approx_orders
    assert abs(est - 20_000) <= 0.05 * 20_000


def test_partition_with_only_null_ids_counts_zero(spark):
    df = spark.createDataFrame([(None, "2025-03-01"), (5, "2025-03-02")], "id bigint, d string").selectExpr("id", "to_date(d) dt")
    assert sorted(r.approx_orders for r in target_distinct_ids_approx([("t", df)]).collect()) == [0, 1]


def test_customers_with_only_null_ids_count_zero_orders(spark):
    food = spark.createDataFrame([(1, 7), (None, 8)], "id bigint, customer_id bigint")
    grocery = spark.createDataFrame([(None, 7), (2, 8), (3, 9)], "id bigint, customer_id bigint")
    rows = customer_cross_vertical(food, grocery).select("customer_id", "food_orders", "grocery_orders").collect()
    assert sorted(map(tuple, rows)) == [(7, 1, 0), (8, 0, 1)]


def _rank_ok(values, value, q, tolerance):
    values = sorted(values)
    n = len(values)
    target = q * n
    lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
    return value in values and (lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1)


def test_bill_quantiles_rank_within_one_percent(spark):
    got = queries.food_gmv_quantiles_by_city(spark, data_dir("odd")).collect()
    cur = queries.food_current_state(spark, data_dir("odd")).where("gmv_total IS NOT NULL")
    groups = {}
    for r in cur.select("city", F.col("gmv_total").cast("double")).collect():
        groups.setdefault(r[0], []).append(r[1])
    assert {r.city for r in got} == set(groups)
    for r in got:
        values = groups[r.city]
        assert r.orders == len(values)
        assert _rank_ok(values, r.p50, 0.5, 0.01) and _rank_ok(values, r.p90, 0.9, 0.01)


def test_update_lag_quantiles_rank_within_one_percent(spark):
    got = queries.update_lag_quantiles(spark, data_dir("odd")).collect()
    src = spark.read.parquet(f"{data_dir('odd')}/food_orders.parquet").where("created_on IS NOT NULL AND updated_on IS NOT NULL")
    lags = src.select("order_status", (F.unix_micros(F.to_utc_timestamp("updated_on", "UTC"))
                                        - F.unix_micros(F.to_utc_timestamp("created_on", "UTC"))) / 1e6).collect()
    groups = {}
    for s, lag in lags:
        groups.setdefault(s, []).append(lag)
    for r in got:
        values = groups[r.order_status]
        assert r.versions == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01)
