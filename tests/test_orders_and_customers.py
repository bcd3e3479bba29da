"""The demand forecast, cancellations in syncs, and products bought together."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordersync import queries
from ordersync.operators.baskets import basket_products, bought_together
from ordersync.operators.forecast import hourly_demand_forecast
from ordersync.plans import sync
from ordersync.plans.presets import GROCERY
from ordersync.sinks.partitioned_table import read_partitioned_table
from ordersync.sql import GROCERY_SYNC_WITH_DELETES
from support import data_dir, duckdb_rows, row_set_difference


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_beats_the_week_before(spark, scale):
    tables = data_dir(scale)
    rows = queries.food_demand_forecast(spark, tables).collect()
    names = {r.city for r in rows}
    assert len(rows) == 144 * len(names) == len({(r.city, r.hour) for r in rows}) and min(r.predicted for r in rows) >= 0
    _, counts = duckdb_rows(tables, """SELECT city, date_trunc('hour', created_on), known, count(*) FROM (
      SELECT *, row_number() OVER (PARTITION BY known, id ORDER BY updated_on DESC NULLS LAST, created_on DESC NULLS LAST, city DESC NULLS LAST) AS k
      FROM (SELECT id, created_on, updated_on, unnest([true, false]) AS known, CASE WHEN json_valid(order_details)
        AND regexp_matches(order_details, '^\\s*\\{') THEN json_extract_string(order_details, '$.cityDetails.name') END AS city FROM food_orders)
      WHERE NOT known OR (created_on < TIMESTAMP '2025-03-22 17:30:00' AND updated_on < TIMESTAMP '2025-03-22 17:30:00')
    ) WHERE k = 1 AND created_on IS NOT NULL GROUP BY ALL""")
    known, actual = ({(c, h): n for c, h, k, n in counts if k == which} for which in (True, False))
    assert names == {c for c, _ in known} and all(r.actual == actual.get((r.city, r.hour), 0) for r in rows)
    week_before = sum((known.get((r.city, datetime(2025, 3, r.hour.day - 7, r.hour.hour)), 0) - r.actual) ** 2 for r in rows)
    assert sum((r.predicted - r.actual) ** 2 for r in rows) < week_before


def test_forecast_of_steady_demand(spark):
    # Two orders every noon for four weeks: old ones beyond the history change nothing.
    days = spark.range(28).select(F.expr("timestamp_ntz'2025-02-01 12:10:00' + make_dt_interval(cast(id AS int))").alias("created_on"), F.lit("A").alias("city"))
    rows = hourly_demand_forecast(days.union(days), datetime(2025, 3, 1), datetime(2025, 3, 1), datetime(2025, 3, 1, 23)).collect()
    assert {r.hour.hour: round(r.predicted, 6) for r in rows} == {h: 2.0 if h == 12 else 0.0 for h in range(24)}
    assert hourly_demand_forecast(days.limit(0), datetime(2025, 3, 1), datetime(2025, 3, 1), datetime(2025, 3, 2)).count() == 0


def test_cancelled_orders_leave_the_target_through_shuffled_joins_too(spark, scratch):
    tables, path = data_dir("odd"), f"{scratch}/target"
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    sync.seed_target(spark, read("grocery_sync_target"), path)
    versions = read("grocery_orders").unionByName(read("grocery_cancellations"))
    sync.run_sync(spark, versions, path, GROCERY, queries.STANDARD_AS_OF, queries.BACKFILL_MINUTES,
                  deleted_when=F.col("order_status") == "CANCELLED", broadcast_max_rows=0)
    table = read_partitioned_table(spark, path)
    names, rows = duckdb_rows(tables, GROCERY_SYNC_WITH_DELETES)
    order = [names.index(c) for c in table.columns]
    assert row_set_difference([tuple(r) for r in table.collect()], [tuple(r[i] for i in order) for r in rows]) == []


def test_a_batch_of_deletes_alone_empties_a_partition(spark, scratch):
    # Orders made up for the test.
    schema = "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, metadata string, customer_id bigint, order_status string"
    order = lambda i, day, status: (i, datetime(2025, 3, day, 8), datetime(2025, 3, day, 9), None, 1, status)
    sync.full_rebuild(spark, spark.createDataFrame([order(1, 20, "PLACED"), order(2, 21, "PLACED"), order(3, 1, "PLACED"), order(None, 20, "PLACED")], schema),
                      f"{scratch}/target", GROCERY, queries.STANDARD_AS_OF)
    gone = spark.createDataFrame([order(i, 21, "CANCELLED") for i in (2, 3, 7, None)], schema)
    result = sync.sync_batch(spark, gone, f"{scratch}/target", GROCERY, queries.STANDARD_AS_OF, deleted_when=F.col("order_status") == "CANCELLED")
    assert {r.id for r in read_partitioned_table(spark, f"{scratch}/target").collect()} == {1, 3, None}
    assert [d.day for d in result.cleared_partitions] == [21] and not result.rewritten_partitions


def test_pairs_of_products(spark):
    # Baskets made up for the test.
    basket = lambda *names: '{"bill": {"billedItems": [%s]}}' % ", ".join('{"name": "%s"}' % n if n else "{}" for n in names)
    texts = [basket("Tea", "Milk", "Tea"), basket("Milk", "Tea", "tea"), basket("Milk"), basket(""), basket(), "{", None]
    rows = bought_together(basket_products(spark.createDataFrame([(t,) for t in texts], "metadata string"))).collect()
    assert {tuple(r)[:5] for r in rows} == {("Milk", "Tea", 2, 3, 2), ("Milk", "tea", 1, 3, 1), ("Tea", "tea", 1, 2, 1)} and len(rows) == 3
    assert {(r.product_a, r.product_b): round(r.lift, 6) for r in rows}["Tea", "tea"] == 1.5
