"""Order history and cancellations: the laws of validity periods, and cancellations that later versions undo."""

from __future__ import annotations

from collections import defaultdict

from ordersync import queries
from ordersync.plans.presets import GROCERY
from support import data_dir


def test_periods_neither_overlap_nor_leave_gaps(spark):
    source = spark.read.parquet(f"{data_dir('odd')}/food_orders.parquet").where("id is not null and updated_on is not null")
    rows = queries.food_order_history(spark, data_dir("odd")).collect()
    assert len(rows) == source.select("id", "updated_on").distinct().count()
    orders = defaultdict(list)
    for r in rows:
        orders[r.id].append(r)
    for versions in orders.values():
        versions.sort(key=lambda r: r.valid_from)
        assert [r.valid_to for r in versions] == [*(r.valid_from for r in versions[1:]), None]


def test_only_orders_that_end_cancelled_count(spark):
    got = queries.grocery_cancellations_by_store(spark, data_dir("odd")).collect()
    tables = [spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("grocery_orders", "grocery_cancellations")]
    current = GROCERY.latest(tables[0].unionByName(tables[1])).collect()
    assert sum(r.cancelled_orders for r in got) == sum(r.order_status == "CANCELLED" for r in current) > 0
    assert len({(r.dt, r.store_id) for r in got}) == len(got)
