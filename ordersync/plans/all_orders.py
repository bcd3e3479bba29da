"""One table of all orders, food and groceries, with shared columns on the UTC clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersync.functions import times
from ordersync.plans.presets import FOOD, GROCERY, SyncPreset, food_payload_fields, grocery_payload_fields


def _shared_columns(latest: DataFrame, preset: SyncPreset, value: Column) -> DataFrame:
    created = times.local_to_utc(preset.created_col, preset.zone)
    return latest.select(
        F.lit(preset.name).alias("vertical"),
        "id",
        "customer_id",
        "order_status",
        created.alias("created_utc"),
        times.local_to_utc(preset.updated_col, preset.zone).alias("updated_utc"),
        F.to_date(created).alias("dt"),
        value.alias("order_value"),
    )


def all_orders(food: DataFrame, grocery: DataFrame) -> DataFrame:
    """The latest version of every order of both feeds, cancelled ones included, with its value.

    Equal ids in the two feeds are different orders. A food bill is one field, so it is read before
    the latest version is chosen and the payload stays out of the shuffle; the longer
    search for grocery bills runs on latest versions only.
    """
    short = ("id", "created_on", "updated_on", "customer_id", "order_status", "gmv_total")
    bills = FOOD.latest(food_payload_fields(food, FOOD.payload_col).select(*short))
    baskets = grocery_payload_fields(GROCERY.latest(grocery), GROCERY.payload_col)
    return _shared_columns(bills, FOOD, F.col("gmv_total").cast("double")).unionByName(
        _shared_columns(baskets, GROCERY, F.col("gmv"))
    )
