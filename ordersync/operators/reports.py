"""Daily reports over the current state of the orders (one enriched latest row per order).

Each report is one ``groupBy`` with partial aggregation on the map side, so
only one row per group and task crosses the shuffle; a hot city, store or
restaurant adds rows to its group's sums, not to any single task's input.
Grouping values are compared as exact text and NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersync.functions import payloads

QUANTILE_ACCURACY = 10_000
"""``percentile_approx`` accuracy: the rank error is at most n / accuracy."""


def _sum_as_double(col: str) -> Column:
    return F.sum(F.col(col).cast("double"))


def food_daily_gmv_by_city(current: DataFrame) -> DataFrame:
    """Orders, bill total and cancellations per (dt, city)."""
    return current.groupBy("dt", "city").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum_as_double("gmv_total").alias("gmv"),
        F.count("canceled_reason").alias("cancelled"),
    )


def food_daypart_counts(current: DataFrame) -> DataFrame:
    """Orders and bill total per (dt, daypart)."""
    return current.groupBy("dt", "time_slot").agg(
        F.count(F.lit(1)).alias("orders"), _sum_as_double("gmv_total").alias("gmv")
    )


def food_cancellations_by_party(current: DataFrame) -> DataFrame:
    """Cancelled orders and their bill total per (dt, responsible party)."""
    return (
        current.where(F.col("canceled_reason").isNotNull())
        .groupBy("dt", "canceled_reason")
        .agg(F.count(F.lit(1)).alias("orders"), _sum_as_double("gmv_total").alias("gmv"))
    )


def food_order_type_mix(current: DataFrame) -> DataFrame:
    """Orders per (dt, order type), order types exactly as written."""
    return current.groupBy("dt", "order_type").agg(F.count(F.lit(1)).alias("orders"))


def restaurant_daily_orders(current: DataFrame) -> DataFrame:
    """Orders and bill total per (dt, restaurant)."""
    return current.groupBy("dt", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), _sum_as_double("gmv_total").alias("gmv")
    )


def food_gmv_quantiles_by_city(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of the bill per city.

    ``percentile_approx`` merges per-task sketches, so a city holding most of
    the orders never has to be sorted in one task; each returned value is
    one of the group's values.
    """
    q = F.percentile_approx(F.col("gmv_total").cast("double"), [0.5, 0.9], accuracy)
    return (
        current.where(F.col("gmv_total").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("city", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def grocery_daily_gmv_by_city(current: DataFrame) -> DataFrame:
    """Orders, order value and slotted orders per (dt, city id)."""
    return current.groupBy("dt", "city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").alias("gmv"),
        F.count_if(F.col("delivery_type") == F.lit("SLOTTED")).alias("slotted"),
    )


def grocery_slot_demand(current: DataFrame) -> DataFrame:
    """Orders and value per (dt, delivery slot label), slotted orders only."""
    return (
        current.where(F.col("delivery_slot").isNotNull())
        .groupBy("dt", "delivery_slot")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv"))
    )


def grocery_store_daily_orders(current: DataFrame) -> DataFrame:
    """Orders, value and share of the day's orders per (dt, store).

    The share's denominator is a window over the already aggregated rows
    (one per store and day), not over the orders.
    """
    per_store = current.groupBy("dt", "store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv")
    )
    day = Window.partitionBy("dt")
    return per_store.withColumn("share", F.col("orders") / F.sum("orders").over(day))


def grocery_order_type_mix(current: DataFrame) -> DataFrame:
    """Orders and value per (dt, order type, delivery type), both kept exactly as the payload writes them."""
    return current.groupBy("dt", "dp_order_type", "delivery_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv")
    )


def grocery_cancellations_by_store(cancelled: DataFrame) -> DataFrame:
    """Cancelled orders and the value lost with them per (dt, store)."""
    return cancelled.groupBy("dt", "store_id").agg(
        F.count(F.lit(1)).alias("cancelled_orders"), F.sum("gmv").alias("lost_gmv")
    )


def grocery_product_sales(latest: DataFrame, created_col: str = "created_at", payload_col: str = "metadata") -> DataFrame:
    """Orders, items and value per (dt, product), from the items billed directly in each order.

    A product is an item's own name as it is written, NULL where it has none. An item's value
    includes the bills nested in it; a price or quantity that is no number zeroes that item alone.
    An order counts for a product once, at its first such item, so no distinct count is needed.
    """
    items = F.try_variant_get(payloads.parse_json_object(payload_col), "$.bill.billedItems", "array<variant>")
    orders = latest.select(F.to_date(created_col).alias("dt"), items.alias("items"))
    name = lambda item: payloads.json_text(item, "$.name")
    label = lambda product: F.coalesce(F.concat(F.lit("="), product), F.lit(""))
    names = F.transform("items", lambda item: label(name(item)))
    sold = orders.select("dt", names.alias("names"), F.posexplode("items").alias("at", "item"))
    sold = sold.withColumn("product", name(F.col("item")))
    first = F.array_position("names", label(F.col("product"))) == F.col("at") + 1
    value = payloads.order_total(F.col("item"), F.to_json("item"), start_path="$")
    return sold.groupBy("dt", "product").agg(
        F.count_if(first).alias("orders"), F.count(F.lit(1)).alias("items"), F.sum(value).alias("value")
    )
