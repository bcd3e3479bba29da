"""Which products are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.functions import payloads
from ordersync.workspace import materialize, new_work_dir


def basket_products(latest: DataFrame, payload_col: str = "metadata") -> DataFrame:
    """Per order with at least one named product: ``products``, its distinct names in code point order."""
    items = F.try_variant_get(payloads.parse_json_object(payload_col), "$.bill.billedItems", "array<variant>")
    names = F.array_compact(F.transform(items, lambda item: payloads.json_text(item, "$.name")))
    return latest.select(F.array_sort(F.array_distinct(names)).alias("products")).where(F.size("products") > 0)


def bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that share a basket: product_a, product_b, orders, orders_a, orders_b and lift.

    One aggregation counts pairs, single products (as a pair with itself) and baskets, so the payloads are read once.
    Each task adds up its own baskets first, and a basket's pairs are produced one by one, never held together.
    """
    # product_a null: the basket itself; product_b equal to product_a: a single product.
    heads = baskets.select("products", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "products")).alias("at", "product_a"))
    partners = F.when(F.col("at") == 0, F.array(F.lit(None).cast("string"))).otherwise(
        F.slice("products", F.greatest("at", F.lit(1)), F.size("products"))
    )
    pairs = heads.select("product_a", F.explode(partners).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    counted = materialize(counted, new_work_dir(baskets.sparkSession, "baskets"))

    n = counted.where("product_a IS NULL").agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]
    single = counted.where("product_a = product_b")
    of_a = single.select("product_a", F.col("orders").alias("orders_a"))
    of_b = single.select("product_b", F.col("orders").alias("orders_b"))
    both = counted.where("product_a <> product_b").join(of_a, "product_a").join(of_b, "product_b")
    # In doubles, since the products of two counts can pass 64 bits.
    lift = F.col("orders") / F.col("orders_a") * (F.lit(float(n)) / F.col("orders_b"))
    return both.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
