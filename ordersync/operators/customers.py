"""How customers come back after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_retention(orders: DataFrame, customer: str = "customer_id", day: str = "day") -> DataFrame:
    """Per week of first order and number of weeks later, the customers who order then.

    ``orders`` has a row per order, or several, with the customer and the order's date; rows without a date don't count.
    Weeks start on Monday. Returns cohort_week, weeks_later, customers, cohort_size and retention.

    One shuffle by customer does the work: each task first reduces a customer to the distinct weeks it has seen,
    so a customer with very many orders adds no more than a date for each week.
    """
    week = F.to_date(F.date_trunc("week", F.col(day)))
    active = orders.where(F.col(day).isNotNull()).groupBy(customer).agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks")
    visits = active.select(first.alias("cohort_week"), F.explode("weeks").alias("week"))
    later = F.date_diff("week", "cohort_week") / 7
    counts = visits.groupBy("cohort_week", later.cast("int").alias("weeks_later")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    sized = counts.withColumn("cohort_size", size)
    return sized.withColumn("retention", F.col("customers") / F.col("cohort_size"))
