"""Expected orders per city and hour, from the weeks before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersync.functions.times import hour_start, ntz_literal
from ordersync.workspace import materialize, new_work_dir

CITY_PRIOR = 200
"""Orders that a city needs before its own hours weigh as much as those of all cities."""
WEEKDAY_PRIOR = 1000
"""Orders that a weekday needs before its difference from the average day is half believed."""


def _number(values: dict[int, float], key: Column) -> Column:
    """The number that ``values`` holds for ``key``."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[key]


def hourly_demand_forecast(
    orders: DataFrame, as_of: datetime, first: datetime, last: datetime, *, weeks: int = 3,
    city: str = "city", created: str = "created_on",
) -> DataFrame:
    """``predicted`` orders per city and hour from ``first`` to ``last``: one row for each, never negative.

    ``orders`` has one row per order known at ``as_of``, all times on one wall clock. The forecast is a city's
    orders a day, times the hour's share of a day, times how the weekday differs from the average day. A city's
    shares lean on those of all cities while it has few orders, and weekdays on the average while there are few.
    The last ``weeks`` whole weeks count, or as many as there are, so each hour of the week counts equally often.
    """
    age = F.floor(F.date_diff(F.lit(as_of.date()), F.to_date(F.col(created) + F.lit(_to_midnight(as_of)))) / 7)
    counted = orders.where(F.col(created) < ntz_literal(as_of)).groupBy(
        F.col(city).alias("city"), F.hour(created).alias("hour_of_day"), F.weekday(created).alias("weekday"),
        F.least(age, F.lit(weeks)).cast("int").alias("age"),
    ).agg(F.count("*").alias("orders"))
    counted = materialize(counted, new_work_dir(orders.sparkSession, "demand"))

    # At most one row for each hour of a week and week of the history.
    recent = counted.where(F.col("age") < weeks)
    overall = recent.groupBy("hour_of_day", "weekday", "age").agg(F.sum("orders").alias("orders")).collect()
    total = sum(r.orders for r in overall)
    days = 7 * (1 + max((r.age for r in overall), default=0))
    in_hour = {h: sum(r.orders for r in overall if r.hour_of_day == h) / max(total, 1) for h in range(24)}
    on_weekday = {
        d: (sum(r.orders for r in overall if r.weekday == d) + WEEKDAY_PRIOR) / (total / 7 + WEEKDAY_PRIOR) for d in range(7)
    }

    used = F.when(F.col("age") < weeks, F.col("orders")).otherwise(0)
    own = [F.sum(F.when(F.col("hour_of_day") == h, used).otherwise(0)) for h in range(24)]
    cities = counted.groupBy("city").agg(F.sum(used).alias("n"), F.array(*own).alias("own"))
    hours = F.sequence(ntz_literal(first), ntz_literal(last), F.expr("INTERVAL 1 HOUR"))
    grid = cities.select("*", F.explode(hours).alias("hour"))
    share = (F.get("own", F.hour("hour")) + CITY_PRIOR * _number(in_hour, F.hour("hour"))) / (F.col("n") + CITY_PRIOR)
    predicted = F.col("n") / F.lit(float(days)) * share * _number(on_weekday, F.weekday("hour"))
    return grid.select("city", "hour", predicted.alias("predicted"))


def _to_midnight(as_of: datetime) -> timedelta:
    """The time from ``as_of`` to the end of its day."""
    return datetime(as_of.year, as_of.month, as_of.day) + timedelta(days=1) - as_of


def beside_actual(forecast: DataFrame, orders: DataFrame, city: str = "city", created: str = "created_on") -> DataFrame:
    """The forecast with ``actual``, the number of ``orders`` in its city and hour, 0 if there are none."""
    happened = orders.groupBy(F.col(city).alias("its_city"), hour_start(created).alias("its_hour")).agg(F.count("*").alias("n"))
    same = F.col("city").eqNullSafe(F.col("its_city")) & (F.col("hour") == F.col("its_hour"))
    return forecast.join(happened, same, "left").select("city", "hour", "predicted", F.coalesce("n", F.lit(0)).alias("actual"))
