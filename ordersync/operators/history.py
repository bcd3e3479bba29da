"""The history of orders: validity periods of versions, and a plan for re-reading late ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersync.functions import times
from ordersync.plans.presets import SyncPreset


def version_periods(versions: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per (key, version time) with the period in which it held.

    ``valid_to`` is the time of the key's next version, NULL for the latest. Rows without a
    key or version time are left out. Of rows that share both, the greatest supplies
    all values; they are reduced to one before the window over a key's versions.
    """
    rest = [c for c in versions.columns if c not in (key, version_col)]
    known = versions.where(F.col(key).isNotNull() & F.col(version_col).isNotNull())
    one = known.groupBy(key, F.col(version_col).alias("valid_from")).agg(F.max(F.struct(*rest)).alias("row"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return one.withColumn("valid_to", following).select(key, "valid_from", "valid_to", "row.*")


def late_version_backfill_plan(sources: list[tuple[SyncPreset, DataFrame]]) -> DataFrame:
    """The UTC days of update time that hold versions an hourly creation-time sync missed.

    The sync at each whole hour reads what was created in the hour before it, so it misses
    versions written at that time or later, and those without a creation time.
    """

    def per_day(preset: SyncPreset, rows: DataFrame) -> DataFrame:
        created, updated = (times.local_to_utc(c, preset.zone) for c in (preset.created_col, preset.updated_col))
        read_at = times.hour_start("created") + F.expr("INTERVAL 1 HOUR")
        return (
            rows.select(F.col(preset.key[0]).alias("id"), created.alias("created"), updated.alias("updated"))
            .where("updated is not null")
            .select("id", F.to_date("updated").alias("day"), F.coalesce(F.col("updated") >= read_at, F.lit(True)).alias("missed"))
            .groupBy("day")
            .agg(
                F.count_if("missed").alias("missed_versions"),
                F.count_distinct(F.when(F.col("missed"), F.col("id"))).alias("missed_orders"),
                F.count(F.lit(1)).alias("versions_read"),
            )
            .where("missed_versions > 0")
            .select(
                F.lit(preset.name).alias("pipeline"),
                F.date_add("day", 1).cast("timestamp_ntz").alias("as_of"),
                F.lit(1440).alias("minutes"),
                "missed_versions",
                "missed_orders",
                "versions_read",
            )
        )

    return reduce(DataFrame.unionByName, [per_day(p, rows) for p, rows in sources])
