"""Checks of a sync schedule: gaps and overlaps between runs, and the versions no run reads.

A schedule row is one run: ``run_id`` (execution order), ``source_table``,
``as_of`` (UTC wall clock), ``minutes`` (look-back) and ``num_partitions``.
Each run covers ``[as_of - minutes, as_of)`` on the UTC clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersync.functions import times
from ordersync.plans.presets import FOOD, GROCERY, SyncPreset

BROADCAST_MAX_BUCKETS = 1_000_000
"""Largest run-hour table broadcast to the coverage join; beyond it both sides are shuffled."""


def pipeline_of(source_table: Column, food_table: str = FOOD.source_table) -> Column:
    """``'food'`` for ``food_table`` (ignoring case), ``'grocery'`` for every other name."""
    return F.when(F.lower(source_table) == F.lit(food_table.lower()), F.lit("food")).otherwise(F.lit("grocery"))


def run_intervals(runs: DataFrame, food_table: str = FOOD.source_table) -> DataFrame:
    """Runs with their pipeline and covered UTC interval ``[start, end)``."""
    end = F.col("as_of")
    start = F.timestamp_add("MINUTE", -F.col("minutes"), end)
    return runs.select(
        "run_id",
        pipeline_of(F.col("source_table"), food_table).alias("pipeline"),
        start.alias("start"),
        end.alias("end"),
        "minutes",
    )


def sync_run_gaps(runs: DataFrame, food_table: str = FOOD.source_table) -> DataFrame:
    """Per run after a pipeline's first: seconds between the previous run's end and this run's start.

    Positive values are uncovered time, negative values overlap.  The
    schedule is a control table with one row per run, so one window per
    pipeline over it is cheap.
    """
    iv = run_intervals(runs, food_table)
    w = Window.partitionBy("pipeline").orderBy("run_id")
    prev_end = F.lag("end").over(w)
    gap = times.epoch_seconds_of(F.col("start")) - times.epoch_seconds_of(prev_end)
    return (
        iv.select("pipeline", "run_id", F.lag("run_id").over(w).alias("prev_run_id"), gap.cast("bigint").alias("gap_seconds"))
        .where(F.col("prev_run_id").isNotNull())
    )


def _hour_bucket(ts: Column) -> Column:
    return F.floor(times.epoch_seconds_of(ts) / F.lit(3600)).cast("bigint")


def rows_missed_between_runs(
    runs: DataFrame,
    sources: dict[str, DataFrame],
    max_minutes: int = 1440,
    food_table: str = FOOD.source_table,
    presets: dict[str, SyncPreset] | None = None,
) -> DataFrame:
    """Per pipeline: source versions (and orders) created between its runs' windows.

    Only runs shorter than ``max_minutes`` count (long backfills are left
    out).  A version with a creation time between the pipeline's first run
    start and last run end is missed when no run interval covers it.

    The coverage test is an equi-join on the hour: every run is expanded to
    the hour buckets it overlaps, and each version looks only at the runs of
    its own hour, instead of comparing every version with every run.
    """
    presets = presets or {"food": FOOD, "grocery": GROCERY}
    iv = run_intervals(runs.where(F.col("minutes") < max_minutes), food_table)
    last_micro = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))
    buckets = iv.select(
        "pipeline",
        "start",
        "end",
        F.explode(F.sequence(_hour_bucket(F.col("start")), _hour_bucket(last_micro))).alias("bucket"),
    )
    if buckets.count() <= BROADCAST_MAX_BUCKETS:
        buckets = F.broadcast(buckets)
    span = iv.groupBy("pipeline").agg(F.min("start").alias("lo"), F.max("end").alias("hi"))

    versions = None
    for name, df in sources.items():
        preset = presets[name]
        created = F.col(preset.created_col)
        utc = created if preset.zone == "UTC" else times.local_to_utc(created, preset.zone)
        part = df.where(created.isNotNull()).select(
            F.lit(name).alias("pipeline"), F.col(preset.key[0]).alias("k"), utc.alias("t")
        )
        versions = part if versions is None else versions.unionByName(part)

    in_span = versions.join(F.broadcast(span), "pipeline").where((F.col("t") >= F.col("lo")) & (F.col("t") < F.col("hi")))
    b = buckets.alias("b")
    v = in_span.withColumn("bucket", _hour_bucket(F.col("t"))).alias("v")
    covered = (
        (F.col("v.pipeline") == F.col("b.pipeline"))
        & (F.col("v.bucket") == F.col("b.bucket"))
        & (F.col("v.t") >= F.col("b.start"))
        & (F.col("v.t") < F.col("b.end"))
    )
    missed = v.join(b, covered, "left_anti")
    counts = missed.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("missed_versions"), F.count_distinct("k").alias("missed_orders")
    )
    zero = F.lit(0).cast("bigint")
    return (
        span.select("pipeline")
        .join(counts, "pipeline", "left")
        .select(
            "pipeline",
            F.coalesce(F.col("missed_versions"), zero).alias("missed_versions"),
            F.coalesce(F.col("missed_orders"), zero).alias("missed_orders"),
        )
    )
