"""Sync jobs: window, latest version, enrichment and in-place upsert into the analytics table.

``sync_batch`` is the per-batch step (it also serves as a ``foreachBatch``
callback); ``run_sync`` adds the creation-time window; ``incremental_table_sync``
routes a source table name to its preset and reads the window through a
reader (JDBC or Parquet).  Schedules and catch-ups apply their runs one after
the other, each on the table the previous one persisted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.functions.times import as_utc, ntz_literal, utc_date_from_local, window_bounds
from ordersync.operators.compare import row_surplus
from ordersync.operators.merge import horizon_cutoff, in_horizon, inserted_as, keys_present
from ordersync.operators.rows import latest_per_key, lookback_window_filter, time_window_filter
from ordersync.plans.presets import FOOD, SyncPreset, preset_for_table
from ordersync.sinks.partitioned_table import (
    UpsertResult,
    create_partitioned_table,
    read_partitioned_table,
    replace_table_rows,
    upsert_into_table,
)
from ordersync.workspace import materialize, new_work_dir

DEFAULT_HORIZON_DAYS = 3


class WindowReader(Protocol):
    def read_window(
        self, table: str, time_col: str, lo: datetime, hi: datetime, num_partitions: int = 1
    ) -> DataFrame: ...


def _prepared_path(work_dir: str) -> str:
    return f"{work_dir}/source"


def prepared_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The enriched latest rows that a sync with this ``work_dir`` upserted."""
    return spark.read.parquet(_prepared_path(work_dir))


def sync_batch(
    spark: SparkSession,
    batch: DataFrame,
    target_path: str,
    preset: SyncPreset,
    as_of: datetime | str,
    *,
    horizon_days: int | None = DEFAULT_HORIZON_DAYS,
    evolve_schema: bool = True,
    work_dir: str | None = None,
    broadcast_max_rows: int = 200_000,
    deleted_when: Column | None = None,
) -> UpsertResult:
    """Upsert one batch of source rows into the target table at ``target_path``.

    The batch is reduced to the latest version per key, enriched with the
    run time ``as_of`` and materialised once under the work folder, then
    merged in place.  Fails with ``TargetMissingError`` when the target does
    not exist, before any work is done.  Batches of at most
    ``broadcast_max_rows`` rows are broadcast to the merge.

    An order whose latest version meets ``deleted_when`` is removed from the
    matchable part of the target instead of being upserted.
    """
    target = read_partitioned_table(spark, target_path)
    work = work_dir or new_work_dir(spark, f"{preset.name}-sync")
    source = materialize(preset.prepare(batch, as_of), _prepared_path(work))
    deleted = None
    if deleted_when is not None:
        gone = F.coalesce(deleted_when, F.lit(False))
        source, deleted = source.where(~gone), source.where(gone).select(*preset.key)
    return upsert_into_table(
        spark,
        source,
        target_path,
        work,
        preset.key,
        date_col=preset.date_col,
        cutoff=horizon_cutoff(as_of, horizon_days),
        evolve_schema=evolve_schema,
        target=target,
        broadcast_max_rows=broadcast_max_rows,
        deleted=deleted,
    )


def high_water_sync(
    spark: SparkSession, source: DataFrame, target_path: str, preset: SyncPreset, as_of: datetime | str, **kwargs
) -> UpsertResult:
    """Upsert every source version written since the newest one in the target.

    Unlike a creation-time window this reads late updates and whatever skipped runs left out.
    The bound is the target's greatest version time; a target without one takes the whole
    source. Any target row may match, so no order is inserted beside itself, and
    none is replaced by an older version, since nothing older than the bound is read.
    """
    newest = F.col(preset.updated_col)
    mark = read_partitioned_table(spark, target_path).agg(F.max(newest)).first()[0]
    _, end = window_bounds(as_of, 0, preset.zone)
    written = source.where(newest < ntz_literal(end))
    if mark is not None:
        written = written.where(newest >= ntz_literal(mark))
    return sync_batch(spark, written, target_path, preset, as_of, horizon_days=None, **kwargs)


def repair_target(spark: SparkSession, target_path: str, preset: SyncPreset) -> UpsertResult:
    """Leave one row per order in the target, the newest version, and put every row in its right date partition.

    Among rows of the same version the last written one stays. Rows without a key can't be
    told apart and all stay. A second repair changes nothing.
    """
    table = read_partitioned_table(spark, target_path)
    order = ["processing_time", *[c for c in table.columns if c not in (*preset.key, preset.updated_col, "processing_time")]]
    known = keys_present(preset.key)
    kept = latest_per_key(table.where(known), preset.key, preset.updated_col, order).unionByName(table.where(~known))
    dated = kept.withColumn(preset.date_col, utc_date_from_local(preset.created_col, preset.zone))
    return replace_table_rows(spark, target_path, dated, new_work_dir(spark, f"{preset.name}-repair"), preset.date_col)


def replay_differences(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    preset: SyncPreset,
    as_of: datetime | str,
    minutes: int,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Sync the target twice with the same run time and compare what each run left.

    Returns the counts per date (backfill_rows, replay_rows, inserted_again, differing) and the table
    of differing rows. The replay is expected to insert source rows again whose order has no
    target row inside the horizon; every other difference counts as ``differing``.
    """
    work = new_work_dir(spark, f"{preset.name}-replay-check")
    run_sync(spark, source, target_path, preset, as_of, minutes, horizon_days=horizon_days)
    first = materialize(read_partitioned_table(spark, target_path), f"{work}/first")
    run_sync(spark, source, target_path, preset, as_of, minutes, horizon_days=horizon_days, work_dir=f"{work}/replay")
    second = read_partitioned_table(spark, target_path)

    live = first.where(in_horizon(preset.date_col, horizon_cutoff(as_of, horizon_days))).select(*preset.key).distinct()
    synced = prepared_rows(spark, f"{work}/replay")
    again = materialize(inserted_as(second, synced.join(live, list(preset.key), "left_anti")), f"{work}/inserted-again")
    differing = materialize(row_surplus(second, first.unionByName(again)), f"{work}/differing")

    names = ("backfill_rows", "replay_rows", "inserted_again", "differing")
    amounts = (F.lit(1), F.lit(1), F.lit(1), F.abs("surplus"))
    counted = [
        table.select(preset.date_col, *[(amount if n == name else F.lit(0)).cast("bigint").alias(n) for n in names])
        for table, name, amount in zip((first, second, again, differing), names, amounts)
    ]
    counts = reduce(DataFrame.unionByName, counted).groupBy(preset.date_col).agg(*[F.sum(n).alias(n) for n in names])
    return counts, differing


def window_rows(source: DataFrame, preset: SyncPreset, as_of: datetime | str, minutes: int) -> DataFrame:
    """The source rows a run at ``as_of`` reads: created in the ``minutes`` before it."""
    return lookback_window_filter(source, preset.created_col, as_of, preset.zone, minutes)


def run_sync(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    preset: SyncPreset,
    as_of: datetime | str,
    minutes: int = 60,
    **kwargs,
) -> UpsertResult:
    """One sync run: the creation-time window of ``source``, then ``sync_batch``."""
    return sync_batch(spark, window_rows(source, preset, as_of, minutes), target_path, preset, as_of, **kwargs)


def incremental_table_sync(
    spark: SparkSession,
    reader: WindowReader,
    table_name: str,
    targets: Mapping[str, str],
    as_of: datetime | str,
    minutes: int = 60,
    num_partitions: int = 1,
    food_table: str = FOOD.source_table,
    **kwargs,
) -> tuple[SyncPreset, UpsertResult]:
    """The whole run from a table name: route, read the window, sync into the matching target.

    ``food_table`` (compared ignoring case) selects the food preset and every
    other name the grocery preset.  ``targets`` maps preset names (``food``,
    ``grocery``) to table paths.  The reader applies the window at the source,
    in ``num_partitions`` parallel ranges where it supports that.
    """
    preset = preset_for_table(table_name, food_table)
    lo, hi = window_bounds(as_of, minutes, preset.zone)
    batch = reader.read_window(table_name, preset.created_col, lo, hi, num_partitions)
    return preset, sync_batch(spark, batch, targets[preset.name], preset, as_of, **kwargs)


def scheduled_runs(runs: DataFrame, preset: SyncPreset, food_table: str = FOOD.source_table) -> DataFrame:
    """The schedule rows routed to ``preset``, in ``run_id`` order."""
    is_food = F.lower(F.col("source_table")) == F.lit(food_table.lower())
    mine = is_food if preset.name == FOOD.name else ~is_food
    return runs.where(mine).orderBy("run_id")


def run_schedule(
    spark: SparkSession,
    runs: DataFrame,
    source: DataFrame,
    target_path: str,
    preset: SyncPreset,
    food_table: str = FOOD.source_table,
    **kwargs,
) -> list[UpsertResult]:
    """Apply the scheduled runs of ``preset`` in ``run_id`` order, each on the previous result.

    The schedule is a small control table (one row per run), so its rows are
    brought to the driver to drive the loop; the data work of every run stays
    distributed.
    """
    plan = [(r.as_of, r.minutes) for r in scheduled_runs(runs, preset, food_table).select("as_of", "minutes").collect()]
    return run_in_order(spark, source, target_path, preset, plan, **kwargs)


def prefetch_windows(
    spark: SparkSession, source: DataFrame, preset: SyncPreset, plan: Sequence[tuple[datetime, int]], work_dir: str
) -> DataFrame:
    """Read the rows of every run's window once and materialise them.

    Later runs filter this slice instead of scanning the whole source again,
    so a catch-up of many runs costs one pass over the source.
    """
    bounds = [window_bounds(as_of, minutes, preset.zone) for as_of, minutes in plan]
    spans: list[tuple[datetime, datetime]] = []
    for lo, hi in sorted(bounds):
        if spans and lo <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(hi, spans[-1][1]))
        else:
            spans.append((lo, hi))
    # Disjoint spans, so a gap between distant windows is not read.
    windows = [time_window_filter(source, preset.created_col, lo, hi) for lo, hi in spans]
    return materialize(reduce(DataFrame.unionByName, windows), f"{work_dir}/prefetched")


def run_in_order(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    preset: SyncPreset,
    plan: Sequence[tuple[datetime, int]],
    **kwargs,
) -> list[UpsertResult]:
    """Apply runs ``(as_of, minutes)`` in the given order, each on the table the previous one left.

    The target is persisted after every run, so a stopped schedule resumes with
    the next run. The source is read once for all of them (see ``prefetch_windows``).
    """
    if not plan:
        return []
    source = prefetch_windows(spark, source, preset, plan, new_work_dir(spark, f"{preset.name}-runs"))
    return [run_sync(spark, source, target_path, preset, as_of, minutes, **kwargs) for as_of, minutes in plan]


def hourly_run_times(first: datetime | str, last: datetime | str) -> list[datetime]:
    """Every whole hour from ``first`` to ``last`` inclusive."""
    t, end, out = as_utc(first), as_utc(last), []
    while t <= end:
        out.append(t)
        t += timedelta(hours=1)
    return out


def hourly_catchup(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    preset: SyncPreset,
    run_times: Iterable[datetime],
    minutes: int = 60,
    **kwargs,
) -> list[UpsertResult]:
    """Re-run the hourly sync for each missed run time, in time order, each on the previous result."""
    return run_in_order(spark, source, target_path, preset, [(t, minutes) for t in sorted(run_times)], **kwargs)


def full_rebuild(
    spark: SparkSession, source: DataFrame, target_path: str, preset: SyncPreset, as_of: datetime | str
) -> DataFrame:
    """Write a new table from the whole source: one enriched latest row per key, partitioned by date."""
    create_partitioned_table(preset.prepare(source, as_of), target_path, preset.date_col)
    return read_partitioned_table(spark, target_path)


def seed_target(spark: SparkSession, existing: DataFrame, target_path: str, date_col: str = "dt") -> None:
    """Lay an existing analytics table out as an upsertable, date-partitioned table."""
    create_partitioned_table(existing, target_path, date_col)
