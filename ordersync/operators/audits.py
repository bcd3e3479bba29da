"""Data-quality audits of the order sources and the analytics targets.

They answer the questions a sync cannot: which payloads are unusable, which
versions an hourly creation-time window never reads, which keys are tied or
duplicated, and how far the target has drifted from the source.  All are
aggregations with map-side partial aggregation before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersync.functions import payloads, times
from ordersync.operators.merge import in_horizon
from ordersync.plans.presets import SyncPreset

QUANTILE_ACCURACY = 10_000
HLL_LG_CONFIG_K = 14
"""log2 of the HLL sketch's buckets: about 0.8% relative standard error."""


def late_update_audit(source: DataFrame, preset: SyncPreset, late_minutes: int = 60) -> DataFrame:
    """Per creation date: versions, versions written ``late_minutes`` or more after creation, and their orders.

    Such versions fall outside an hourly window on creation time, so an
    hourly sync never reads them.  The date is the target's ``dt`` rule.
    """
    created, updated = F.col(preset.created_col), F.col(preset.updated_col)
    dt = (
        times.utc_date_from_local(created, preset.zone) if preset.zone != "UTC" else times.date_from_timestamp(created)
    )
    late = updated >= created + F.make_dt_interval(mins=F.lit(late_minutes))
    key = F.col(preset.key[0])
    return (
        source.where(created.isNotNull() & updated.isNotNull())
        .select(dt.alias("dt"), late.alias("late"), key.alias("k"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if("late").alias("late_versions"),
            F.count_distinct(F.when(F.col("late"), F.col("k"))).alias("late_orders"),
        )
    )


def dt_local_date_mismatch(latest: DataFrame, preset: SyncPreset) -> DataFrame:
    """Per ``dt``: orders, and orders whose local creation date differs from ``dt`` (created before the offset)."""
    created = F.col(preset.created_col)
    dt = times.utc_date_from_local(created, preset.zone)
    return (
        latest.where(created.isNotNull())
        .select(dt.alias("dt"), (F.to_date(created) != dt).alias("shifted"))
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("shifted").alias("shifted_orders"))
    )


def update_lag_quantiles(source: DataFrame, preset: SyncPreset, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order status: versions and approximate 50th, 90th and 99th percentile of update lag (seconds)."""
    created, updated = F.col(preset.created_col), F.col(preset.updated_col)
    lag = (times.micros_between(created, updated) / F.lit(1_000_000.0)).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        source.where(created.isNotNull() & updated.isNotNull())
        .select("order_status", lag)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("versions"), q.alias("q"))
        .select(
            "order_status",
            "versions",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def exact_repeats(source: DataFrame) -> DataFrame:
    """One row: ``exact_repeats``, the row count minus the number of distinct rows (NULLs equal).

    Rows are first counted by a 64-bit hash of all columns, which shuffles
    only the hashes.  A row whose hash occurs once is unique for certain; only
    rows sharing a hash (true copies and the rare collision) are then grouped
    by all their columns, so the result stays exact while the full-width
    shuffle is limited to candidate rows.  A row copied millions of times is
    pre-aggregated map-side in both passes.
    """
    hashed = source.withColumn("__row_hash", F.xxhash64(*[F.col(c) for c in source.columns]))
    shared = hashed.groupBy("__row_hash").count().where(F.col("count") >= 2).select("__row_hash")
    candidates = hashed.join(shared, "__row_hash", "left_semi")
    groups = candidates.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("__n"))
    zero = F.lit(0).cast("bigint")
    return groups.agg(F.coalesce(F.sum(F.col("__n") - F.lit(1)), zero).cast("bigint").alias("exact_repeats"))


def source_null_audit(source: DataFrame, preset: SyncPreset, label: str) -> DataFrame:
    """One row: rows, NULL key / times / payload, blank payloads and exact repeated rows.

    The counts are one map-side aggregate over the source; exact repeats come
    from ``exact_repeats``.  The two single-row results are combined by a
    union and a global sum, not a cross join.
    """
    payload = F.col(preset.payload_col)
    zero = F.lit(0).cast("bigint")

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    counts = source.select(
        F.lit(1).cast("bigint").alias("rows"),
        flag(F.col(preset.key[0]).isNull()).alias("null_id"),
        flag(F.col(preset.created_col).isNull()).alias("null_created"),
        flag(F.col(preset.updated_col).isNull()).alias("null_updated"),
        flag(payload.isNull()).alias("null_payload"),
        flag(F.coalesce(F.trim(payload, F.lit(" \t\r\n")) == F.lit(""), F.lit(False))).alias("empty_payload"),
        zero.alias("exact_repeats"),
    )
    repeats = exact_repeats(source).select(
        *[zero.alias(c) for c in counts.columns if c != "exact_repeats"], "exact_repeats"
    )
    totals = counts.unionByName(repeats).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in counts.columns])
    return totals.select(F.lit(label).alias("source"), *counts.columns)


def version_tie_audit(source: DataFrame, preset: SyncPreset, label: str) -> DataFrame:
    """Keys whose greatest non-NULL version is shared by rows that differ.

    ``rank() == 1`` is planned as a ``WindowGroupLimit`` on both sides of
    the shuffle, so each task forwards only its rows at the key's top
    version, however many versions a key has.
    """
    key, version = F.col(preset.key[0]), F.col(preset.updated_col)
    w = Window.partitionBy(key).orderBy(version.desc())
    top = (
        source.where(key.isNotNull() & version.isNotNull())
        .withColumn("__rank", F.rank().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )
    return (
        top.groupBy(key.alias("id"))
        .agg(
            F.count(F.lit(1)).alias("tied_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in source.columns])).alias("distinct_rows"),
        )
        .where(F.col("distinct_rows") >= 2)
        .select(F.lit(label).alias("source"), "id", "tied_rows", "distinct_rows")
    )


def payload_key_profile(source: DataFrame, payload_col: str, label: str) -> DataFrame:
    """Per member path at depth 1 and 2 of valid JSON-object payloads: rows having it and rows where it is null."""
    doc = payloads.parse_json_object(payload_col)
    top = source.select(F.explode(F.try_variant_get(doc, "$", "map<string,variant>")).alias("k1", "v1"))
    level1 = top.select(F.col("k1").alias("path"), F.is_variant_null("v1").alias("is_null"))
    level2 = top.select(
        "k1", F.explode(F.try_variant_get(F.col("v1"), "$", "map<string,variant>")).alias("k2", "v2")
    ).select(F.concat_ws(".", "k1", "k2").alias("path"), F.is_variant_null("v2").alias("is_null"))
    return (
        level1.unionByName(level2)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_null").alias("null_rows"))
        .select(F.lit(label).alias("source"), "path", "rows", "null_rows")
    )


def split_payloads(source: DataFrame, payload_col: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows whose payload is one JSON object, and the rest with a ``reason``."""
    problem = payloads.payload_problem(payload_col)
    tagged = source.withColumn("reason", problem)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def quarantine_payloads(source: DataFrame, payload_col: str, quarantine_path: str) -> DataFrame:
    """Write rows with unusable payloads to their own table and return the valid rows.

    The quarantine is written before the valid rows are used, so a run that
    fails later still leaves the rejected rows (with their reason) for review.
    """
    valid, quarantined = split_payloads(source, payload_col)
    quarantined.write.parquet(quarantine_path)
    return valid


def gmv_zeroed_orders(source: DataFrame, payload_col: str = "metadata") -> DataFrame:
    """Grocery versions whose order value is zeroed by a bill with a present but non-numeric price or quantity."""
    doc = payloads.parse_json_object(payload_col)
    summary = payloads.bill_summary(doc, payloads.container_count(payload_col))
    # As a generated column the summary is computed once; a filter on a plain one would repeat it.
    return (
        source.where(doc.isNotNull())
        .select("id", "updated_at", F.explode(F.array(summary)).alias("s"))
        .where(F.col("s.bad_bills") > 0)
        .select("id", "updated_at", F.col("s.bad_bills").alias("bad_bills"), F.col("s.good_total").alias("lost_gmv"))
    )


def customer_cross_vertical(food: DataFrame, grocery: DataFrame) -> DataFrame:
    """Customers with orders in both sources and their distinct order counts in each.

    Each side is reduced to one row per customer before the join; the
    distinct count shuffles on (customer, order) first, so a customer with
    a huge number of orders is spread over many tasks.
    """
    def orders_per_customer(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("customer_id").agg(F.count_distinct("id").alias(name))

    return orders_per_customer(food, "food_orders").join(
        orders_per_customer(grocery, "grocery_orders"), "customer_id", "inner"
    )


def target_duplicate_ids(target: DataFrame, key: str = "id", date_col: str = "dt") -> DataFrame:
    """Keys present in two or more target rows, with their date spread."""
    dt = F.col(date_col)
    return (
        target.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(dt).alias("distinct_dt"),
            F.count_if(dt.isNull()).alias("null_dt_rows"),
            F.min(dt).alias("min_dt"),
            F.max(dt).alias("max_dt"),
        )
        .where(F.col("row_count") >= 2)
    )


def target_distinct_ids_approx(
    targets: Sequence[tuple[str, DataFrame]], key: str = "id", date_col: str = "dt", lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Estimated distinct keys per (target, date partition), from mergeable HLL sketches.

    Each task sends one small sketch per partition date instead of its keys,
    so the shuffle does not grow with the number of orders.  Small counts
    are held exactly by the sketch's sparse mode.
    """
    parts = [
        df.where(F.col(date_col).isNotNull()).select(
            F.lit(label).alias("target"), F.col(date_col).alias("dt"), F.col(key).alias("k")
        )
        for label, df in targets
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("target", "dt").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_config_k)), F.lit(0)).alias("approx_orders")
    )


def sync_reconciliation(source: DataFrame, target: DataFrame, key: str, version_col: str) -> DataFrame:
    """Per key in source or target: latest versions on each side, target rows and a state.

    ``missing`` (no target row), ``orphan`` (no source row), ``current``
    (equal latest versions, both NULL included), ``stale`` (target older or
    NULL) or ``ahead`` (source older or NULL).  Both sides are reduced to
    one row per key before the full outer join.
    """
    s = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version_col).alias("source_updated"), F.lit(True).alias("__in_source"))
    )
    t = (
        target.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version_col).alias("target_updated"), F.count(F.lit(1)).alias("__target_rows"))
    )
    j = s.join(t, key, "full_outer")
    su, tu = F.col("source_updated"), F.col("target_updated")
    state = (
        F.when(F.col("__target_rows").isNull(), F.lit("missing"))
        .when(F.col("__in_source").isNull(), F.lit("orphan"))
        .when(su.eqNullSafe(tu), F.lit("current"))
        .when(tu.isNull() | (tu < su), F.lit("stale"))
        .otherwise(F.lit("ahead"))
    )
    return j.select(
        F.col(key).alias("id"),
        su,
        tu,
        F.coalesce(F.col("__target_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
        state.alias("state"),
    )


def horizon_duplicate_forecast(
    window_rows: DataFrame, target: DataFrame, key: str, cutoff: date | None, date_col: str = "dt"
) -> DataFrame:
    """Keys a backfill would insert beside existing rows, because all their target rows lie outside the horizon."""
    live = in_horizon(date_col, cutoff)
    ids = window_rows.where(F.col(key).isNotNull()).select(key).distinct()
    per_key = (
        target.join(ids, key, "left_semi")
        .groupBy(key)
        .agg(
            F.count_if(live).alias("__live"),
            F.count(F.lit(1)).alias("old_rows"),
            F.min(F.col(date_col)).alias("oldest_dt"),
        )
        .where(F.col("__live") == 0)
    )
    return per_key.select(F.col(key).alias("id"), "old_rows", "oldest_dt")


def quarantine_to_table(source: DataFrame, payload_col: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run ``quarantine_payloads`` under ``work_dir``; return ``(valid rows, quarantine table)``."""
    path = f"{work_dir.rstrip('/')}/quarantine"
    valid = quarantine_payloads(source, payload_col, path)
    return valid, source.sparkSession.read.parquet(path)



def target_partition_freshness(targets: Sequence[tuple[str, DataFrame, SyncPreset]]) -> DataFrame:
    """Per (target, date partition): rows, newest order version, and when syncs first and last wrote it.

    ``processing_time`` is read in the preset's unit and shown as a UTC wall
    clock, so partitions a schedule has stopped refreshing stand out.
    """
    parts = []
    for label, df, preset in targets:
        seconds = F.col("processing_time")
        if preset.processing_unit == "ms":
            seconds = F.floor(seconds / F.lit(1000))
        parts.append(
            df.select(
                F.lit(label).alias("target"),
                F.col(preset.date_col).alias("dt"),
                F.col(preset.updated_col).alias("version"),
                times.epoch_seconds_to_wall_clock(seconds).alias("synced_at"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("target", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("version").alias("newest_version"),
        F.min("synced_at").alias("first_synced_at"),
        F.max("synced_at").alias("last_synced_at"),
    )
