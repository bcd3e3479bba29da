"""Named jobs over a folder of order tables, at the standard run time.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<table>.parquet`` and returns a DataFrame.  Jobs that write (the
syncs, rebuilds, quarantines and streams) work on fresh copies under the
session's shared work folder (``spark.checkpoint.dir``) and return the table
they wrote, read back; the tables under ``base_dir`` are never modified.

The standard scenario is a run at 2025-03-22 12:00:00 UTC: an hourly sync
(60 minutes), a week-long backfill (10,080 minutes), a three-day match
horizon, and a catch-up of the 24 hourly runs ending at that time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.functions.times import ntz_literal, utc_to_local, wall_clock
from ordersync.operators import audits, baskets, customers, forecast, history, reports, schedule
from ordersync.operators.merge import horizon_cutoff, merge_change_counts, merge_change_feed
from ordersync.operators.rows import dedup_by_key, lookback_window_filter
from ordersync.plans import presets, sync
from ordersync.plans.all_orders import all_orders
from ordersync.plans.presets import FOOD, GROCERY, SyncPreset
from ordersync.sinks.partitioned_table import create_partitioned_table, read_partitioned_table
from ordersync.sources.tables import ParquetWindowReader, read_table
from ordersync.streaming import hourly_counts
from ordersync.workspace import materialize, new_work_dir

STANDARD_AS_OF = datetime(2025, 3, 22, 12, 0, 0)
"""The standard run time (UTC)."""
HOURLY_MINUTES = 60
BACKFILL_MINUTES = 10_080
HORIZON_DAYS = 3
CATCHUP_FIRST = datetime(2025, 3, 21, 13, 0, 0)
CATCHUP_LAST = STANDARD_AS_OF
FORECAST_FIRST = datetime(2025, 3, 23, 0, 0, 0)
"""First hour of the demand forecast, on the local clock."""
FORECAST_LAST = datetime(2025, 3, 28, 23, 0, 0)


def _food(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FOOD.source_table)


def _grocery(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, GROCERY.source_table)


def _grocery_with_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All grocery versions: the order system writes cancelled ones to a table of their own."""
    return _grocery(spark, base_dir).unionByName(read_table(spark, base_dir, "grocery_cancellations"))


def _source(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    return read_table(spark, base_dir, preset.source_table)


# --- windows, versions and derived columns -------------------------------------------------


def lookback_window_filter_food(spark: SparkSession, base_dir: str) -> DataFrame:
    """Food rows created in the hour before the standard time, on the local clock."""
    return lookback_window_filter(_food(spark, base_dir), "created_on", STANDARD_AS_OF, FOOD.zone, HOURLY_MINUTES)


def lookback_window_filter_grocery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grocery rows created in the week before the standard time, on the UTC clock."""
    return lookback_window_filter(_grocery(spark, base_dir), "created_at", STANDARD_AS_OF, GROCERY.zone, BACKFILL_MINUTES)


def food_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of every food order."""
    return FOOD.latest(_food(spark, base_dir))


def grocery_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of every grocery order."""
    return GROCERY.latest(_grocery(spark, base_dir))


def grocery_distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each grocery order key once."""
    return dedup_by_key(_grocery(spark, base_dir), "id").select("id")


def food_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, local-time copies, wall-clock epoch and daypart of every food row."""
    return presets.food_time_columns(_food(spark, base_dir)).select(
        "id", "created_on", "updated_on", "dt", "created_on_ist", "updated_on_ist", "updated_on_ist_epoch", "time_slot"
    )


def food_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area, city, bill, cancellation party and order type of every food row."""
    return presets.food_payload_fields(_food(spark, base_dir)).select(
        "id", "updated_on", "area", "city", "gmv_total", "canceled_reason", "order_type"
    )


def grocery_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, local times and local-clock epoch of every grocery row."""
    return presets.grocery_time_columns(_grocery(spark, base_dir)).select(
        "id", "created_at", "updated_at", "dt", "created_at_ist", "updated_at_ist", "updated_at_ist_epoch"
    )


def grocery_delivery_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery type and local delivery-window label of every grocery row."""
    return presets.grocery_payload_fields(_grocery(spark, base_dir)).select(
        "id", "updated_at", "delivery_type", "delivery_slot"
    )


def grocery_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order type, store, delivery type, city, zone and billed items of every grocery row."""
    return presets.grocery_payload_fields(_grocery(spark, base_dir), with_items=True).select(
        "id", "updated_at", "dp_order_type", "store_id", "delivery_type", "city", "zone", "billed_items"
    )


def grocery_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order value of every grocery row from its nested billed items."""
    return presets.grocery_payload_fields(_grocery(spark, base_dir)).select("id", "updated_at", "gmv")


def gmv_zeroed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grocery versions whose value is zeroed by a non-numeric price or quantity."""
    return audits.gmv_zeroed_orders(_grocery(spark, base_dir))


# --- payload quarantine ----------------------------------------------------------------------


def _quarantine(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    work = new_work_dir(spark, f"{preset.name}-quarantine")
    _valid, quarantined = audits.quarantine_to_table(_source(spark, base_dir, preset), preset.payload_col, work)
    return quarantined


def payload_quarantine_food(spark: SparkSession, base_dir: str) -> DataFrame:
    """Food rows set aside for a missing, empty or malformed payload, with the reason."""
    return _quarantine(spark, base_dir, FOOD)


def payload_quarantine_grocery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grocery rows set aside for a missing, empty or malformed payload, with the reason."""
    return _quarantine(spark, base_dir, GROCERY)


# --- current state and reports ---------------------------------------------------------------


def _current(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    return preset.prepare(_source(spark, base_dir, preset), STANDARD_AS_OF)


def _rebuild(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    path = new_work_dir(spark, f"{preset.name}-rebuild")
    return sync.full_rebuild(spark, _source(spark, base_dir, preset), path, preset, STANDARD_AS_OF)


def food_full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new food analytics table from the whole source, partitioned by date."""
    return _rebuild(spark, base_dir, FOOD)


def grocery_full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new grocery analytics table from the whole source, partitioned by date."""
    return _rebuild(spark, base_dir, GROCERY)


def food_daily_gmv_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily food orders, bill total and cancellations per city, from the current state of every order."""
    return reports.food_daily_gmv_by_city(_current(spark, base_dir, FOOD))


def food_daypart_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily food orders and bill total per daypart label."""
    return reports.food_daypart_counts(_current(spark, base_dir, FOOD))


def food_cancellations_by_party(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cancelled food orders and their bill total per responsible party."""
    return reports.food_cancellations_by_party(_current(spark, base_dir, FOOD))


def food_order_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily food orders per order type, exactly as the payload writes it."""
    return reports.food_order_type_mix(_current(spark, base_dir, FOOD))


def restaurant_daily_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily food orders and bill total per restaurant."""
    return reports.restaurant_daily_orders(_current(spark, base_dir, FOOD))


def food_gmv_quantiles_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of the food bill per city."""
    return reports.food_gmv_quantiles_by_city(_current(spark, base_dir, FOOD))


def grocery_daily_gmv_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily grocery orders, order value and slotted orders per city id."""
    return reports.grocery_daily_gmv_by_city(_current(spark, base_dir, GROCERY))


def grocery_slot_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily grocery orders and value per delivery-slot label."""
    return reports.grocery_slot_demand(_current(spark, base_dir, GROCERY))


def grocery_store_daily_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily grocery orders, value and share of the day per store."""
    return reports.grocery_store_daily_orders(_current(spark, base_dir, GROCERY))


def grocery_order_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily grocery orders and value per order type and delivery type, as the payload writes them."""
    return reports.grocery_order_type_mix(_current(spark, base_dir, GROCERY))


def grocery_cancellations_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily grocery orders whose latest version, over orders and cancellations, is a cancellation, per store."""
    cancelled = GROCERY.latest(_grocery_with_cancellations(spark, base_dir)).where("order_status = 'CANCELLED'")
    return reports.grocery_cancellations_by_store(GROCERY.derived(cancelled))


def grocery_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders, items and value per grocery product, from the current state of every order."""
    return reports.grocery_product_sales(grocery_latest_versions(spark, base_dir))


def grocery_products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of grocery products that share an order, with how much more often than chance they do."""
    return baskets.bought_together(baskets.basket_products(grocery_latest_versions(spark, base_dir)))


def customer_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week of first order, the customers who order again in each later week, over both feeds."""
    food = _food(spark, base_dir).select("customer_id", F.to_date("created_on").alias("day"))
    local = F.to_date(utc_to_local("created_at", FOOD.zone))
    return customers.weekly_retention(
        food.unionByName(_grocery_with_cancellations(spark, base_dir).select("customer_id", local.alias("day")))
    )


def food_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected food orders per city and hour for the six days after the standard run time, beside the actual ones."""
    now = wall_clock(STANDARD_AS_OF, FOOD.zone)
    # Cities are read before the latest versions are chosen, so payloads aren't shuffled.
    versions = presets.food_payload_fields(_food(spark, base_dir)).select("id", "created_on", "updated_on", "city")
    known = FOOD.latest(versions.where((F.col("created_on") < ntz_literal(now)) & (F.col("updated_on") < ntz_literal(now))))
    expected = forecast.hourly_demand_forecast(known, now, FORECAST_FIRST, FORECAST_LAST)
    return forecast.beside_actual(expected, FOOD.latest(versions))


def all_orders_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new table of all food and grocery orders with shared columns, partitioned by UTC date."""
    path = new_work_dir(spark, "all-orders")
    create_partitioned_table(all_orders(_food(spark, base_dir), _grocery_with_cancellations(spark, base_dir)), path)
    return read_partitioned_table(spark, path)


def food_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every food order with its validity period, written as a table."""
    bills = presets.food_payload_fields(_food(spark, base_dir), FOOD.payload_col)
    columns = ("id", "updated_on", "customer_id", "restaurant_id", "order_status", "gmv_total", "canceled_reason")
    periods = history.version_periods(bills.select(*columns), "id", "updated_on")
    return materialize(periods, new_work_dir(spark, "food-history"))


def late_version_backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest daily windows on update time that re-read every version the hourly syncs missed."""
    return history.late_version_backfill_plan([(FOOD, _food(spark, base_dir)), (GROCERY, _grocery(spark, base_dir))])


# --- audits ----------------------------------------------------------------------------------


def late_update_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, food versions written an hour or more after creation, which an hourly run never reads."""
    return audits.late_update_audit(_food(spark, base_dir), FOOD)


def grocery_late_update_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, grocery versions written an hour or more after creation."""
    return audits.late_update_audit(_grocery(spark, base_dir), GROCERY)


def dt_local_date_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date partition, food orders dated to the previous day by the UTC date rule."""
    times_only = _food(spark, base_dir).select("id", "created_on", "updated_on")
    return audits.dt_local_date_mismatch(FOOD.latest(times_only), FOOD)


def update_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of the delay from creation to each food version, per status."""
    return audits.update_lag_quantiles(_food(spark, base_dir), FOOD)


def source_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing keys, times and payloads, blank payloads and exact repeats in both sources."""
    return audits.source_null_audit(_food(spark, base_dir), FOOD, "food_orders").unionByName(
        audits.source_null_audit(_grocery(spark, base_dir), GROCERY, "grocery_orders")
    )


def version_tie_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose greatest version time is shared by differing rows, in both sources."""
    return audits.version_tie_audit(_food(spark, base_dir), FOOD, "food").unionByName(
        audits.version_tie_audit(_grocery(spark, base_dir), GROCERY, "grocery")
    )


def payload_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and JSON-null rows per payload member path at depth 1 and 2, in both sources."""
    return audits.payload_key_profile(_food(spark, base_dir), FOOD.payload_col, "food").unionByName(
        audits.payload_key_profile(_grocery(spark, base_dir), GROCERY.payload_col, "grocery")
    )


def customer_cross_vertical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers ordering both food and groceries, with their distinct orders in each."""
    return audits.customer_cross_vertical(_food(spark, base_dir), _grocery(spark, base_dir))


def target_duplicate_ids_food(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders present in two or more rows of the food target, with their date spread."""
    return audits.target_duplicate_ids(read_table(spark, base_dir, FOOD.target_table))


def target_duplicate_ids_grocery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders present in two or more rows of the grocery target, with their date spread."""
    return audits.target_duplicate_ids(read_table(spark, base_dir, GROCERY.target_table))


def target_distinct_ids_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders per date partition of both targets (HLL sketches)."""
    return audits.target_distinct_ids_approx(
        [("food", read_table(spark, base_dir, FOOD.target_table)),
         ("grocery", read_table(spark, base_dir, GROCERY.target_table))]
    )


def target_partition_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target and date partition: rows, newest version and first and last sync times."""
    return audits.target_partition_freshness(
        [("food", read_table(spark, base_dir, FOOD.target_table), FOOD),
         ("grocery", read_table(spark, base_dir, GROCERY.target_table), GROCERY)]
    )


def _reconcile(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    return audits.sync_reconciliation(
        _source(spark, base_dir, preset), read_table(spark, base_dir, preset.target_table), "id", preset.updated_col
    )


def food_sync_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per food order, whether the target is missing, stale, current, ahead or orphaned."""
    return _reconcile(spark, base_dir, FOOD)


def grocery_sync_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grocery order, whether the target is missing, stale, current, ahead or orphaned."""
    return _reconcile(spark, base_dir, GROCERY)


def horizon_duplicate_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders a week-long food backfill would insert beside target rows outside the horizon."""
    window = sync.window_rows(_food(spark, base_dir), FOOD, STANDARD_AS_OF, BACKFILL_MINUTES)
    return audits.horizon_duplicate_forecast(
        window, read_table(spark, base_dir, FOOD.target_table), "id", horizon_cutoff(STANDARD_AS_OF, HORIZON_DAYS)
    )


# --- schedule checks -------------------------------------------------------------------------


def sync_run_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds of gap or overlap between consecutive scheduled runs of each feed."""
    return schedule.sync_run_gaps(read_table(spark, base_dir, "sync_runs"))


def rows_missed_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions created in the gaps between short scheduled runs, per feed."""
    return schedule.rows_missed_between_runs(
        read_table(spark, base_dir, "sync_runs"), {"food": _food(spark, base_dir), "grocery": _grocery(spark, base_dir)}
    )


# --- syncs -----------------------------------------------------------------------------------


def _seeded_target(spark: SparkSession, base_dir: str, preset: SyncPreset, label: str) -> str:
    """A fresh upsertable copy of the preset's existing target table."""
    path = new_work_dir(spark, f"{preset.name}-{label}")
    sync.seed_target(spark, read_table(spark, base_dir, preset.target_table), path, preset.date_col)
    return path


def _synced(
    spark: SparkSession, base_dir: str, preset: SyncPreset, minutes: int, label: str,
    horizon_days: int | None = HORIZON_DAYS, runs: int = 1,
) -> DataFrame:
    path = _seeded_target(spark, base_dir, preset, label)
    source = _source(spark, base_dir, preset)
    for _ in range(runs):
        sync.run_sync(spark, source, path, preset, STANDARD_AS_OF, minutes, horizon_days=horizon_days)
    return read_partitioned_table(spark, path)


def food_order_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly food sync at the standard time, upserted into a copy of the food target."""
    return _synced(spark, base_dir, FOOD, HOURLY_MINUTES, "sync")


def grocery_order_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly grocery sync at the standard time, upserted into a copy of the grocery target."""
    return _synced(spark, base_dir, GROCERY, HOURLY_MINUTES, "sync")


def food_order_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-long food backfill with the three-day match horizon."""
    return _synced(spark, base_dir, FOOD, BACKFILL_MINUTES, "backfill")


def grocery_order_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-long grocery backfill with the three-day match horizon."""
    return _synced(spark, base_dir, GROCERY, BACKFILL_MINUTES, "backfill")


def grocery_sync_with_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week-long grocery backfill that also removes cancelled orders from the target."""
    path = _seeded_target(spark, base_dir, GROCERY, "with-deletes")
    sync.run_sync(
        spark, _grocery_with_cancellations(spark, base_dir), path, GROCERY, STANDARD_AS_OF, BACKFILL_MINUTES,
        horizon_days=HORIZON_DAYS, deleted_when=F.col("order_status") == "CANCELLED",
    )
    return read_partitioned_table(spark, path)


def food_order_sync_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The food backfill run twice with the same run time, the second on the first's output."""
    return _synced(spark, base_dir, FOOD, BACKFILL_MINUTES, "replay", runs=2)


def grocery_order_sync_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grocery backfill run twice with the same run time, the second on the first's output."""
    return _synced(spark, base_dir, GROCERY, BACKFILL_MINUTES, "replay", runs=2)


def food_sync_without_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The food backfill with the match horizon switched off."""
    return _synced(spark, base_dir, FOOD, BACKFILL_MINUTES, "no-horizon", horizon_days=None)


def food_high_water_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every food version written since the newest one in the target, upserted into a copy of the target."""
    path = _seeded_target(spark, base_dir, FOOD, "high-water")
    sync.high_water_sync(spark, _food(spark, base_dir), path, FOOD, STANDARD_AS_OF)
    return read_partitioned_table(spark, path)


def food_target_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """A copy of the food target repaired in place: one row per order, each in its right date partition."""
    path = _seeded_target(spark, base_dir, FOOD, "repair")
    sync.repair_target(spark, path, FOOD)
    return read_partitioned_table(spark, path)


def sync_idempotence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and date, what a second run of the week-long backfill changed."""
    checks = []
    for preset in (FOOD, GROCERY):
        path = _seeded_target(spark, base_dir, preset, "idempotence")
        counts, _ = sync.replay_differences(
            spark, _source(spark, base_dir, preset), path, preset, STANDARD_AS_OF, BACKFILL_MINUTES, HORIZON_DAYS
        )
        checks.append(counts.select(F.lit(preset.name).alias("pipeline"), "*"))
    return checks[0].unionByName(checks[1])


def _backfill_feed(spark: SparkSession, base_dir: str, preset: SyncPreset) -> tuple[DataFrame, DataFrame]:
    target = read_table(spark, base_dir, preset.target_table)
    window = sync.window_rows(_source(spark, base_dir, preset), preset, STANDARD_AS_OF, BACKFILL_MINUTES)
    versions = preset.latest(window.select(*preset.key, preset.updated_col))
    feed = merge_change_feed(
        target, versions, preset.key, version_col=preset.updated_col,
        date_col=preset.date_col, cutoff=horizon_cutoff(STANDARD_AS_OF, HORIZON_DAYS),
    )
    return target, feed


def food_sync_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the food backfill does to each source order: update, insert or insert beside."""
    return _backfill_feed(spark, base_dir, FOOD)[1]


def grocery_sync_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the grocery backfill does to each source order: update, insert or insert beside."""
    return _backfill_feed(spark, base_dir, GROCERY)[1]


def food_sync_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, updated, inserted, inserted beside and after for the food backfill."""
    return merge_change_counts(*_backfill_feed(spark, base_dir, FOOD))


def grocery_sync_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, updated, inserted, inserted beside and after for the grocery backfill."""
    return merge_change_counts(*_backfill_feed(spark, base_dir, GROCERY))


def _run_schedule(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    path = _seeded_target(spark, base_dir, preset, "schedule")
    sync.run_schedule(spark, read_table(spark, base_dir, "sync_runs"), _source(spark, base_dir, preset), path, preset)
    return read_partitioned_table(spark, path)


def food_run_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled food runs replayed in order on a copy of the food target."""
    return _run_schedule(spark, base_dir, FOOD)


def grocery_run_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled grocery runs replayed in order on a copy of the grocery target."""
    return _run_schedule(spark, base_dir, GROCERY)


def _catchup(spark: SparkSession, base_dir: str, preset: SyncPreset) -> DataFrame:
    path = _seeded_target(spark, base_dir, preset, "catchup")
    run_times = sync.hourly_run_times(CATCHUP_FIRST, CATCHUP_LAST)
    sync.hourly_catchup(spark, _source(spark, base_dir, preset), path, preset, run_times, HOURLY_MINUTES)
    return read_partitioned_table(spark, path)


def food_hourly_catchup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 hourly food runs up to the standard time, in order, on a copy of the food target."""
    return _catchup(spark, base_dir, FOOD)


def grocery_hourly_catchup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 hourly grocery runs up to the standard time, in order, on a copy of the grocery target."""
    return _catchup(spark, base_dir, GROCERY)


def incremental_table_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routed entry point for source ``FOOD_ORDERS``: a week at the standard time, 8 read partitions.

    The source is read through the Parquet window reader; a deployment
    passes ``JdbcWindowReader`` to read the operational database instead.
    """
    targets = {p.name: _seeded_target(spark, base_dir, p, "routed") for p in (FOOD, GROCERY)}
    preset, _ = sync.incremental_table_sync(
        spark, ParquetWindowReader(spark, base_dir), "FOOD_ORDERS", targets, STANDARD_AS_OF,
        minutes=BACKFILL_MINUTES, num_partitions=8,
    )
    return read_partitioned_table(spark, targets[preset.name])


# --- streams ---------------------------------------------------------------------------------


def food_stream_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions and orders per local creation hour, counted from the food source read as a stream."""
    return hourly_counts.run_hourly_counts(spark, base_dir, FOOD)


def food_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched latest row of every food order, computed without writing a table."""
    return _current(spark, base_dir, FOOD)

