"""DuckDB SQL stating the expected result of named jobs, for tests against an independent engine.

Each constant is a complete query over the order tables registered as views
under their table names, at the standard run time (2025-03-22 12:00:00 UTC).
Shared steps (validating a payload, enriching a row, the latest version per
order) are written once as fragments and spliced into the queries, so every
job's SQL is the plain statement of what it returns.  Latest versions break
ties by the rest of the row, largest first, as the Spark jobs do.
"""

from __future__ import annotations

# Standard run: the local wall clock is UTC+05:30.
_LOCAL_SHIFT = "INTERVAL 330 MINUTE"
_FOOD_WINDOW_WEEK = "created_on >= TIMESTAMP '2025-03-15 17:30:00' AND created_on < TIMESTAMP '2025-03-22 17:30:00'"
_FOOD_WINDOW_HOUR = "created_on >= TIMESTAMP '2025-03-22 16:30:00' AND created_on < TIMESTAMP '2025-03-22 17:30:00'"
_GROCERY_WINDOW_WEEK = "created_at >= TIMESTAMP '2025-03-15 12:00:00' AND created_at < TIMESTAMP '2025-03-22 12:00:00'"
_GROCERY_WINDOW_HOUR = "created_at >= TIMESTAMP '2025-03-22 11:00:00' AND created_at < TIMESTAMP '2025-03-22 12:00:00'"
_CUTOFF = "DATE '2025-03-19'"
_FOOD_PROCESSING_TIME = "1742644800000"
_GROCERY_PROCESSING_TIME = "1742644800"

_DECIMAL_TEXT = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"


def _valid(col: str) -> str:
    return f"(json_valid({col}) AND regexp_matches({col}, '^[ \\t\\r\\n]*\\{{'))"


def _field(col: str, path: str) -> str:
    return f"CASE WHEN {_valid(col)} THEN json_extract_string({col}, '{path}') END"


def _epoch_floor_ms(ts: str) -> str:
    return f"CAST(floor(epoch_us({ts}) / 1000000) AS BIGINT) * 1000"


_FOOD_COLUMNS = "id, created_on, updated_on, order_details, customer_id, restaurant_id, order_status, tip_amount"
_GROCERY_COLUMNS = "id, created_at, updated_at, metadata, customer_id, order_status, payment_mode"


def _latest(relation: str, version: str, rest: str) -> str:
    order = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in [version, *rest.split(",")])
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn "
        f"FROM {relation}) WHERE rn = 1"
    )


_FOOD_LATEST_ORDER_REST = "created_on, order_details, customer_id, restaurant_id, order_status, tip_amount"
_GROCERY_LATEST_ORDER_REST = "created_at, metadata, customer_id, order_status, payment_mode"

_BILL = _field("order_details", "$.financeDetails.orderRestaurantBill")


def _food_enriched(relation: str) -> str:
    """Food rows of ``relation`` with the target's derived columns (payload kept)."""
    return f"""SELECT {_FOOD_COLUMNS},
  CAST(created_on - {_LOCAL_SHIFT} AS DATE) AS dt,
  updated_on AS updated_on_ist,
  created_on AS created_on_ist,
  {_epoch_floor_ms("updated_on")} AS updated_on_ist_epoch,
  CASE WHEN hour(created_on) BETWEEN 6 AND 10 THEN 'Breakfast'
       WHEN hour(created_on) BETWEEN 11 AND 15 THEN 'Lunch'
       WHEN hour(created_on) BETWEEN 16 AND 18 THEN 'Snack'
       WHEN hour(created_on) BETWEEN 19 AND 22 THEN 'Dinner'
       ELSE 'Late Night Dinner' END AS time_slot,
  {_field("order_details", "$.areaDetails.name")} AS area,
  {_field("order_details", "$.cityDetails.name")} AS city,
  CASE WHEN regexp_matches({_BILL}, '{_DECIMAL_TEXT}') THEN TRY_CAST({_BILL} AS FLOAT) END AS gmv_total,
  {_field("order_details", "$.additionalInfo.cancellationMeta.cancelOrderRequest.responsible_id")} AS canceled_reason,
  {_field("order_details", "$.orderType")} AS order_type
FROM {relation}"""


def _slot_hour(text: str) -> str:
    secs = f"TRY_CAST({text} AS DECIMAL(38,6))"
    return (
        f"CASE WHEN {secs} BETWEEN -62135596800 AND 253402300799 THEN "
        f"hour(make_timestamp(CAST(trunc({secs}) AS BIGINT) * 1000000) + {_LOCAL_SHIFT}) END"
    )


def _gmv(col: str) -> str:
    """Order total from ``$.bill.billedItems``: bills at any depth, any non-numeric member zeroes the order."""
    doc = f"CASE WHEN {_valid(col)} THEN {col} ELSE '{{}}' END"
    return f"""COALESCE((
    SELECT CASE WHEN bool_or(bad) THEN 0.0 ELSE COALESCE(sum(prod), 0.0) END
    FROM (
      SELECT b.id AS node,
        bool_or(c.key IN ('itemBasePrice', 'quantity') AND c.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS bad,
        CASE WHEN b.type = 'OBJECT'
              AND count(*) FILTER (WHERE c.key = 'itemBasePrice' AND c.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = 1
              AND count(*) FILTER (WHERE c.key = 'quantity' AND c.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = 1
          THEN max(CASE WHEN c.key = 'itemBasePrice' THEN CAST(TRY_CAST(CAST(c.value AS VARCHAR) AS FLOAT) AS DOUBLE) END)
             * max(CASE WHEN c.key = 'quantity' THEN CAST(TRY_CAST(CAST(c.value AS VARCHAR) AS FLOAT) AS DOUBLE) END)
          ELSE 0.0 END AS prod
      FROM json_tree({doc}, '$.bill.billedItems') b
      LEFT JOIN json_tree({doc}, '$.bill.billedItems') c ON c.parent = b.id
      WHERE b.key = 'bill'
      GROUP BY b.id, b.type
    )
  ), 0.0)"""


def _grocery_enriched(relation: str) -> str:
    """Grocery rows of ``relation`` with the target's derived columns (payload kept)."""
    delivery = _field("metadata", "$.deliveryType")
    start = _slot_hour(_field("metadata", "$.deliveryDetails.startTime"))
    end = _slot_hour(_field("metadata", "$.deliveryDetails.endTime"))
    return f"""SELECT {_GROCERY_COLUMNS},
  CAST(created_at AS DATE) AS dt,
  updated_at + {_LOCAL_SHIFT} AS updated_at_ist,
  created_at + {_LOCAL_SHIFT} AS created_at_ist,
  {_epoch_floor_ms("updated_at + " + _LOCAL_SHIFT)} AS updated_at_ist_epoch,
  {_field("metadata", "$.type")} AS dp_order_type,
  {_field("metadata", "$.storeId")} AS store_id,
  {delivery} AS delivery_type,
  CASE WHEN {delivery} = 'SLOTTED' THEN CAST({start} AS VARCHAR) || '-' || CAST({end} AS VARCHAR) END AS delivery_slot,
  {_field("metadata", "$.storeInfo.cityId")} AS city,
  {_field("metadata", "$.storeInfo.areaId")} AS zone,
  {_gmv("metadata")} AS gmv
FROM {relation}"""


def _food_current(relation: str = "food_orders") -> str:
    """Enriched latest row per food order of ``relation``, payload blanked, standard processing time."""
    latest = _latest(relation, "updated_on", _FOOD_LATEST_ORDER_REST)
    return (
        f"SELECT * REPLACE (CAST(NULL AS VARCHAR) AS order_details), "
        f"CAST({_FOOD_PROCESSING_TIME} AS BIGINT) AS processing_time FROM ({_food_enriched(f'({latest})')})"
    )


def _grocery_current(relation: str = "grocery_orders") -> str:
    latest = _latest(relation, "updated_at", _GROCERY_LATEST_ORDER_REST)
    return (
        f"SELECT * REPLACE (CAST(NULL AS VARCHAR) AS metadata), "
        f"CAST({_GROCERY_PROCESSING_TIME} AS BIGINT) AS processing_time FROM ({_grocery_enriched(f'({latest})')})"
    )


_FOOD_TARGET_COLUMNS = (
    "id, created_on, updated_on, order_details, customer_id, restaurant_id, order_status, legacy_zone, dt, "
    "updated_on_ist, created_on_ist, updated_on_ist_epoch, time_slot, area, city, gmv_total, canceled_reason, "
    "order_type, processing_time"
)
_GROCERY_TARGET_COLUMNS = (
    "id, created_at, updated_at, metadata, customer_id, order_status, dt, updated_at_ist, created_at_ist, "
    "updated_at_ist_epoch, dp_order_type, store_id, delivery_type, delivery_slot, city, zone, gmv, processing_time"
)


def _merge(source: str, target: str, target_cols: str, target_only: list[str], source_only: list[str], cutoff: str | None) -> str:
    """The target after the horizon upsert of ``source`` (one row per id) into ``target``."""
    live = "TRUE" if cutoff is None else f"COALESCE(t.dt >= {cutoff}, FALSE)"
    t_cols = ", ".join(f"t.{c.strip()}" for c in target_cols.split(","))
    s_cols = ", ".join(
        (f"t.{c}" if c in target_only else f"s.{c}") for c in (x.strip() for x in target_cols.split(","))
    )
    s_cols_insert = ", ".join(
        (f"NULL AS {c}" if c in target_only else f"s.{c}") for c in (x.strip() for x in target_cols.split(","))
    )
    extra_null = "".join(f", NULL AS {c}" for c in source_only)
    extra_src = "".join(f", s.{c}" for c in source_only)
    return f"""WITH s AS ({source}), t AS (SELECT * FROM {target})
SELECT {t_cols}{extra_null} FROM t WHERE NOT ({live}) OR t.id IS NULL
UNION ALL
SELECT {t_cols}{extra_null} FROM t WHERE ({live}) AND t.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id)
UNION ALL
SELECT {s_cols}{extra_src} FROM t JOIN s ON s.id = t.id WHERE ({live})
UNION ALL
SELECT {s_cols_insert}{extra_src} FROM s
  WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM t WHERE t.id = s.id AND ({live}))"""


def _food_sync(window: str, cutoff: str | None = _CUTOFF) -> str:
    source = _food_current(f"(SELECT * FROM food_orders WHERE {window})")
    return _merge(source, "food_sync_target", _FOOD_TARGET_COLUMNS, ["legacy_zone"], ["tip_amount"], cutoff)


def _grocery_sync(window: str) -> str:
    source = _grocery_current(f"(SELECT * FROM grocery_orders WHERE {window})")
    return _merge(source, "grocery_sync_target", _GROCERY_TARGET_COLUMNS, [], ["payment_mode"], _CUTOFF)


LOOKBACK_WINDOW_FILTER_FOOD = f"SELECT * FROM food_orders WHERE {_FOOD_WINDOW_HOUR}"
LOOKBACK_WINDOW_FILTER_GROCERY = f"SELECT * FROM grocery_orders WHERE {_GROCERY_WINDOW_WEEK}"

FOOD_TIME_COLUMNS = (
    "SELECT id, created_on, updated_on, dt, created_on_ist, updated_on_ist, updated_on_ist_epoch, time_slot "
    f"FROM ({_food_enriched('food_orders')})"
)
FOOD_PAYLOAD_FIELDS = (
    f"SELECT id, updated_on, area, city, gmv_total, canceled_reason, order_type FROM ({_food_enriched('food_orders')})"
)
GROCERY_TIME_COLUMNS = (
    "SELECT id, created_at, updated_at, dt, created_at_ist, updated_at_ist, updated_at_ist_epoch "
    f"FROM ({_grocery_enriched('grocery_orders')})"
)
GROCERY_DELIVERY_SLOTS = f"SELECT id, updated_at, delivery_type, delivery_slot FROM ({_grocery_enriched('grocery_orders')})"
GROCERY_ORDER_TOTALS = f"SELECT id, updated_at, gmv FROM ({_grocery_enriched('grocery_orders')})"

FOOD_FULL_REBUILD = _food_current()
GROCERY_FULL_REBUILD = _grocery_current()
FOOD_LATEST_VERSIONS = _latest("food_orders", "updated_on", _FOOD_LATEST_ORDER_REST)
GROCERY_LATEST_VERSIONS = _latest("grocery_orders", "updated_at", _GROCERY_LATEST_ORDER_REST)
GROCERY_DISTINCT_IDS = "SELECT DISTINCT id FROM grocery_orders"

FOOD_DAILY_GMV_BY_CITY = f"""SELECT dt, city, count(*) AS orders, sum(CAST(gmv_total AS DOUBLE)) AS gmv,
  count(canceled_reason) AS cancelled FROM ({_food_current()}) GROUP BY dt, city"""
FOOD_DAYPART_COUNTS = f"""SELECT dt, time_slot, count(*) AS orders, sum(CAST(gmv_total AS DOUBLE)) AS gmv
FROM ({_food_current()}) GROUP BY dt, time_slot"""
FOOD_CANCELLATIONS_BY_PARTY = f"""SELECT dt, canceled_reason, count(*) AS orders, sum(CAST(gmv_total AS DOUBLE)) AS gmv
FROM ({_food_current()}) WHERE canceled_reason IS NOT NULL GROUP BY dt, canceled_reason"""
FOOD_ORDER_TYPE_MIX = f"SELECT dt, order_type, count(*) AS orders FROM ({_food_current()}) GROUP BY dt, order_type"
RESTAURANT_DAILY_ORDERS = f"""SELECT dt, restaurant_id, count(*) AS orders, sum(CAST(gmv_total AS DOUBLE)) AS gmv
FROM ({_food_current()}) GROUP BY dt, restaurant_id"""
GROCERY_DAILY_GMV_BY_CITY = f"""SELECT dt, city, count(*) AS orders, sum(gmv) AS gmv,
  count(*) FILTER (WHERE delivery_type = 'SLOTTED') AS slotted FROM ({_grocery_current()}) GROUP BY dt, city"""
GROCERY_SLOT_DEMAND = f"""SELECT dt, delivery_slot, count(*) AS orders, sum(gmv) AS gmv
FROM ({_grocery_current()}) WHERE delivery_slot IS NOT NULL GROUP BY dt, delivery_slot"""
GROCERY_STORE_DAILY_ORDERS = f"""SELECT dt, store_id, orders, gmv, orders / sum(orders) OVER (PARTITION BY dt) AS share
FROM (SELECT dt, store_id, count(*) AS orders, sum(gmv) AS gmv FROM ({_grocery_current()}) GROUP BY dt, store_id)"""

LATE_UPDATE_AUDIT = f"""SELECT CAST(created_on - {_LOCAL_SHIFT} AS DATE) AS dt, count(*) AS versions,
  count(*) FILTER (WHERE updated_on >= created_on + INTERVAL 60 MINUTE) AS late_versions,
  count(DISTINCT id) FILTER (WHERE updated_on >= created_on + INTERVAL 60 MINUTE) AS late_orders
FROM food_orders WHERE created_on IS NOT NULL AND updated_on IS NOT NULL GROUP BY 1"""
GROCERY_LATE_UPDATE_AUDIT = """SELECT CAST(created_at AS DATE) AS dt, count(*) AS versions,
  count(*) FILTER (WHERE updated_at >= created_at + INTERVAL 60 MINUTE) AS late_versions,
  count(DISTINCT id) FILTER (WHERE updated_at >= created_at + INTERVAL 60 MINUTE) AS late_orders
FROM grocery_orders WHERE created_at IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1"""
DT_LOCAL_DATE_MISMATCH = f"""SELECT CAST(created_on - {_LOCAL_SHIFT} AS DATE) AS dt, count(*) AS orders,
  count(*) FILTER (WHERE CAST(created_on AS DATE) <> CAST(created_on - {_LOCAL_SHIFT} AS DATE)) AS shifted_orders
FROM ({FOOD_LATEST_VERSIONS}) WHERE created_on IS NOT NULL GROUP BY 1"""

SOURCE_NULL_AUDIT = """SELECT 'food_orders' AS source, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id,
  count(*) FILTER (WHERE created_on IS NULL) AS null_created, count(*) FILTER (WHERE updated_on IS NULL) AS null_updated,
  count(*) FILTER (WHERE order_details IS NULL) AS null_payload,
  count(*) FILTER (WHERE trim(order_details, E' \\t\\r\\n') = '') AS empty_payload,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_orders)) AS exact_repeats
FROM food_orders
UNION ALL
SELECT 'grocery_orders', count(*), count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE created_at IS NULL),
  count(*) FILTER (WHERE updated_at IS NULL), count(*) FILTER (WHERE metadata IS NULL),
  count(*) FILTER (WHERE trim(metadata, E' \\t\\r\\n') = ''),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grocery_orders))
FROM grocery_orders"""

CUSTOMER_CROSS_VERTICAL = """SELECT f.customer_id, f.n AS food_orders, g.n AS grocery_orders
FROM (SELECT customer_id, count(DISTINCT id) AS n FROM food_orders GROUP BY 1) f
JOIN (SELECT customer_id, count(DISTINCT id) AS n FROM grocery_orders GROUP BY 1) g
  USING (customer_id)"""


def _duplicates(table: str) -> str:
    return f"""SELECT id, count(*) AS row_count, count(DISTINCT dt) AS distinct_dt,
  count(*) FILTER (WHERE dt IS NULL) AS null_dt_rows, min(dt) AS min_dt, max(dt) AS max_dt
FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""


TARGET_DUPLICATE_IDS_FOOD = _duplicates("food_sync_target")
TARGET_DUPLICATE_IDS_GROCERY = _duplicates("grocery_sync_target")


def _reconciliation(source: str, target: str, version: str) -> str:
    return f"""SELECT COALESCE(s.id, t.id) AS id, s.v AS source_updated, t.v AS target_updated,
  COALESCE(t.n, 0) AS target_rows,
  CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'orphan'
       WHEN s.v IS NOT DISTINCT FROM t.v THEN 'current'
       WHEN t.v IS NULL OR t.v < s.v THEN 'stale' ELSE 'ahead' END AS state
FROM (SELECT id, max({version}) AS v FROM {source} WHERE id IS NOT NULL GROUP BY id) s
FULL OUTER JOIN (SELECT id, max({version}) AS v, count(*) AS n FROM {target} WHERE id IS NOT NULL GROUP BY id) t
  ON s.id = t.id"""


FOOD_SYNC_RECONCILIATION = _reconciliation("food_orders", "food_sync_target", "updated_on")
GROCERY_SYNC_RECONCILIATION = _reconciliation("grocery_orders", "grocery_sync_target", "updated_at")

HORIZON_DUPLICATE_FORECAST = f"""SELECT id, count(*) AS old_rows, min(dt) AS oldest_dt FROM food_sync_target
WHERE id IN (SELECT id FROM food_orders WHERE {_FOOD_WINDOW_WEEK} AND id IS NOT NULL)
GROUP BY id HAVING count(*) FILTER (WHERE dt >= {_CUTOFF}) = 0"""

SYNC_RUN_GAPS = """SELECT pipeline, run_id, prev_run_id, gap_seconds FROM (
  SELECT pipeline, run_id, lag(run_id) OVER w AS prev_run_id,
    CAST(floor(epoch(as_of)) AS BIGINT) - minutes * 60 - CAST(floor(epoch(lag(as_of) OVER w)) AS BIGINT) AS gap_seconds
  FROM (SELECT *, CASE WHEN lower(source_table) = 'food_orders' THEN 'food' ELSE 'grocery' END AS pipeline FROM sync_runs)
  WINDOW w AS (PARTITION BY pipeline ORDER BY run_id)
) WHERE prev_run_id IS NOT NULL"""

FOOD_ORDER_SYNC = _food_sync(_FOOD_WINDOW_HOUR)
FOOD_ORDER_BACKFILL = _food_sync(_FOOD_WINDOW_WEEK)
FOOD_SYNC_WITHOUT_HORIZON = _food_sync(_FOOD_WINDOW_WEEK, cutoff=None)
GROCERY_ORDER_SYNC = _grocery_sync(_GROCERY_WINDOW_HOUR)
GROCERY_ORDER_BACKFILL = _grocery_sync(_GROCERY_WINDOW_WEEK)
INCREMENTAL_TABLE_SYNC = FOOD_ORDER_BACKFILL



def _food_replay() -> str:
    """The food backfill merged a second time into its own output."""
    source = _food_current(f"(SELECT * FROM food_orders WHERE {_FOOD_WINDOW_WEEK})")
    first = f"({FOOD_ORDER_BACKFILL})"
    return _merge(source, first, _FOOD_TARGET_COLUMNS + ", tip_amount", ["legacy_zone"], [], _CUTOFF)


def _grocery_replay() -> str:
    source = _grocery_current(f"(SELECT * FROM grocery_orders WHERE {_GROCERY_WINDOW_WEEK})")
    first = f"({GROCERY_ORDER_BACKFILL})"
    return _merge(source, first, _GROCERY_TARGET_COLUMNS + ", payment_mode", [], [], _CUTOFF)


FOOD_ORDER_SYNC_REPLAY = _food_replay()
GROCERY_ORDER_SYNC_REPLAY = _grocery_replay()


def _change_feed(source_table: str, target_table: str, window: str, version: str, rest: str) -> str:
    latest = _latest(f"(SELECT * FROM {source_table} WHERE {window})", version, rest)
    return f"""SELECT s.id,
  CASE WHEN COALESCE(k.live_rows, 0) > 0 THEN 'update' WHEN COALESCE(k.any_rows, 0) > 0 THEN 'insert_beside'
       ELSE 'insert' END AS action,
  COALESCE(k.live_rows, 0) AS replaced_rows,
  s.{version},
  CASE WHEN COALESCE(k.live_rows, 0) > 0 THEN k.live_version END AS previous_{version}
FROM ({latest}) s
LEFT JOIN (SELECT id, count(*) FILTER (WHERE dt >= {_CUTOFF}) AS live_rows,
                  max({version}) FILTER (WHERE dt >= {_CUTOFF}) AS live_version, count(*) AS any_rows
           FROM {target_table} WHERE id IS NOT NULL GROUP BY id) k ON k.id = s.id"""


FOOD_SYNC_CHANGE_FEED = _change_feed("food_orders", "food_sync_target", _FOOD_WINDOW_WEEK, "updated_on",
                                     _FOOD_LATEST_ORDER_REST)
GROCERY_SYNC_CHANGE_FEED = _change_feed("grocery_orders", "grocery_sync_target", _GROCERY_WINDOW_WEEK, "updated_at",
                                        _GROCERY_LATEST_ORDER_REST)


def _change_counts(feed: str, target_table: str) -> str:
    return f"""SELECT b.n AS target_before, f.updated, f.inserted_new, f.inserted_beside,
  b.n + f.inserted_new + f.inserted_beside AS target_after
FROM (SELECT count(*) AS n FROM {target_table}) b,
     (SELECT COALESCE(sum(replaced_rows), 0) AS updated,
             count(*) FILTER (WHERE action = 'insert') AS inserted_new,
             count(*) FILTER (WHERE action = 'insert_beside') AS inserted_beside FROM ({feed})) f"""


FOOD_SYNC_CHANGE_COUNTS = _change_counts(FOOD_SYNC_CHANGE_FEED, "food_sync_target")
GROCERY_SYNC_CHANGE_COUNTS = _change_counts(GROCERY_SYNC_CHANGE_FEED, "grocery_sync_target")


def _quarantine(table: str, payload: str, columns: str) -> str:
    return f"""SELECT {columns}, CASE WHEN {payload} IS NULL THEN 'null'
  WHEN trim({payload}, E' \\t\\r\\n') = '' THEN 'empty' ELSE 'invalid' END AS reason
FROM {table} WHERE NOT COALESCE({_valid(payload)}, FALSE)"""


PAYLOAD_QUARANTINE_FOOD = _quarantine("food_orders", "order_details", _FOOD_COLUMNS)
PAYLOAD_QUARANTINE_GROCERY = _quarantine("grocery_orders", "metadata", _GROCERY_COLUMNS)

GMV_ZEROED_ORDERS = f"""SELECT g.id, g.updated_at, z.bad_bills, z.lost_gmv FROM grocery_orders g,
LATERAL (
  SELECT count(*) FILTER (WHERE bad) AS bad_bills, COALESCE(sum(prod), 0.0) AS lost_gmv FROM (
    SELECT b.id,
      bool_or(c.key IN ('itemBasePrice', 'quantity') AND c.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS bad,
      CASE WHEN b.type = 'OBJECT'
            AND count(*) FILTER (WHERE c.key = 'itemBasePrice' AND c.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = 1
            AND count(*) FILTER (WHERE c.key = 'quantity' AND c.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = 1
        THEN max(CASE WHEN c.key = 'itemBasePrice' THEN CAST(TRY_CAST(CAST(c.value AS VARCHAR) AS FLOAT) AS DOUBLE) END)
           * max(CASE WHEN c.key = 'quantity' THEN CAST(TRY_CAST(CAST(c.value AS VARCHAR) AS FLOAT) AS DOUBLE) END)
        ELSE 0.0 END AS prod
    FROM json_tree(CASE WHEN {_valid("g.metadata")} THEN g.metadata ELSE '{{}}' END, '$.bill.billedItems') b
    LEFT JOIN json_tree(CASE WHEN {_valid("g.metadata")} THEN g.metadata ELSE '{{}}' END, '$.bill.billedItems') c
      ON c.parent = b.id
    WHERE b.key = 'bill'
    GROUP BY b.id, b.type
  )
) z
WHERE {_valid("g.metadata")} AND z.bad_bills > 0"""


def _key_profile(table: str, payload: str, label: str) -> str:
    return f"""SELECT '{label}' AS source, path, count(*) AS rows, count(*) FILTER (WHERE is_null) AS null_rows FROM (
  SELECT k1.key AS path, k1.type = 'NULL' AS is_null
  FROM {table} r, json_tree(r.{payload}) k1
  WHERE {_valid("r." + payload)} AND k1.parent = 0
  UNION ALL
  SELECT k1.key || '.' || k2.key, k2.type = 'NULL'
  FROM {table} r, json_tree(r.{payload}) k1, json_tree(r.{payload}) k2
  WHERE {_valid("r." + payload)} AND k1.parent = 0 AND k1.type = 'OBJECT' AND k2.parent = k1.id
) GROUP BY path"""


PAYLOAD_KEY_PROFILE = (
    _key_profile("(SELECT * FROM food_orders WHERE " + _valid("order_details") + ")", "order_details", "food")
    + "\nUNION ALL\n"
    + _key_profile("(SELECT * FROM grocery_orders WHERE " + _valid("metadata") + ")", "metadata", "grocery")
)


def _ties(table: str, version: str, label: str, columns: str) -> str:
    return f"""SELECT '{label}' AS source, id, count(*) AS tied_rows, count(DISTINCT r) AS distinct_rows FROM (
  SELECT id, {version}, max({version}) OVER (PARTITION BY id) AS top, row({columns}) AS r FROM {table} t
  WHERE id IS NOT NULL AND {version} IS NOT NULL
) WHERE {version} = top GROUP BY id HAVING count(DISTINCT r) >= 2"""


VERSION_TIE_AUDIT = (
    _ties("food_orders", "updated_on", "food", _FOOD_COLUMNS)
    + "\nUNION ALL\n"
    + _ties("grocery_orders", "updated_at", "grocery", _GROCERY_COLUMNS)
)

FOOD_STREAM_HOURLY_COUNTS = """SELECT date_trunc('hour', created_on) AS hour_start, count(*) AS versions,
  count(DISTINCT id) AS orders FROM food_orders WHERE created_on IS NOT NULL GROUP BY 1"""
FOOD_STREAM_CURRENT_STATE = FOOD_FULL_REBUILD
GROCERY_STREAM_CURRENT_STATE = GROCERY_FULL_REBUILD

ROWS_MISSED_BETWEEN_RUNS = f"""WITH runs AS (
  SELECT CASE WHEN lower(source_table) = 'food_orders' THEN 'food' ELSE 'grocery' END AS pipeline,
         as_of - to_minutes(minutes) AS start, as_of AS stop
  FROM sync_runs WHERE minutes < 1440),
span AS (SELECT pipeline, min(start) AS lo, max(stop) AS hi FROM runs GROUP BY pipeline),
versions AS (
  SELECT 'food' AS pipeline, id, created_on - {_LOCAL_SHIFT} AS t FROM food_orders WHERE created_on IS NOT NULL
  UNION ALL
  SELECT 'grocery', id, created_at FROM grocery_orders WHERE created_at IS NOT NULL),
missed AS (
  SELECT v.* FROM versions v JOIN span s ON s.pipeline = v.pipeline AND v.t >= s.lo AND v.t < s.hi
  WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.pipeline = v.pipeline AND v.t >= r.start AND v.t < r.stop))
SELECT s.pipeline, COALESCE(m.n, 0) AS missed_versions, COALESCE(m.k, 0) AS missed_orders
FROM span s LEFT JOIN (SELECT pipeline, count(*) AS n, count(DISTINCT id) AS k FROM missed GROUP BY pipeline) m
  USING (pipeline)"""


GROCERY_ORDER_TYPE_MIX = f"""SELECT dt, dp_order_type, delivery_type, count(*) AS orders, sum(gmv) AS gmv
FROM ({_grocery_current()}) GROUP BY dt, dp_order_type, delivery_type"""

TARGET_PARTITION_FRESHNESS = """SELECT 'food' AS target, dt, count(*) AS rows, max(updated_on) AS newest_version,
  min(make_timestamp(CAST(floor(processing_time / 1000) AS BIGINT) * 1000000)) AS first_synced_at,
  max(make_timestamp(CAST(floor(processing_time / 1000) AS BIGINT) * 1000000)) AS last_synced_at
FROM food_sync_target GROUP BY dt
UNION ALL
SELECT 'grocery', dt, count(*), max(updated_at), min(make_timestamp(processing_time * 1000000)),
  max(make_timestamp(processing_time * 1000000))
FROM grocery_sync_target GROUP BY dt"""


LATE_VERSION_BACKFILL_PLAN = """WITH v AS (
  SELECT 'food' AS pipeline, id, created_on - INTERVAL 330 MINUTE AS c, updated_on - INTERVAL 330 MINUTE AS u FROM food_orders
  UNION ALL SELECT 'grocery', id, created_at, updated_at FROM grocery_orders),
m AS (SELECT *, c IS NULL OR u >= date_trunc('hour', c) + INTERVAL 1 HOUR AS missed FROM v WHERE u IS NOT NULL)
SELECT pipeline, date_trunc('day', u)::TIMESTAMP + INTERVAL 1 DAY AS as_of, 1440 AS minutes,
  count(*) FILTER (WHERE missed) AS missed_versions, count(DISTINCT id) FILTER (WHERE missed) AS missed_orders,
  count(*) AS versions_read
FROM m GROUP BY 1, 2 HAVING count(*) FILTER (WHERE missed) > 0"""


FOOD_HIGH_WATER_SYNC = _food_sync(
    "updated_on >= COALESCE((SELECT max(updated_on) FROM food_sync_target), TIMESTAMP '0001-01-01') "
    "AND updated_on < TIMESTAMP '2025-03-22 17:30:00'", cutoff=None,
)

_REPAIR_TIES = ", ".join(
    f"{c.strip()} DESC NULLS LAST" for c in _FOOD_TARGET_COLUMNS.split(",")
    if c.strip() not in ("id", "updated_on", "processing_time")
)
FOOD_TARGET_REPAIR = f"""SELECT * REPLACE (CAST(created_on - {_LOCAL_SHIFT} AS DATE) AS dt) FROM food_sync_target
QUALIFY id IS NULL OR row_number() OVER (
  PARTITION BY id ORDER BY updated_on DESC NULLS LAST, processing_time DESC NULLS LAST, {_REPAIR_TIES}) = 1"""


def _idempotence(pipeline: str, source: str, first: str, second: str, columns: str, missing: str) -> str:
    """Rows per date of both runs' tables, the rows inserted again and the surplus of differing ones."""
    return f"""(WITH s AS ({source}), t1 AS ({first}), t2 AS ({second}),
again AS (SELECT {columns} FROM (SELECT *{missing} FROM s)
  WHERE id IS NULL OR id NOT IN (SELECT id FROM t1 WHERE dt >= {_CUTOFF} AND id IS NOT NULL)),
tagged AS (SELECT {columns}, 1 AS b, 0 AS r, 0 AS i FROM t1 UNION ALL SELECT {columns}, 0, 1, 0 FROM t2
  UNION ALL SELECT {columns}, 0, 0, 1 FROM again),
per_row AS (SELECT {columns}, sum(b) AS b, sum(r) AS r, sum(i) AS i FROM tagged GROUP BY {columns})
SELECT '{pipeline}' AS pipeline, dt, sum(b) AS backfill_rows, sum(r) AS replay_rows, sum(i) AS inserted_again,
  sum(abs(r - b - i)) AS differing FROM per_row GROUP BY dt)"""


SYNC_IDEMPOTENCE_CHECK = (
    _idempotence(
        "food", _food_current(f"(SELECT * FROM food_orders WHERE {_FOOD_WINDOW_WEEK})"), FOOD_ORDER_BACKFILL,
        FOOD_ORDER_SYNC_REPLAY, _FOOD_TARGET_COLUMNS + ", tip_amount", ", NULL AS legacy_zone",
    )
    + " UNION ALL "
    + _idempotence(
        "grocery", _grocery_current(f"(SELECT * FROM grocery_orders WHERE {_GROCERY_WINDOW_WEEK})"),
        GROCERY_ORDER_BACKFILL, GROCERY_ORDER_SYNC_REPLAY, _GROCERY_TARGET_COLUMNS + ", payment_mode", "",
    )
)

_ITEM_ALONE = "json_object('bill', json_object('billedItems', json_array(item)))"
GROCERY_PRODUCT_SALES = f"""WITH items AS (
  SELECT id, dt, item, {_ITEM_ALONE} AS alone FROM (
    SELECT id, CAST(created_at AS DATE) AS dt, unnest(CAST(json_extract(metadata, '$.bill.billedItems') AS JSON[])) AS item
    FROM ({GROCERY_LATEST_VERSIONS})
    WHERE {_valid('metadata')} AND json_type(metadata, '$.bill.billedItems') = 'ARRAY'))
SELECT dt, json_extract_string(item, '$.name') AS product, count(DISTINCT COALESCE(id, -1)) AS orders, count(*) AS items,
  sum(value) AS value
FROM (SELECT *, {_gmv('alone')} AS value FROM items) GROUP BY 1, 2"""


_GROCERY_VERSIONS = "(SELECT * FROM grocery_orders UNION ALL BY NAME SELECT * FROM grocery_cancellations)"


def _grocery_sync_with_deletes() -> str:
    """The grocery backfill over orders and cancellations, with cancelled orders removed from the target first."""
    source = _grocery_current(f"(SELECT * FROM {_GROCERY_VERSIONS} WHERE {_GROCERY_WINDOW_WEEK})")
    cancelled = f"SELECT id FROM ({source}) WHERE order_status = 'CANCELLED' AND id IS NOT NULL"
    kept = f"(SELECT * FROM grocery_sync_target WHERE dt IS NULL OR dt < {_CUTOFF} OR id IS NULL OR id NOT IN ({cancelled}))"
    upserts = f"SELECT * FROM ({source}) WHERE order_status IS DISTINCT FROM 'CANCELLED'"
    return _merge(upserts, kept, _GROCERY_TARGET_COLUMNS, [], ["payment_mode"], _CUTOFF)


GROCERY_SYNC_WITH_DELETES = _grocery_sync_with_deletes()

_FOOD_BILLS = f"(SELECT id, created_on, updated_on, customer_id, order_status, gmv_total FROM ({_food_enriched('food_orders')}))"
ALL_ORDERS_TABLE = f"""SELECT 'food' AS vertical, id, customer_id, order_status, created_on - {_LOCAL_SHIFT} AS created_utc,
  updated_on - {_LOCAL_SHIFT} AS updated_utc, CAST(created_on - {_LOCAL_SHIFT} AS DATE) AS dt, CAST(gmv_total AS DOUBLE) AS order_value
FROM ({_latest(_FOOD_BILLS, "updated_on", "created_on, customer_id, order_status, gmv_total")})
UNION ALL
SELECT 'grocery', id, customer_id, order_status, created_at, updated_at, dt, gmv FROM ({_grocery_current(_GROCERY_VERSIONS)})"""

CUSTOMER_WEEKLY_RETENTION = f"""WITH days AS (
  SELECT customer_id, date_trunc('week', created_on)::DATE AS week FROM food_orders WHERE created_on IS NOT NULL
  UNION SELECT customer_id, date_trunc('week', created_at + {_LOCAL_SHIFT})::DATE FROM {_GROCERY_VERSIONS} WHERE created_at IS NOT NULL),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM days),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

GROCERY_PRODUCTS_BOUGHT_TOGETHER = f"""WITH items AS (
  SELECT COALESCE(id, -1) AS o, unnest(CAST(json_extract(metadata, '$.bill.billedItems') AS JSON[])) AS item
  FROM ({GROCERY_LATEST_VERSIONS}) WHERE {_valid('metadata')} AND json_type(metadata, '$.bill.billedItems') = 'ARRAY'),
p AS (SELECT DISTINCT o, json_extract_string(item, '$.name') AS product FROM items WHERE json_extract_string(item, '$.name') IS NOT NULL),
k AS (SELECT product, count(*) AS n FROM p GROUP BY 1),
pairs AS (SELECT a.product AS a, b.product AS b, count(*) AS n FROM p a JOIN p b ON a.o = b.o AND a.product < b.product GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, pairs.n AS orders, ka.n AS orders_a, kb.n AS orders_b,
  CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM p) / (CAST(ka.n AS DOUBLE) * kb.n) AS lift
FROM pairs JOIN k ka ON ka.product = a JOIN k kb ON kb.product = b"""


def reference_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job whose result plain SQL states."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
    }
