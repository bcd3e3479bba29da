"""The two order feeds and how each one is enriched for its analytics table.

A preset names the key, version and creation columns of a source, the wall
clock its times are on, its JSON payload column and the derived columns of its
target.  The sync jobs, audits and streams are written once against a preset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.functions import payloads, times
from ordersync.operators.rows import full_row_tiebreak, latest_per_key, passthrough_with_aliases, payload_null_out


@dataclass(frozen=True)
class SyncPreset:
    """Everything the jobs need to know about one order feed."""

    name: str
    source_table: str
    target_table: str
    key: tuple[str, ...]
    created_col: str
    updated_col: str
    payload_col: str
    zone: str
    """Zone of the wall clock the source's times are written on."""
    processing_unit: str
    """Unit of ``processing_time``: ``"ms"`` or ``"s"``."""
    derive: Callable[[DataFrame, SyncPreset], DataFrame] = field(repr=False)
    """Appends the target's derived time and payload columns (not ``processing_time``)."""
    date_col: str = "dt"

    def derived(self, df: DataFrame) -> DataFrame:
        return self.derive(df, self)

    def enrich(self, df: DataFrame, as_of: datetime | str) -> DataFrame:
        """Derived columns plus ``processing_time``, then the payload blanked."""
        out = self.derived(df).withColumn(
            "processing_time", times.processing_time_stamp(as_of, self.processing_unit)
        )
        return payload_null_out(out, self.payload_col)

    def latest(self, df: DataFrame) -> DataFrame:
        """Latest version per key, ties broken by the rest of the row."""
        tiebreak = full_row_tiebreak(df, self.key, self.updated_col)
        return latest_per_key(df, self.key, self.updated_col, tiebreak)

    def prepare(self, df: DataFrame, as_of: datetime | str) -> DataFrame:
        """Source rows as they are upserted: one latest row per key, enriched."""
        return self.enrich(self.latest(df), as_of)


def food_time_columns(df: DataFrame, zone: str = times.LOCAL_ZONE) -> DataFrame:
    """``dt``, ``*_ist`` copies, the wall-clock epoch and the daypart of food rows.

    Food times are already local wall clocks, so the ``*_ist`` columns are copies.
    """
    dated = df.withColumn("dt", times.utc_date_from_local("created_on", zone))
    copied = passthrough_with_aliases(dated, {"updated_on_ist": "updated_on", "created_on_ist": "created_on"})
    return copied.withColumns(
        {
            "updated_on_ist_epoch": times.wall_clock_epoch_ms("updated_on"),
            "time_slot": times.daypart_bucket("created_on"),
        }
    )


# JSON paths of the food payload fields (all returned as text).
FOOD_PAYLOAD_PATHS = {
    "area": "$.areaDetails.name",
    "city": "$.cityDetails.name",
    "canceled_reason": "$.additionalInfo.cancellationMeta.cancelOrderRequest.responsible_id",
    "order_type": "$.orderType",
}
FOOD_BILL_PATH = "$.financeDetails.orderRestaurantBill"


def food_payload_fields(df: DataFrame, json_col: str = "order_details") -> DataFrame:
    """``area``, ``city``, ``gmv_total`` (float), ``canceled_reason`` and ``order_type``."""
    doc_col = "__food_doc"
    doc = F.col(doc_col)
    return (
        df.withColumn(doc_col, payloads.parse_json_object(json_col))
        .withColumns(
            {
                "area": payloads.json_text(doc, FOOD_PAYLOAD_PATHS["area"]),
                "city": payloads.json_text(doc, FOOD_PAYLOAD_PATHS["city"]),
                "gmv_total": payloads.json_float(doc, FOOD_BILL_PATH),
                "canceled_reason": payloads.json_text(doc, FOOD_PAYLOAD_PATHS["canceled_reason"]),
                "order_type": payloads.json_text(doc, FOOD_PAYLOAD_PATHS["order_type"]),
            }
        )
        .withColumns({n: payloads.number_as_written(F.col(n), doc, path, json_col) for n, path in FOOD_PAYLOAD_PATHS.items()})
        .drop(doc_col)
    )


def _derive_food(df: DataFrame, preset: SyncPreset) -> DataFrame:
    return food_payload_fields(food_time_columns(df, preset.zone), preset.payload_col)


def grocery_time_columns(df: DataFrame, zone: str = times.LOCAL_ZONE) -> DataFrame:
    """``dt`` and the local-clock copies and epoch of grocery rows (UTC wall clocks)."""
    return df.withColumns(
        {
            "dt": times.date_from_timestamp("created_at"),
            "updated_at_ist": times.utc_to_local("updated_at", zone),
            "created_at_ist": times.utc_to_local("created_at", zone),
            "updated_at_ist_epoch": times.shifted_epoch_ms("updated_at", zone),
        }
    )


# JSON paths of the grocery payload fields (all returned as text).
GROCERY_PAYLOAD_PATHS = {
    "dp_order_type": "$.type",
    "store_id": "$.storeId",
    "delivery_type": "$.deliveryType",
    "city": "$.storeInfo.cityId",
    "zone": "$.storeInfo.areaId",
}
GROCERY_SLOT_PATHS = ("$.deliveryDetails.startTime", "$.deliveryDetails.endTime")
GROCERY_ITEMS_PATH = "$.bill.billedItems"


def grocery_payload_fields(
    df: DataFrame,
    json_col: str = "metadata",
    zone: str = times.LOCAL_ZONE,
    with_items: bool = False,
    with_slot_and_gmv: bool = True,
) -> DataFrame:
    """Type, store, delivery type, ``delivery_slot``, city, zone and ``gmv`` of grocery rows.

    ``with_items`` adds ``billed_items``, the items array as JSON text.
    """
    doc_col = "__grocery_doc"
    doc = F.col(doc_col)
    fields = {name: payloads.json_text(doc, path) for name, path in GROCERY_PAYLOAD_PATHS.items()}
    out = df.withColumn(doc_col, payloads.parse_json_object(json_col))
    cols = {
        "dp_order_type": fields["dp_order_type"],
        "store_id": fields["store_id"],
        "delivery_type": fields["delivery_type"],
    }
    if with_slot_and_gmv:
        start, end = (payloads.json_text(doc, p) for p in GROCERY_SLOT_PATHS)
        cols["delivery_slot"] = times.delivery_slot_label(fields["delivery_type"], start, end, zone)
    cols["city"] = fields["city"]
    cols["zone"] = fields["zone"]
    if with_items:
        cols["billed_items"] = payloads.json_subtree(doc, GROCERY_ITEMS_PATH)
    if with_slot_and_gmv:
        cols["gmv"] = payloads.order_total(doc, json_col)
    written = {n: payloads.number_as_written(F.col(n), doc, path, json_col) for n, path in GROCERY_PAYLOAD_PATHS.items()}
    return out.withColumns(cols).withColumns(written).drop(doc_col)


def _derive_grocery(df: DataFrame, preset: SyncPreset) -> DataFrame:
    return grocery_payload_fields(grocery_time_columns(df, times.LOCAL_ZONE), preset.payload_col)


FOOD = SyncPreset(
    name="food",
    source_table="food_orders",
    target_table="food_sync_target",
    key=("id",),
    created_col="created_on",
    updated_col="updated_on",
    payload_col="order_details",
    zone=times.LOCAL_ZONE,
    processing_unit="ms",
    derive=_derive_food,
)

GROCERY = SyncPreset(
    name="grocery",
    source_table="grocery_orders",
    target_table="grocery_sync_target",
    key=("id",),
    created_col="created_at",
    updated_col="updated_at",
    payload_col="metadata",
    zone="UTC",
    processing_unit="s",
    derive=_derive_grocery,
)

PRESETS = {"food": FOOD, "grocery": GROCERY}


def preset_for_table(table_name: str, food_table: str = FOOD.source_table) -> SyncPreset:
    """Route a source table name: ``food_table`` (ignoring case) is food, any other name grocery."""
    return FOOD if table_name.lower() == food_table.lower() else GROCERY
