"""Time columns: dates, local copies, epochs, dayparts, slots and window bounds."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordersync.functions import times
from ordersync.plans.presets import food_time_columns, grocery_time_columns

ZONE = "Asia/Kolkata"


def ntz(spark, values):
    rows = [(v,) for v in values]
    return spark.createDataFrame(rows, "s string").select(F.col("s").cast("timestamp_ntz").alias("ts"))


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_food_date_is_utc_date_of_local_time(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = ntz(spark, ["2024-01-10 05:29:59.9", "2024-01-10 05:30:00", None])
        got = [r[0] for r in df.select(times.utc_date_from_local("ts", ZONE)).collect()]
        assert got == [date(2024, 1, 9), date(2024, 1, 10), None]
        epoch = [r[0] for r in df.select(times.wall_clock_epoch_ms("ts")).collect()]
        assert epoch == [1704864599000, 1704864600000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_grocery_local_copies_and_epoch(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = ntz(spark, ["2024-01-10 18:30:00"]).select(F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
        row = grocery_time_columns(df, ZONE).first()
        assert row.dt == date(2024, 1, 10)
        assert row.created_at_ist == datetime(2024, 1, 11, 0, 0)
        assert row.updated_at_ist_epoch == 1704931200000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_rounds_down_before_1970(spark):
    got = ntz(spark, ["1969-12-31 23:59:59.5"]).select(times.wall_clock_epoch_ms("ts")).first()[0]
    assert got == -1000


def test_dayparts(spark):
    hours = [6, 10, 11, 15, 16, 18, 19, 22, 23, 0, 5]
    df = ntz(spark, [f"2024-01-10 {h:02d}:15:00" for h in hours] + [None])
    got = [r[0] for r in df.select(times.daypart_bucket("ts")).collect()]
    assert got == ["Breakfast", "Breakfast", "Lunch", "Lunch", "Snack", "Snack", "Dinner", "Dinner"] + [
        "Late Night Dinner"
    ] * 4


def test_food_time_columns_copy_local_times(spark):
    df = ntz(spark, ["2024-01-10 07:00:00"]).select(F.col("ts").alias("created_on"), F.col("ts").alias("updated_on"))
    row = food_time_columns(df).first()
    assert row.created_on_ist == row.created_on and row.updated_on_ist == row.updated_on
    assert row.time_slot == "Breakfast"


@pytest.mark.parametrize(
    "kind,start,end,label",
    [
        ("SLOTTED", "1704079800", "1704087000", "9-11"),
        ("SLOTTED", "1704130200", "1704137400", "23-1"),
        ("slotted", "1704079800", "1704087000", None),
        ("INSTANT", "1704079800", "1704087000", None),
        ("SLOTTED", None, "1704087000", None),
        ("SLOTTED", "abc", "1704087000", None),
        ("SLOTTED", "1704079800.9", "1704087000", "9-11"),
        ("SLOTTED", "1742600000000", "1704087000", None),
    ],
)
def test_delivery_slot_label(spark, kind, start, end, label):
    df = spark.createDataFrame([(kind, start, end)], "k string, a string, b string")
    got = df.select(times.delivery_slot_label(F.col("k"), F.col("a"), F.col("b"))).first()[0]
    assert got == label


def test_window_bounds_follow_source_clock():
    as_of = datetime(2025, 3, 22, 12, 0, 0)
    assert times.window_bounds(as_of, 60, ZONE) == (datetime(2025, 3, 22, 16, 30), datetime(2025, 3, 22, 17, 30))
    assert times.window_bounds(as_of, 10080, "UTC") == (datetime(2025, 3, 15, 12, 0), datetime(2025, 3, 22, 12, 0))
    assert times.window_bounds("2025-03-22T12:00:00.750+00:00", 60, "UTC")[1] == datetime(2025, 3, 22, 12, 0)


def test_processing_time_units():
    assert times.epoch_seconds(datetime(2024, 1, 20, 12, 0)) == 1705752000


def test_epochs_lags_and_hours_ignore_the_session_time_zone(spark):
    rows = spark.createDataFrame([("2025-03-09 02:30:00",), ("1969-12-31 23:59:59.5",), ("2025-07-01 00:00:00",)], "t string")
    rows = rows.select(F.col("t").cast("timestamp_ntz").alias("t"))
    day = F.lit("2025-03-08 00:00:00").cast("timestamp_ntz")
    made = rows.select(times.wall_clock_epoch_ms("t"), times.micros_between(day, "t"), times.hour_start("t").cast("string"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for session in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session)
            found.append([tuple(r) for r in made.collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert [r[0] for r in found[0]] == [1741487400000, -1000, 1751328000000]
    assert found[0][0][1:] == (95_400_000_000, "2025-03-09 02:00:00")


@pytest.mark.parametrize("year", [1, 9999])
def test_epochs_of_the_first_and_last_year(spark, year):
    at = datetime(year, 6, 1, 12)
    expected = (at - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    frame = spark.range(1).select(F.lit(f"{year:04d}-06-01 12:00:00").cast("timestamp_ntz").alias("t"))
    row = frame.select(times.wall_clock_epoch_ms("t"), times.shifted_epoch_ms("t", "Asia/Kolkata")).first()
    assert row[0] == expected and abs(row[1] - expected - 19_800_000) <= 1_480_000  # local mean time before 1906
