"""Window readers: the JDBC range split and the Parquet reader."""

from __future__ import annotations

from datetime import datetime

import pytest

from ordersync.sources.jdbc import window_predicates, window_ranges
from ordersync.sources.tables import ParquetWindowReader
from support import data_dir

LO, HI = datetime(2025, 3, 15, 17, 30), datetime(2025, 3, 22, 17, 30)


@pytest.mark.parametrize("n", [1, 2, 4, 7, 8])
def test_ranges_cover_the_window_exactly(n):
    ranges = window_ranges(LO, HI, n)
    assert len(ranges) == n
    assert ranges[0][0] == LO and ranges[-1][1] == HI
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert all(a < b and a.microsecond == 0 for a, b in ranges)


def test_predicates_are_half_open():
    preds = window_predicates("created_on", LO, HI, 2)
    assert preds == [
        "created_on >= '2025-03-15 17:30:00' AND created_on < '2025-03-19 05:30:00'",
        "created_on >= '2025-03-19 05:30:00' AND created_on < '2025-03-22 17:30:00'",
    ]


def test_short_window_never_splits_below_a_second():
    assert len(window_ranges(LO, LO.replace(second=3), 8)) == 3


def test_parquet_reader_matches_table_names_ignoring_case(spark):
    reader = ParquetWindowReader(spark, data_dir("sf0.001"))
    a = reader.read_window("FOOD_ORDERS", "created_on", LO, HI, 8).count()
    b = reader.read_window("food_orders", "created_on", LO, HI).count()
    assert a == b > 0
