"""Windowed reads of an operational table over JDBC.

The window ``[lo, hi)`` on the creation-time column is split into
``num_partitions`` contiguous half-open ranges, and each range becomes the
``WHERE`` clause of one parallel query (``DataFrameReader.jdbc`` with
``predicates``).  The ranges cover the window exactly, so every query both
splits the work and filters it in the database: only window rows leave it,
each exactly once, whatever the partition count.  Splitting on explicit
predicates also works for wall-clock (``TIMESTAMP_NTZ``) columns, which
Spark's numeric ``partitionColumn`` bounds do not accept.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordersync.operators.rows import time_window_filter


def _literal(t: datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def window_ranges(lo: datetime, hi: datetime, num_partitions: int = 1) -> list[tuple[datetime, datetime]]:
    """Contiguous half-open ranges covering ``[lo, hi)``, cut at whole seconds."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    seconds = int((hi - lo).total_seconds())
    n = max(1, min(num_partitions, seconds))
    cuts = [lo + timedelta(seconds=seconds * i // n) for i in range(n)] + [hi]
    return list(zip(cuts[:-1], cuts[1:]))


def window_predicates(time_col: str, lo: datetime, hi: datetime, num_partitions: int = 1) -> list[str]:
    """One ``WHERE`` clause per range of ``window_ranges``, in the database's own SQL."""
    return [f"{time_col} >= '{_literal(a)}' AND {time_col} < '{_literal(b)}'" for a, b in window_ranges(lo, hi, num_partitions)]


def jdbc_window_extract(
    spark: SparkSession,
    url: str,
    table: str,
    time_col: str,
    lo: datetime,
    hi: datetime,
    options: Mapping[str, str] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """All columns of ``table`` with ``lo <= time_col < hi``, filtered in the database.

    The schema comes from the database; timestamps are read as wall clocks
    (``preferTimestampNTZ``).  With ``num_partitions > 1`` the window is read
    as that many parallel range queries.
    """
    props = {"preferTimestampNTZ": "true", **(options or {})}
    df = spark.read.jdbc(url, table, predicates=window_predicates(time_col, lo, hi, num_partitions), properties=props)
    return time_window_filter(df, time_col, lo, hi)


class JdbcWindowReader:
    """Window reader over a JDBC database, interchangeable with ``ParquetWindowReader``."""

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})

    def read_window(
        self, table: str, time_col: str, lo: datetime, hi: datetime, num_partitions: int = 1
    ) -> DataFrame:
        return jdbc_window_extract(self.spark, self.url, table, time_col, lo, hi, self.options, num_partitions)
