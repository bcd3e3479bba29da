"""Parquet tables addressed by name under a base folder, and windowed reads of them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordersync.operators.rows import time_window_filter


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


class ParquetWindowReader:
    """Reads a creation-time window of a table stored as Parquet under ``base_dir``.

    Table names are matched ignoring case, as a database would, against
    files stored under lower-case names.  The window predicate is pushed into
    the Parquet scan, where row groups whose min/max statistics miss the
    window are skipped.  Spark already splits the scan by file and row group,
    so ``num_partitions`` does not change the read.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read_window(
        self, table: str, time_col: str, lo: datetime, hi: datetime, num_partitions: int = 1
    ) -> DataFrame:
        return time_window_filter(read_table(self.spark, self.base_dir, table.lower()), time_col, lo, hi)
