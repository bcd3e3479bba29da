"""Whole rows of two tables compared, repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.workspace import materialize, new_work_dir

FEW_ROWS = 200_000
"""So many differing rows are looked up in both tables without shuffling these."""


def row_surplus(one: DataFrame, other: DataFrame) -> DataFrame:
    """The rows that one table holds more often than the other, each once, with ``surplus``.

    ``surplus`` is positive for rows that ``one`` has more often. NULL equals NULL.
    Rows are counted by two 64-bit hashes first, so of wide tables only differing
    rows are read in full; a row repeated very often is counted before it is shuffled.
    """
    columns = [F.col(f"`{c}`") for c in one.columns]
    hashes = [F.xxhash64(*columns).alias("__row_a"), F.xxhash64(F.lit(1), *reversed(columns)).alias("__row_b")]
    rows = one.withColumn("__sign", F.lit(1)).unionByName(other.withColumn("__sign", F.lit(-1)))
    rows = rows.select("*", *hashes)
    keys = ["__row_a", "__row_b"]
    differing = rows.groupBy(*keys).agg(F.sum("__sign").alias("surplus")).where("surplus != 0")
    differing = materialize(differing, new_work_dir(one.sparkSession, "differing-rows"))
    if differing.count() <= FEW_ROWS:
        found = rows.join(F.broadcast(differing), keys).dropDuplicates(keys)
    else:
        found = rows.dropDuplicates(keys).join(differing, keys)
    return found.drop(*keys, "__sign")
