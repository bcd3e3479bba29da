"""Versions and orders per creation hour, counted from the order feed read as a stream.

Each micro-batch is reduced to partial counts per (hour, order) and written
to its own folder named after the batch id, replacing any earlier attempt of
the same batch.  A replayed batch therefore overwrites rather than adds, and
the checkpoint makes a restarted query resume after the last committed batch:
no row is lost or counted twice.  No watermark is used, so rows arriving
late or out of order are still counted.

The hourly result is the sum of the partials and the distinct orders among
them, a batch aggregation over rows already reduced per (hour, order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.functions.times import hour_start
from ordersync.plans.presets import SyncPreset
from ordersync.streaming.current_state import read_table_stream
from ordersync.workspace import new_work_dir


def hourly_partials(batch: DataFrame, preset: SyncPreset) -> DataFrame:
    """Rows per (creation hour, key) of one batch; rows without a creation time are dropped."""
    created = F.col(preset.created_col)
    return (
        batch.where(created.isNotNull())
        .groupBy(hour_start(created).alias("hour_start"), F.col(preset.key[0]).alias("id"))
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def write_partials(batch: DataFrame, batch_id: int, partials_path: str, preset: SyncPreset) -> None:
    """``foreachBatch`` step: replace the partial counts of batch ``batch_id``."""
    hourly_partials(batch, preset).write.mode("overwrite").parquet(f"{partials_path}/batch={batch_id}")


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Per hour: all versions, and distinct non-NULL orders."""
    return partials.groupBy("hour_start").agg(
        F.sum("versions").cast("bigint").alias("versions"), F.count_distinct("id").alias("orders")
    )


def run_hourly_counts(
    spark: SparkSession, base_dir: str, preset: SyncPreset, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count every file of the preset's source present now; return the hourly counts."""
    work = new_work_dir(spark, f"{preset.name}-hourly-counts")
    partials_path = f"{work}/partials"
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/{preset.source_table}.parquet").schema
    stream = read_table_stream(spark, base_dir, preset.source_table, schema, max_files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(lambda df, bid: write_partials(df, bid, partials_path, preset))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    partial_schema = "hour_start timestamp_ntz, id bigint, versions bigint, batch int"
    return hourly_counts(spark.read.schema(partial_schema).parquet(partials_path))
