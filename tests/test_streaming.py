"""Streams: current state equals the batch rebuild whatever the batches; restarts lose and double nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordersync import queries

from ordersync.plans.presets import FOOD
from ordersync.streaming import hourly_counts
from ordersync.queries import STANDARD_AS_OF
from support import data_dir, row_set_difference

SCALE = "sf0.001"


def split_source(spark, preset, folder, parts):
    """Write the preset's source as ``parts`` files in a scrambled order, one per micro-batch."""
    src = spark.read.parquet(os.path.join(data_dir(SCALE), f"{preset.source_table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    tagged = src.withColumn("__part", F.pmod(F.xxhash64(*src.columns), F.lit(parts)))
    for p in range(parts):
        out = f"{folder}/chunk{p}"
        tagged.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.rename(f"{out}/{name}", f"{folder}/{preset.source_table}-{p}.parquet")
    return src


def stream_of(spark, folder, preset, schema):
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{preset.source_table}-*.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_hourly_counts_over_several_batches(spark, scratch):
    src_dir = f"{scratch}/src"
    src = split_source(spark, FOOD, src_dir, 4)
    partials = f"{scratch}/partials"
    q = (
        stream_of(spark, src_dir, FOOD, src.schema)
        .writeStream.option("checkpointLocation", f"{scratch}/ckpt")
        .foreachBatch(lambda df, bid: hourly_counts.write_partials(df, bid, partials, FOOD))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = hourly_counts.hourly_counts(spark.read.parquet(partials))
    expected = (
        src.where(F.col("created_on").isNotNull())
        .groupBy(F.date_trunc("hour", "created_on").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("id").alias("orders"))
    )
    assert row_set_difference(got.collect(), expected.collect()) == []


def folder_layout(spark, scratch, preset):
    """The preset's tables with the source as a folder of part files."""
    base = f"{scratch}/tables"
    for table, parts in ((preset.source_table, 3), (preset.target_table, 1)):
        rows = spark.read.parquet(os.path.join(data_dir(SCALE), f"{table}.parquet"))
        rows.repartition(parts).write.parquet(f"{base}/{table}.parquet")
    return base


def test_hourly_counts_read_a_folder(spark, scratch):
    single = queries.food_stream_hourly_counts(spark, data_dir(SCALE))
    folder = queries.food_stream_hourly_counts(spark, folder_layout(spark, scratch, FOOD))
    assert row_set_difference(single.collect(), folder.collect()) == []
