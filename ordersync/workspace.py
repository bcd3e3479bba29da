"""Shared work folders for staged writes, materialised inputs and stream checkpoints.

Jobs that stage data or checkpoint streams need a folder every executor can
reach.  It comes from ``spark.checkpoint.dir``, the shared folder a cluster
names for checkpoints.  Only a local-mode session without that setting gets a
fresh temporary folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster session without ``spark.checkpoint.dir``: a folder on
    the driver's local disk is not visible to executors.
    """
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="ordersync-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/ordersync/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and read it back.

    This cuts the lineage like ``checkpoint()`` does, on shared storage, so a
    lost executor costs a re-read instead of a recomputation of the whole plan.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
