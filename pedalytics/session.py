"""Spark session settings suited to these reports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins with
# runtime sizes (broadcasting a side only when its measured size is under
# the threshold), splits skewed shuffle partitions and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "pedalytics", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and materialized tables go there so that any
    executor (and a restarted driver) can reach them. Only a local-mode
    session without the setting gets a private folder of its own; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """For local runs and tests: set a private checkpoint folder if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = os.path.abspath(tempfile.mkdtemp(prefix="pedalytics-ckpt-"))
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root
