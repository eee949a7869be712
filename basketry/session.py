"""Spark session and shared storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every basketry job relies on. Adaptive execution re-plans joins at
# runtime from measured sizes (sort-merge join becomes broadcast only when the
# shuffled side is measured small) and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "basketry",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with basketry's defaults.

    On a cluster, pass the master from spark-submit and size
    ``shuffle_partitions`` to the data (about 128-256 MB per shuffle task).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    basketry writes its materialised tables below this folder so that every
    executor can read them back after a lost task. When the setting is absent
    and Spark runs in local mode, a fresh private folder is created and
    registered; on a cluster the setting must be provided.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running basketry jobs")
    local = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_path(spark: SparkSession, table: str, run_id: str | None = None) -> str:
    """A fresh location for one written table: ``<checkpoint dir>/tables/<table>/<run id>``.

    Each run writes to its own folder, so a job never overwrites a table that a
    concurrent reader may still be scanning.
    """
    run = run_id or uuid.uuid4().hex
    return os.path.join(checkpoint_dir(spark), "tables", table, run)
