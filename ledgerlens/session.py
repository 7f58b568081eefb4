"""Spark session settings the jobs assume, and where durable state may be written."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: exact decimals and ANSI errors, adaptive execution
# (coalescing, skew-join splitting, runtime broadcast), zone-free timestamps.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app: str = "ledgerlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``JOB_CONF`` applied; ``master`` and partitions are for local runs."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins use tables as they are distributed, also when that is by some of the join's columns only.

    Spark otherwise moves both tables again, to keep apart rows that agree in
    those columns alone.  It counts for what runs, or is planned, inside.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh private
    folder is made and recorded in the session so every job of the session
    uses it.  On a cluster the setting is required: a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for the named job state."""
    return os.path.join(checkpoint_root(spark), *parts)
