"""Spark session defaults and the shared working folder for stored tables.

Every job in this package is written against the DataFrame API and runs on
whatever session the caller hands it. ``build_session`` is a convenience for
command-line runs and tests: it pins the session time zone to UTC (the event
log is in UTC epoch microseconds), enables adaptive query execution so skewed
joins are split at runtime, and keeps the web UI off.

Jobs that store tables (the pair table, the attributed table, the live table,
stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage on a cluster.
Only when it is unset (a laptop or a test) does ``shared_work_dir`` create a
private one and register it with the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "clickcredit",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the attribution jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored tables; a local session without one gets a private one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="clickcredit-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a fresh, unique folder below the shared work folder for one run."""
    base = shared_work_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
