"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins broadcast a side only when its measured size is below this; larger sides shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tagflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with UTC time, adaptive execution and no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's checkpoints and sinks, under spark.checkpoint.dir.

    On a cluster the setting must name shared storage. Only a local-mode session without
    the setting gets a folder of its own under the system temporary directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming jobs")
        base = tempfile.mkdtemp(prefix="tagflow-")
        spark.conf.set("spark.checkpoint.dir", base)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
