"""Session construction and shared output folders.

Jobs that write tables or checkpoints take their folder from the cluster's shared
``spark.checkpoint.dir`` setting. Only when a session has none (a laptop or a test) is a
folder under the SQL warehouse used instead, and it is registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "sparkfolio", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and Arrow transfer switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session; when it is unset, falls back to a folder
    beside the SQL warehouse and registers it as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        base = os.path.join(warehouse, "_sparkfolio")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; every run writes its own, so reruns never append."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Cut a long lineage with a reliable checkpoint in the shared folder (never a local one).

    The frame is persisted while the checkpoint is written, so its plan runs once rather than
    once for materialising and again for writing the checkpoint files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
