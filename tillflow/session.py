"""Session settings the jobs rely on, and where they keep their state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Sale days, months and stored timestamps are defined in UTC; Spark resolves
    time zones when a DataFrame is analysed, so call this before building one.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and keyed tables of the jobs live below it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name: its own
        # disk is the whole cluster.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-state-"))
        root = _context_checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for state")
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the state root for one run of a job."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
