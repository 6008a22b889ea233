"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is ever hinted for broadcast.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", app: str = "stackpulse", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions (one popular question can draw a large share
    of all answers).  Times are pinned to UTC for display only: every year the
    library computes is a UTC year whatever the session zone.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Checkpoints, stored tables and streaming state go below it.  A local
    session without the setting gets a fresh temporary folder, which is then
    recorded as its checkpoint folder; a cluster session must configure it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="stackpulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it below ``limit`` rows.

    Used for the fixed reference tables (lexicon, stop words).  Above the limit
    the hint is left out and the planner picks a shuffle join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and cut its lineage.

    Used for small intermediate results that several branches of a plan
    read, so the work behind them runs once; the files are reliable storage,
    so a lost executor does not force a recomputation.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return df.checkpoint(eager=True)
