"""Session settings and the shared work folder.

Jobs that store intermediate tables, stream checkpoints or landed files put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only when a session
has none and runs on this machine alone, as in tests, is a fresh folder created and
registered; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clocks, ANSI casts, adaptive execution
# (runtime partition coalescing and skew-join splitting), and a broadcast cap.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Whole files travel to the document splitter one Arrow batch at a time; a smaller
    # batch bounds a task's memory when files are large.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str | None = None, app_name: str = "skyfold", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 8 << 20) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``most_bytes``, unless the session has a limit of its own.

    Every task holds two batches, and Spark's usual 64 MB each adds up over an executor's cores.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.unset(limit)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh folder only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="skyfold-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/skyfold-work/{name}-{uuid.uuid4().hex[:12]}"
