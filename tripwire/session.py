"""Session settings and shared-storage helpers.

Jobs never pick a machine-local temporary folder: anything written between
stages (stream checkpoints, job outputs, staged versions) goes under the
shared folder named by ``spark.checkpoint.dir``.  The caller's session decides
it.  Only a session that runs on one machine (master ``local``) may leave it
unset and gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders made for single-machine sessions, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tripwire") -> SparkSession:
    """Session for local runs and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # No look-up of the calling line for every column expression: plans here have thousands.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints: ``spark.checkpoint.dir`` of the session."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current and re.match(r"local(\[|$)", spark.sparkContext.master):
        app = spark.sparkContext.applicationId
        current = _LOCAL_ROOTS.get(app) or _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="tripwire-"))
    if not current:
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    return current


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared scratch root for one run."""
    path = os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path
