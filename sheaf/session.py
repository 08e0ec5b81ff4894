"""Session helpers: a local session for tests and tools, and shared folders.

On a cluster the session comes from the platform; these helpers only read its
settings. ``work_dir`` gives a folder every executor can reach, taken from
``spark.checkpoint.dir``; a local session sets it to a fresh temporary folder
only when it is unset. Elsewhere an unset folder is an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sheaf") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="sheaf-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one job's tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a new folder for this job's tables under the shared checkpoint folder."""
    return out_dir if out_dir else work_dir(spark, name)
