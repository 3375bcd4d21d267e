"""Session-level helpers: where jobs keep the tables they write.

Every job that materialises a table writes it under the shared folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is on a
shared filesystem, so a lost executor never takes a written table with it.
A local session without the setting (tests, a laptop) gets a private folder
under the system temp directory; a cluster session without it is an error,
because a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# A file stream skips files older than this against its newest one; Spark's default is a week.
MAX_FILE_AGE = "36500d"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder "
            "for written tables and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="ridewise-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of the job ``name``."""
    base = shared_dir(spark)
    return f"{base}/ridewise/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
