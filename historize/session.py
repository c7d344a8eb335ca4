"""Session helpers: where a job may write checkpoints and intermediate tables.

On a cluster the shared folder is named by ``spark.checkpoint.dir``; it is
read from the session and never replaced.  Only a local session without that
setting (as in tests) gets a fresh private folder under the system temp dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    Raises on a cluster session that names none, since a machine-local folder
    would not survive the loss of an executor or be visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster session"
            )
        configured = tempfile.mkdtemp(prefix="historize-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's intermediate tables, under the checkpoint root.

    Each call returns a path that did not exist before, so concurrent or
    repeated runs never share intermediate tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    base = base.rstrip("/")
    return f"{base}/historize-work/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for paths that Python code inspects directly."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
