"""Session helpers: where a job may write its intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a fresh temporary folder is made
    and set as the checkpoint folder; a cluster session without the setting is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="quartermart-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under :func:`shared_root`."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
