"""Where jobs keep what they write when the caller gives no location.

Outputs, store snapshots and streaming checkpoints go under the shared
folder the cluster names in ``spark.checkpoint.dir``. When that setting is
missing and Spark runs in local mode, a fresh folder under the system
temporary directory is used and set as the checkpoint folder; on a cluster
a missing setting is an error, since a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rxcycle-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (not created; writers create it)."""
    return posixpath.join(checkpoint_root(spark), "rxcycle", f"{job}-{uuid.uuid4().hex[:12]}")
