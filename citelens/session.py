"""Session helpers: where a job may write its intermediate and output folders.

Jobs never pick a machine-local folder on a cluster.  They write below the shared folder named
by ``spark.checkpoint.dir``; only a local-mode session without that setting gets a fresh
temporary folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's written tables and checkpoints."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running jobs"
        )
    root = tempfile.mkdtemp(prefix="citelens-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path below the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
