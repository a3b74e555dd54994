"""Session helpers: shared folders for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder the cluster names for checkpoints, setting one only where none is set.

    ``spark.checkpoint.dir`` is read from the session first. Only a local session with no folder
    configured gets a fresh temporary folder; a cluster session without one is an error, because a
    machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a table written by one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/txnflow-tables/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used between stages whose output is read by several later branches, so each branch reads
    the written rows instead of recomputing the stage; it also bounds recomputation after an
    executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
