"""Session helpers: the shared checkpoint folder and run folders under it.

On a cluster the checkpoint folder must be shared storage that every executor
can reach.  It is taken from the session (``spark.checkpoint.dir`` or the
folder already set on the SparkContext); only when neither is set does the
library fall back to a folder inside the session's warehouse directory, which
is shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it on the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must all see the very same rows (for example the
    numbered dimensions that the fact and both reports share), and where a
    lost executor must not cause a recomputation that could differ.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"
