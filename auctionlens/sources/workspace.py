"""Where jobs write their own outputs.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``.  On a local master with no folder configured, a
fresh temporary folder is created and registered; on a cluster the setting
is required, since a machine-local folder would not be visible to every
executor and would not survive the loss of one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="auctionlens-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder below the shared root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write `df` once as Parquet below the shared checkpoint folder and read
    it back, cutting its lineage.

    Used for an intermediate that several branches of a plan read (the
    model x quarter panel, a result table feeding several reports): it is
    computed once, read back column-pruned, and a lost executor costs a
    re-read instead of a recomputation from the listings.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def saved_model(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Write a fitted model below the shared checkpoint folder and read it back, without its training summary.

    Tasks get a model with all it holds.  A summary holds the session, which can't
    be sent to them any more once a query of that session was observed.
    """
    path = fresh_folder(spark, "model")
    model.save(path)
    return PipelineModel.load(path)
