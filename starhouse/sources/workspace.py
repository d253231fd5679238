"""The shared folder where jobs stage intermediate tables and write their outputs.

Jobs never write next to their inputs.  They take the folder the cluster names in
``spark.checkpoint.dir`` (a location every executor can reach).  Each run writes
below a fresh, uniquely named folder, so concurrent runs and retries never
overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    A session without one gets a temporary folder when driver and tasks share one
    machine (a ``local`` master).  On a cluster that would lose files, so it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starhouse-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder when unset."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job (not created until something is written)."""
    return f"{work_root(spark)}/starhouse/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back.

    Staging cuts the lineage: a lost executor recomputes from the written files,
    not from the whole plan, and every later reader sees the same rows.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
