"""Output folders on the cluster's shared storage.

Jobs that write reports, dumps, stream checkpoints or intermediate tables put
them under the folder the session names in ``spark.checkpoint.dir``, never on
a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a new temporary one if a local session sets none."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tableaudit-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared root, unique to this run."""
    return os.path.join(shared_root(spark), "tableaudit", f"{name}-{uuid.uuid4().hex}")


def report_dir(spark: SparkSession, name: str) -> str:
    """The folder of a job's reports under the shared root, the same for every run."""
    return os.path.join(shared_root(spark), "tableaudit", "reports", name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from the shared folder, so that several steps can start from it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
