"""Session helpers: where jobs may write their working data.

Working data (checkpoints, run outputs) goes to the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only when that is unset (a local session, as
in tests) is a folder under the session's warehouse used instead.  On a cluster that
folder may be each machine's own, so there the setting is required.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _shared_dir(spark: SparkSession, in_warehouse: str) -> str:
    """The folder in ``spark.checkpoint.dir``, or in a local session one in the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/" + in_warehouse


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from its configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _shared_dir(spark, "_tickfold_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: beside the checkpoints."""
    return _shared_dir(spark, "_tickfold") + "/tickfold"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` from a fresh run folder, for plans that read a costly input more than once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
