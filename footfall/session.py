"""Where jobs keep durable state: the cluster's shared checkpoint folder.

Tables written by jobs, streaming checkpoints and lineage cuts all live under
``spark.checkpoint.dir``, which a cluster points at storage every executor can
reach and which outlives any one executor. The library reads the setting and
never invents a machine-local fallback.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return configured.rstrip("/")


def dataset_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stable folder for outputs derived from the input tables in ``tables_dir``.

    Outputs of different inputs never share a folder, and reruns on the same
    inputs find the outputs of earlier runs.
    """
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/footfall/{digest}/{name}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
