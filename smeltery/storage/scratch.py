"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from smeltery.storage.folders import Folder


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path that all executors can access, deleted when the application exits."""
    return (
        _application_folder(spark, _get_shared_root(spark)) / f"{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, which it uses to decide whether to broadcast the data in a join.
    """
    path = scratch_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


@cache
def _application_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, root).temporary_child("smeltery")
