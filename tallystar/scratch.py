"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import re
import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# IDs lack the repetition that Spark's default codec relies on. Zstd's entropy coding exploits their small alphabet.
PARQUET_CODEC = "zstd"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder beneath ``spark.checkpoint.dir``.

    A session on one machine falls back to a temporary folder where the setting is absent. A cluster
    has to name a folder that every executor can reach.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not is_local_mode(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallystar-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its rows, partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling column pruning and size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
