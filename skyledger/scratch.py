"""Scratch space on shared storage for intermediate results that must survive executor loss.

All data is written under ``spark.checkpoint.dir``. Returned DataFrames read from it lazily, so the
library never deletes anything there. Configure a retention policy for the directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics. A later join
    broadcasts the result only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_observe(
    df: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with an aggregate metric computed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")), prefix)
    return materialized, observation.get["value"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()
