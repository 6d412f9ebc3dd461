"""Helpers for running NumPy code in Spark tasks on bounded-size Arrow batches."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.arrays import runs

Batches = Iterator[pa.RecordBatch]

# Small slices limit worker memory. Large slices amortize work done once per distinct word.
SMALL_SLICE, LARGE_SLICE = 1 << 20, 4 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add the library to local workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Remote workers need the library installed or shipped with ``--py-files``. Spark's default allows
    text batches of up to 64 MB, and the executor and worker each hold several off-heap copies, so
    the limit is set to ``LARGE_SLICE`` unless the session already configures one.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, LARGE_SLICE)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply a function from this package with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, func), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Prepare the workers and run ``applyInArrow``. ``keys`` must produce bounded-size groups."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = LARGE_SLICE
) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes of text in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for _, row_slice in runs((np.cumsum(lengths) - lengths) // size):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of about ``target_rows`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _run_and_release_memory(
    func: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply ``func`` to the batches, then release unused memory to the operating system.

    Spark keeps idle workers alive, and their allocators would otherwise retain their peak memory.
    """
    yield from func(batches)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
