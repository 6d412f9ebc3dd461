"""Aggregate n-gram counts through a Spark shuffle, using four or five bytes per n-gram.

Counts are an integer matrix with one column per n-gram: ``order`` rows of word ids, followed by
rows of values to sum. Each task does a map-side combine, hash-partitions on the full n-gram so that
no word or context becomes a hot key, and emits one compressed block per shard.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_starts, runs
from skyledger.llm.hash_arrays import HashArrays, hash_columns
from skyledger.llm.tasks import Batches, map_batches

# A message holds a block of counts for a shard, or a shard summary forwarded to the final stage.
MESSAGE_SCHEMA = "shard int, block binary, order int, summary array<long>"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "order": pa.int32(),
        "summary": pa.list_(pa.int64()),
    }
)
_MAX_UNMERGED_VALUES = 1 << 22


def merge_counts(counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram, returning the sorted distinct hashes and their aggregated columns."""
    keys = hash_columns(counts[:order])
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    merged = counts.take(sort_indices[starts], axis=1)
    for row in range(order, len(counts)):
        merged[row] = np.add.reduceat(counts[row][sort_indices], starts)
    return keys[sort_indices[starts]], merged


def partition_counts(
    counts: np.ndarray, order: int, target: HashArrays
) -> pa.RecordBatch:
    """Merge counts and partition them into messages for the shards of ``target``."""
    keys, counts = merge_counts(counts, order)
    shards = runs(target.locate(keys)[0])
    blocks = [
        {"shard": shard, "block": _pack(counts[:, columns])}
        for shard, columns in shards
    ]
    return pa.RecordBatch.from_pylist(blocks, _MESSAGE_ARROW_SCHEMA)


def build_summary_message(shard: int, order: int, stats: list[int]) -> pa.RecordBatch:
    """Build a message that adds a shard's statistics to the summary for an n-gram order."""
    summary = {"shard": shard, "order": order, "summary": list(map(int, stats))}
    return pa.RecordBatch.from_pylist([summary], _MESSAGE_ARROW_SCHEMA)


def reduce_shards(
    messages: DataFrame,
    n_shards: int,
    shape: tuple[int, int],
    finish: Callable[[int, np.ndarray, np.ndarray], Batches],
) -> DataFrame:
    """Aggregate each shard's blocks in its own task and emit ``finish(shard, keys, counts)``.

    ``shape`` is the number of id rows and value rows. ``finish`` is also called for empty shards.
    """
    all_shards = messages.sparkSession.range(0, n_shards, 1, 1).selectExpr(
        "int(id) AS shard"
    )
    all_messages = messages.unionByName(all_shards, allowMissingColumns=True)
    reducer = partial(_reduce_shard, shape=shape, finish=finish)
    return map_batches(
        all_messages.repartitionById(n_shards, "shard"), reducer, MESSAGE_SCHEMA
    )


def collect_summaries(messages: DataFrame) -> dict[int, list[int]]:
    """Trigger the counting job and return the element-wise sum of shard summaries per order."""
    totals = (
        messages.select("order", F.posexplode("summary"))
        .groupBy("order", "pos")
        .sum("col")
    )
    summaries: dict[int, list[int]] = {}
    for order, _, total in sorted(totals.collect()):
        summaries.setdefault(order, []).append(total)
    return summaries


def _reduce_shard(
    batches: Batches, shape: tuple[int, int], finish: Callable
) -> Batches:
    buffer = [np.empty((sum(shape), 0), np.int64)]
    n_unmerged = 0

    def drain_and_merge() -> tuple[np.ndarray, np.ndarray]:
        counts = np.concatenate(buffer, axis=1)
        buffer.clear()
        return merge_counts(counts, shape[0])

    for batch in batches:
        shard = batch["shard"][0].as_py()
        summaries = batch.filter(batch["summary"].is_valid()).to_pylist()
        yield pa.RecordBatch.from_pylist(summaries, _MESSAGE_ARROW_SCHEMA)
        for block in batch["block"].drop_null():
            buffer.append(_unpack(block.as_py(), sum(shape)))
            n_unmerged += buffer[-1].size
            if n_unmerged > max(_MAX_UNMERGED_VALUES, buffer[0].size):
                buffer.append(drain_and_merge()[1])
                n_unmerged = 0
    yield from finish(shard, *drain_and_merge())


def _pack(counts: np.ndarray) -> bytes:
    """Sort by the first word id and delta-encode it, then compress each byte plane separately."""
    counts = counts.take(np.argsort(counts[0]), axis=1)
    counts[0, 1:] = np.diff(counts[0])
    widths = [
        (row_max.bit_length() + 7) // 8 or 1 for row_max in counts.max(axis=1).tolist()
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes(widths)]
    for row, width in zip(counts.view(np.uint8), widths, strict=True):
        for byte in range(width):
            parts.append(compressor.compress(row[byte::8].tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def _unpack(block: bytes, n_rows: int) -> np.ndarray:
    widths = block[:n_rows]
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(block[n_rows:])
    planes = np.frombuffer(payload, np.uint8).reshape(sum(widths), -1)
    counts = np.zeros((n_rows, planes.shape[1]), np.int64)
    positions = (
        (row, byte) for row, width in enumerate(widths) for byte in range(width)
    )
    for (row, byte), plane in zip(positions, planes, strict=True):
        counts.view(np.uint8)[row, byte::8] = plane
    np.cumsum(counts[0], out=counts[0])
    return counts
