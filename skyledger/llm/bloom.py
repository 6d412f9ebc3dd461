"""Blocked Bloom filters over 64-bit hashes, used to filter out most rows before a shuffle.

Each hash maps to one 64-bit word of the filter and one bit in each of the word's four lanes. A
filter is stored as a table of its non-zero words, so probing is a broadcast join that stays in the
JVM. The word count is capped. Once the cap is reached, the false positive rate rises and more rows
are shuffled, but results do not change.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_starts, runs
from skyledger.llm.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    map_groups,
    shuffle_partitions,
)
from skyledger.scratch import materialize

MAX_FILTER_WORDS = 1 << 22

_NUM_HASHES = 4
_SLICE_WORDS = 1 << 20
_FLUSH_ROWS = 1 << 19
_WORD_DTYPE = np.dtype([("word", "<i8"), ("once", "<i8"), ("twice", "<i8")])


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as at most ``size`` rows with columns ``word`` and ``bits``."""

    words: DataFrame
    size: int

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches by probing the filter."""
        hashed_df = rows.select(F.struct("*").alias("row"), key_hash.alias("hash"))
        probed_df = hashed_df.withColumn(
            "word", _word_index(F.col("hash"), self.size)
        ).join(F.broadcast(self.words), "word", "left")
        mask = _bit_mask(F.col("hash"))
        is_hit = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) == mask
        return probed_df.filter(is_hit).select("row.*"), probed_df.filter(
            ~is_hit
        ).select("row.*")


def filter_of(
    rows: DataFrame, key_hash: Column, max_words: int = MAX_FILTER_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing the hash of every row."""
    words = rows.select(
        _word_index(key_hash, max_words).alias("word"),
        _bit_mask(key_hash).alias("bits"),
    )
    return _merge_filter_words(words, max_words)


def filter_of_repeats(
    rows: DataFrame, key_hash: Column, max_words: int = MAX_FILTER_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every duplicated hash, with few false positives.

    Each task builds two filters: bits set at least once, and bits set at least twice. They grow
    with the table, so they are merged slice by slice; a bit set by two tasks counts as set twice.
    Only the second filter is kept. It is sparse, and is folded down to ``max_words``.
    """
    size = 1 << (rows.count() // 2).bit_length()
    n_slices = max(
        shuffle_partitions(rows.sparkSession), math.ceil(size / _SLICE_WORDS)
    )
    partial_filters = map_batches(
        rows.select(key_hash.alias("hash")),
        partial(_build_partial_filters, size=size, n_slices=n_slices),
        "slice long, words binary",
    )
    merge = partial(_merge_slice, size=size, n_slices=n_slices)
    duplicate_bits = map_groups(
        partial_filters, ["slice"], merge, "word long, bits long"
    )
    return _merge_filter_words(
        duplicate_bits, min(size, 1 << (max_words.bit_length() - 1))
    )


def bloom_anti_join(
    rows: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti join against a single-column table of keys, shuffling only the candidate matches."""
    keys = materialize(excluded_keys.toDF("key"), "unwanted")
    key_hash = F.xxhash64("key")
    keyed_df = rows.select(F.struct("*").alias("row"), key.alias("key"))
    candidates, misses = filter_of(keys, key_hash).split(keyed_df, key_hash)
    return misses.union(
        candidates.join(keys, "key", "anti").select("row", "key")
    ).select("row.*")


def _merge_filter_words(words: DataFrame, size: int) -> BloomFilter:
    merged = words.groupBy(F.pmod("word", size).alias("word")).agg(
        F.bit_or("bits").alias("bits")
    )
    return BloomFilter(materialize(merged, "bloom-filter"), size)


def _word_index(key_hash: Column, size: int) -> Column:
    return F.pmod(F.shiftright(key_hash, 4 * _NUM_HASHES), size)


def _bit_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(_NUM_HASHES)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_partial_filters(batches: Batches, size: int, n_slices: int) -> Batches:
    """Yield the non-zero words of a task's two filters, serialized per slice."""
    for batch in coalesce_batches(batches, _FLUSH_ROWS):
        words = _set_bits(batch["hash"].to_numpy(), size)
        words = words[np.argsort(words["word"] % n_slices, kind="stable")]
        slices = {
            index: words[span].tobytes()
            for index, span in runs(words["word"] % n_slices)
        }
        yield pa.record_batch({"slice": list(slices), "words": list(slices.values())})


def _set_bits(hashes: np.ndarray, size: int) -> np.ndarray:
    first_bit = (hashes >> 4 * _NUM_HASHES) % size * 64
    lanes = [
        first_bit + (hashes >> 4 * lane & 15) + 16 * lane for lane in range(_NUM_HASHES)
    ]
    positions, counts = np.unique(np.concatenate(lanes), return_counts=True)
    starts = run_starts(positions // 64)
    bits = 1 << positions % 64
    words = np.empty(len(starts), _WORD_DTYPE)
    words["word"] = positions[starts] // 64
    words["once"] = np.bitwise_or.reduceat(bits, starts)
    words["twice"] = np.bitwise_or.reduceat(bits * (counts > 1), starts)
    return words


def _merge_slice(partial_filters: pa.Table, size: int, n_slices: int) -> pa.Table:
    """Merge one slice's partial filters, keeping words with a bit set twice in every lane."""
    once, twice = np.zeros((2, math.ceil(size / n_slices)), np.int64)
    for payload in partial_filters["words"]:
        words = np.frombuffer(payload.as_py(), _WORD_DTYPE)
        local_idx = words["word"] // n_slices
        twice[local_idx] |= words["twice"] | (once[local_idx] & words["once"])
        once[local_idx] |= words["once"]
    local_idx = np.flatnonzero(
        twice.view(np.uint16).reshape(-1, _NUM_HASHES).all(axis=1)
    )
    return pa.table(
        {
            "word": local_idx * n_slices + partial_filters["slice"][0].as_py(),
            "bits": twice[local_idx],
        }
    )
