"""Sharding by weighted rendezvous hashing, using only built-in Spark functions.

Each shard is scored by hashing the record's key with the shard id, and the record is assigned to
the highest-scoring shard. Scores are independent across shards, so adding a shard only moves
records into it and removing one only moves its own records. Shard sizes are proportional to their
weights.

Keys are hashed as strings, so assignments do not depend on the key's type. Equal keys map to the
same shard, and null is treated like any other key. Duplicate rows are preserved. Text does not
affect assignment and is never split. Input columns with the same name as an output column are
overwritten. Empty input produces an empty result.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.numbering import number_rows

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]


def shard_for_key(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the id of the shard that ``key`` is assigned to."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        key_hash = F.xxhash64(F.lit(seed).cast("long"), key.cast("string"), shard)
        uniform = (F.shiftrightunsigned(key_hash, 12) + 0.5) / 2.0**52
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in a seeded shuffle of its shard.

    Rows with equal keys get consecutive slots in a nondeterministic order.
    """
    sharded = df.withColumn("shard", shard_for_key(F.col(key), shards, seed))
    return number_rows(
        sharded, F.col("shard"), [_shuffle_key(key, seed), F.col(key)], "slot"
    )


def find_moved_rows(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows moved by resharding, with ``old_shard`` and ``shard``. Needs no shuffle."""
    old, new = (
        shard_for_key(F.col(key), shards, seed) for shards in (old_shards, new_shards)
    )
    return df.withColumns({"old_shard": old, "shard": new}).filter("old_shard != shard")


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: str = "doc_id", seed: int = 0
) -> None:
    """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
    sharded = df.withColumn("shard", shard_for_key(F.col(key), shards, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _shuffle_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("string"))
