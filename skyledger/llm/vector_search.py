"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and the corpus into shards, both of bounded size. Each task runs
a tiled matrix multiplication of one block and one shard, and keeps each query's top ``k`` by
partial selection. A tree reduction merges these results, ``fan_in`` at a time. Nothing is
broadcast, so both sides can scale; as in any exact search, every query-corpus pair is scored.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.numbering import materialize_with_row_ids
from skyledger.llm.tasks import prepare_workers, shuffle_partitions

_TILE_SCORES = 1 << 21
_MIN_SHARD_ROWS = 256
_MAX_SCORE = np.iinfo(np.int64).max
_EXCLUDED_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_own: bool = True,
    block_components: int = 1 << 22,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller ``vec_id``. With ``exclude_own``, corpus rows with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Inputs
    are not deduplicated: each duplicate query gets its own results, and duplicate corpus rows can
    take several ranks. Scores are exact and clamped to the long range. If either input is empty,
    so is the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = corpus.sparkSession
    queries = _materialize_vectors(queries)
    corpus = _materialize_vectors(corpus)
    (n_queries, query_dim), (n_rows, corpus_dim) = _shape(queries), _shape(corpus)
    block_rows = max(1, block_components // max(query_dim, corpus_dim, k))
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    target_shards = min(
        shuffle_partitions(spark) // n_blocks, n_rows // _MIN_SHARD_ROWS
    )
    n_shards = max(1, target_shards, math.ceil(n_rows / block_rows))

    prepare_workers(spark)
    search = partial(_search_shard, k=k, exclude_own=exclude_own)
    candidates = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                corpus, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            lambda block, shard: search(block, shard),
            "row_id long, query_id long, shard long, hits array<struct<cost: long, vec_id: long>>",
        )
    )
    top_hits = F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k)
    while n_shards > 1:
        parent = F.floor(F.col("shard") / fan_in).alias("shard")
        candidates = candidates.groupBy("row_id", "query_id", parent).agg(
            top_hits.alias("hits")
        )
        n_shards = math.ceil(n_shards / fan_in)
    return candidates.select("query_id", F.posexplode(F.array_sort("hits"))).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.cost AS score"
    )


def _materialize_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    has_no_nulls = F.forall("vector", lambda x: x.isNotNull())
    return materialize_with_row_ids(typed, "vectors").filter(
        F.col("vec_id").isNotNull() & has_no_nulls
    )


def _shape(vectors: DataFrame) -> tuple[int, int]:
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, max_dim or 0


def _partition_and_replicate(
    vectors: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows into ``n_buckets``, replicating each once per bucket of the other side."""
    replica_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    bucket_id = F.pmod(F.xxhash64("row_id"), n_buckets)
    return vectors.select(
        "*", bucket_id.alias(bucket_col), replica_id.alias(replica_col)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return a shard's top ``k`` rows for each query in a block. Cost is the negated score."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, vectors = _cast_to_exact_dtype(_to_matrix(block), _to_matrix(shard))
    hit_counts = np.zeros(len(block), np.int64)
    costs = [np.empty(0, np.int64)]
    hit_ids = [np.empty(0, np.int64)]
    tile_rows = max(1, _TILE_SCORES // max(1, len(shard)))
    for start in range(0, len(block) if len(shard) else 0, tile_rows):
        tile = slice(start, start + tile_rows)
        scores = queries[tile] @ vectors.T
        if scores.dtype == object:
            scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        scores = scores.astype(np.int64)
        if exclude_own:
            scores[query_ids[tile, None] == vec_ids] = _EXCLUDED_SCORE
        rows, columns = _top_k_indices(scores, min(k, len(shard)))
        hit_counts[tile] = np.bincount(rows, minlength=len(scores))
        costs.append(-scores[rows, columns])
        hit_ids.append(vec_ids[columns])
    hits = pa.StructArray.from_arrays(
        [np.concatenate(costs), np.concatenate(hit_ids)], ["cost", "vec_id"]
    )
    hit_lists = pa.ListArray.from_arrays(lengths_to_offsets(hit_counts), hits)
    return pa.table(
        {
            "row_id": block["row_id"],
            "query_id": query_ids,
            "shard": block["shard"],
            "hits": hit_lists,
        }
    )


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    value_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors["vector"]).to_numpy()
    return matrix


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that represents every partial sum exactly."""
    dim = min(left.shape[1], right.shape[1])
    bound = dim
    for matrix in (left, right):
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
    return left[:, :dim].astype(dtype), right[:, :dim].astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` indices without a full sort. Ties go to the lowest index."""
    kth = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth
    tied = (scores == kth) & (kth != _EXCLUDED_SCORE)
    free_slots = k - above.sum(axis=1)
    overflow_rows = np.flatnonzero(tied.sum(axis=1) > free_slots)
    tied[overflow_rows] &= (
        tied[overflow_rows].cumsum(axis=1) <= free_slots[overflow_rows, None]
    )
    return np.nonzero(above | tied)
