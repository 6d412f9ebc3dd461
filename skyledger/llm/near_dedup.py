"""Near-duplicate detection with MinHash LSH, odd sketches and exact Jaccard verification.

Two documents share an edge if their word shingle sets meet the similarity threshold, and each
connected component is a duplicate group. Groups are found without enumerating all their pairs:

1. Identical sets are deduplicated into one node. Nodes with a matching MinHash band share a bucket.
2. Each node is compared with the smallest node of each of its buckets, the *pivot*. Odd sketches
   filter out most false positives before the text join, and exact Jaccard verifies the rest.
3. Nodes that share a pivot but are in different components remain unresolved. Those with too many
   unique shingles to reach the threshold are pruned. The rest are compared in tiles of bounded
   size, again with a sketch prefilter, and each tile emits only edges that merge components. No
   candidate is skipped.

Words are split on ASCII whitespace, and A to Z are lowercased. Null texts and texts without words
match nothing. A group is identified by its smallest ``doc_id``, with nulls ordered last. Empty
input produces an empty result.
"""

import operator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import odd_sketches
from skyledger.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from skyledger.llm.bloom import filter_of
from skyledger.llm.components import connected_components, with_component
from skyledger.llm.numbering import materialize_with_row_ids
from skyledger.llm.odd_sketches import SKETCH_WORDS, SimilarityConfig, shingle_sets
from skyledger.llm.salting import salted_join
from skyledger.llm.tasks import (
    SMALL_SLICE,
    Batches,
    map_batches,
    map_groups,
    slice_batches,
)
from skyledger.scratch import materialize

BLOCK_SHINGLES = 1 << 19
# Fixed per-node overhead, in shingles, so that blocks of very short texts are also bounded.
_NODE_WEIGHT = 256


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    Duplicate rows get the same result, and extra input columns are ignored. ``block_shingles``
    bounds per-task memory and does not affect the result.
    """
    grouped = _assign_components(docs, similarity, block_shingles)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns. Unique rows are not shuffled."""
    members = materialize(
        _assign_components(docs, similarity, BLOCK_SHINGLES)
        .filter("component IS NOT NULL")
        .select(F.struct("doc_id", "text_hash").alias("key"), "component")
        .distinct(),
        "group-members",
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash())
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    candidates, unique_docs = filter_of(members, F.xxhash64("key")).split(
        keyed_docs, F.xxhash64("key")
    )
    candidates = materialize(
        candidates.join(members, "key", "left"), "grouped-documents"
    )
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    canonical_docs = (
        candidates.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    outputs = (unique_docs, candidates.filter("component IS NULL"), canonical_docs)
    return reduce(
        lambda acc, df: acc.union(df), (output.select("row.*") for output in outputs)
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Assign a ``component_id`` to every row. ``component`` is null for rows with no duplicates."""
    texts = docs.select(F.col("doc_id").cast("long"), _text_hash(), "text")
    doc_sketches = materialize(
        map_batches(
            texts,
            partial(_compute_sketches, similarity=similarity),
            "doc_id long, text_hash long, n_shingles long, fingerprint binary,"
            " sketch array<long>, buckets array<long>",
        ),
        "sketches",
    )
    nodes = materialize_with_row_ids(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "sketch", "buckets")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("text_hash").alias("text_hash"),
            F.count("*").alias("n"),
        ),
        "shingle-sets",
    ).withColumnRenamed("row_id", "node")

    candidates = materialize(_pivot_pairs(nodes), "candidates")
    node_texts = materialize(
        _load_candidate_texts(texts, nodes, candidates), "candidate-texts"
    )
    components = connected_components(
        _verify_pivot_pairs(candidates, node_texts, similarity)
    )
    unresolved = _find_unresolved_nodes(candidates, components, node_texts, similarity)
    edges = _find_edges_by_tile(unresolved, node_texts, similarity, block_shingles)
    components = connected_components(components.toDF("a", "b").union(edges).distinct())

    labelled = with_component(nodes, components, "node", "component")
    groups = materialize(
        labelled.groupBy("component")
        .agg(F.min("doc_id").alias("component_id"), F.sum("n").alias("n"))
        .filter("n > 1"),
        "groups",
    )
    members = labelled.selectExpr("fingerprint", "component", "n AS copies")
    group_ids = salted_join(
        members, groups, "component", size="n", spread=F.col("fingerprint")
    )
    group_ids = materialize(group_ids.drop("n"), "group-names")
    assigned = salted_join(
        doc_sketches,
        group_ids,
        "fingerprint",
        "copies",
        spread=F.col("doc_id"),
        how="left",
    )
    return assigned.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _pivot_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every LSH bucket it shares with other nodes."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n"))
        .filter("n > 1"),
        "pivots",
    )
    pairs = salted_join(node_buckets, pivots, "bucket", size="n", spread=F.col("node"))
    return pairs.filter("node > pivot").select("pivot", "node").distinct()


def _load_candidate_texts(
    texts: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each candidate node with its text and ``followers``, its pair count as a pivot.

    A Bloom filter avoids shuffling the texts of non-candidates.
    """
    endpoints = candidates.select(
        "pivot", F.explode(F.array("pivot", "node")).alias("node")
    )
    pair_counts = endpoints.groupBy("node").agg(
        F.expr("count_if(node = pivot) AS followers")
    )
    candidate_nodes = materialize(
        nodes.drop("buckets", "doc_id", "n").join(pair_counts, "node"), "wanted"
    )
    filtered_texts, _ = filter_of(candidate_nodes, F.col("text_hash")).split(
        texts, F.col("text_hash")
    )
    return (
        filtered_texts.select("text_hash", "text")
        .distinct()
        .join(candidate_nodes, "text_hash")
    )


def _verify_pivot_pairs(
    candidates: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, salting the join to spread hot pivots.

    Adaptive query execution would miss this skew because rows are narrow until the text is joined.
    """
    pivots = node_texts.filter("followers > 0").selectExpr(
        "node AS pivot", "followers", "sketch AS pivot_sketch", "text AS pivot_text"
    )
    with_sketches = candidates.join(node_texts.select("node", "sketch"), "node")
    sketch = F.col("sketch")
    pivot_sketch = F.col("pivot_sketch")
    bit_diffs = (
        F.bit_count(sketch[word].bitwiseXOR(pivot_sketch[word]))
        for word in range(SKETCH_WORDS)
    )
    pairs = (
        salted_join(
            with_sketches, pivots, "pivot", size="followers", spread=F.col("node")
        )
        .filter(reduce(operator.add, bit_diffs) <= similarity.max_distance)
        .select("pivot", "node", "pivot_text")
        .join(node_texts.select("node", "text"), "node")
    )
    verify = partial(_verify_pairs, similarity=similarity)
    return map_batches(pairs, verify, "a long, b long").distinct()


def _find_unresolved_nodes(
    candidates: DataFrame,
    components: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return nodes that may still match each other, keyed by their pivot's component (``circle``).

    Shingles unique to one unresolved node cannot be in any intersection, which gives an upper bound
    on its similarity. This prunes, in linear time, the many texts that only share a passage.
    """
    pivot_groups = with_component(candidates, components, "pivot", "circle").select(
        "circle", "node"
    )
    members = with_component(pivot_groups.distinct(), components, "node", "component")
    members = materialize(members, "circles")
    split_groups = members.groupBy("circle").agg(
        (F.min("component") < F.max("component")).alias("split")
    )
    split_groups = materialize(split_groups.filter("split"), "split-circles")
    members = materialize(members.join(split_groups, "circle", "semi"), "unsettled")
    shingles = map_batches(
        node_texts.select("node", "text").join(members, "node", "semi"),
        partial(_explode_shingles, width=similarity.shingle_words),
        "shingle long, node long",
    )
    unique_counts = (
        shingles.groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    n_shingles = F.col("n_shingles")
    eligible_nodes = (
        node_texts.select("node", "n_shingles")
        .join(unique_counts, "node", "left")
        .filter(
            similarity.reached(n_shingles - F.coalesce("own", F.lit(0)), n_shingles)
        )
    )
    return materialize(members.join(eligible_nodes, "node"), "hopeful")


def _find_edges_by_tile(
    members: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Within each ``circle``, compare the nodes outside the largest component with all nodes.

    Those nodes go in the first ``strays`` blocks and the largest component goes in the rest. A tile
    pairs one of the first blocks with itself or a later block, so the largest component is never
    compared with itself.
    """
    weights = members.groupBy("circle", "component").agg(
        F.sum(F.col("n_shingles") + _NODE_WEIGHT).alias("weight"),
        F.count("*").alias("n"),
    )
    largest = F.max(F.struct("weight", "n", "component"))

    def count_blocks(weight: Column, n_nodes: Column) -> Column:
        return F.least(F.ceil(weight / block_shingles), n_nodes)

    layouts = materialize(
        weights.groupBy("circle")
        .agg(
            largest["component"].alias("main"),
            count_blocks(largest["weight"], largest["n"]).alias("main_blocks"),
            count_blocks(
                F.sum("weight") - largest["weight"], F.sum("n") - largest["n"]
            ).alias("strays"),
        )
        .filter("strays > 0"),
        "tile-layouts",
    )
    tiled_nodes = (
        members.join(layouts, "circle")
        .selectExpr(
            "circle",
            "node",
            "component",
            "if(component = main, strays + pmod(xxhash64(node), main_blocks),"
            " pmod(xxhash64(node), strays)) AS block",
            "if(component = main, strays, strays + main_blocks) AS partners",
        )
        .join(node_texts.select("node", "sketch", "text"), "node")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    compare = partial(_compare_tile, similarity=similarity)
    return map_groups(tiled_nodes, ["circle", "low", "high"], compare, "a long, b long")


def _compute_sketches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in slice_batches(batches, "text", SMALL_SLICE):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = odd_sketches.minhash_signatures(sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sets.sizes,
                "fingerprint": sets.fingerprints(),
                "sketch": _to_list_array(odd_sketches.build_odd_sketches(signatures)),
                "buckets": _to_list_array(
                    odd_sketches.band_keys(signatures, *similarity.banding)
                ),
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _verify_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in slice_batches(batches, "text", SMALL_SLICE):
        pivot_texts = batch["pivot_text"].dictionary_encode()
        pivot_indices = pivot_texts.indices.to_numpy()
        pivot_sets = shingle_sets(pivot_texts.dictionary, similarity.shingle_words)
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        n_shared = np.array(
            [
                len(
                    np.intersect1d(
                        sets.of(row), pivot_sets.of(pivot_idx), assume_unique=True
                    )
                )
                for row, pivot_idx in enumerate(pivot_indices)
            ]
        )
        is_match = similarity.reached(
            n_shared, sets.sizes + pivot_sets.sizes[pivot_indices] - n_shared
        )
        yield pa.record_batch({"a": batch["node"], "b": batch["pivot"]}).filter(
            is_match
        )


def _explode_shingles(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches, "text", SMALL_SLICE):
        sets = shingle_sets(batch["text"], width)
        nodes = batch["node"].take(parent_indices(sets.offsets))
        yield pa.record_batch({"shingle": sets.hashes.view(np.int64), "node": nodes})


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that merge a tile's components wherever a node pair meets the threshold.

    Each node checks its candidates in order of sketch distance, skipping any that have already been
    merged into its component.
    """
    sketches = pc.list_flatten(tile["sketch"]).to_numpy().reshape(-1, SKETCH_WORDS)
    block_ids = tile["block"].to_numpy()
    components = tile["component"].to_numpy()
    labels = components.copy()
    is_pending = block_ids == tile["high"][0].as_py()
    counter = None
    for node in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_pending[node] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[node]))
        distances = odd_sketches.sketch_distances(sketches[node], sketches[candidates])
        is_close = distances <= similarity.max_distance
        candidates = candidates[is_close][np.argsort(distances[is_close])]
        step = 4
        while len(candidates):
            counter = counter or _OverlapCounter(
                tile["text"].combine_chunks(), similarity
            )
            matched_labels = labels[
                np.append(counter.similar(node, candidates[:step]), node)
            ]
            if len(matched_labels) > 1:
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
            candidates = candidates[step:][labels[candidates[step:]] != labels[node]]
            step = step * 8
    is_relabelled = labels != components
    return pa.table({"a": components[is_relabelled], "b": labels[is_relabelled]})


class _OverlapCounter:
    """Exact one-to-many Jaccard comparison of the shingle sets in a tile."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        sets = shingle_sets(texts, similarity.shingle_words)
        unique_hashes, codes = np.unique(sets.hashes, return_inverse=True)
        self._sets = sets._replace(hashes=codes)
        self._sizes = sets.sizes
        self._marked = np.zeros(len(unique_hashes), bool)
        self._similarity = similarity

    def similar(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        self._marked[self._sets.of(text_idx)] = True
        hits = self._marked[
            self._sets.hashes[concat_ranges(self._sets.offsets[candidates], sizes)]
        ]
        self._marked[self._sets.of(text_idx)] = False
        n_shared = list_sums(hits, lengths_to_offsets(sizes))
        return candidates[
            self._similarity.reached(n_shared, self._sizes[text_idx] + sizes - n_shared)
        ]
