"""Distributed connected components for graphs that do not fit on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import Batches, coalesce_batches, map_batches
from skyledger.scratch import materialize, materialize_and_observe


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each ``node`` to its ``component``, the smallest reachable node.

    The root nodes themselves are omitted. Each iteration contracts task-local edges into stars,
    hooks every node to its smallest neighbour, and shortcuts to that neighbour's parent (pointer
    jumping). Path lengths halve, and the edge count never grows.
    """
    while True:
        edges = materialize(
            map_batches(edges, _contract_edges, "a long, b long"), "links"
        )
        parents, n_unresolved = materialize_and_observe(
            edges.groupBy("a").agg(
                F.min("b").alias("parent"), F.max("b").alias("other")
            ),
            "parents",
            F.count_if(F.col("parent") < F.col("other")),
        )
        grandparents = parents.selectExpr("a AS parent", "parent AS grandparent")
        if not n_unresolved and parents.join(grandparents, "parent").isEmpty():
            return parents.selectExpr("a AS node", "parent AS component")
        shortcuts = parents.join(grandparents, "parent", "left").select(
            "a", F.coalesce("grandparent", "parent").alias("b")
        )
        hooks = (
            edges.join(parents, "a")
            .filter("b > parent")
            .selectExpr("b AS a", "parent AS b")
        )
        edges = shortcuts.union(hooks).distinct()


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, out_col: str
) -> DataFrame:
    """Add a column ``out_col`` with the component id of ``node_col``."""
    lookup_df = components.select(
        F.col("node").alias(node_col), F.col("component").alias(out_col)
    )
    return df.join(lookup_df, node_col, "left").withColumn(
        out_col, F.coalesce(out_col, node_col)
    )


def _contract_edges(batches: Batches) -> Batches:
    """Contract each bounded batch of edges into stars rooted at the smallest reachable node."""
    for edges in coalesce_batches(batches, 1 << 19):
        endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, (a, b) = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        non_root = nodes[roots] < nodes
        yield pa.record_batch({"a": nodes[non_root], "b": nodes[roots][non_root]})
