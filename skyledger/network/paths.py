"""All-pairs shortest paths between airports. Flights are read once, to build directed edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import was_flown
from skyledger.scratch import materialize_and_observe

ENDPOINT_COLUMNS = ("from_airport", "to_airport")

# An edge costs miles * _COST_PER_MILE + 1, so a single sum orders paths by miles, then leg count.
_COST_PER_MILE = 2**20


def fewest_legs(curated: DataFrame) -> DataFrame:
    """Find the fewest legs between any two airports connected by an airline's operated routes."""
    edges = (
        curated.filter(was_flown() & F.isnotnull("airline_name"))
        .selectExpr(
            "airline_name",
            "origin_airport AS from_airport",
            "destination_airport AS to_airport",
            "1 AS cost",
        )
        .distinct()
    )
    paths = all_pairs_shortest_paths(edges, network=["airline_name"])
    return paths.selectExpr("airline_name", *ENDPOINT_COLUMNS, "cost AS leg_count")


def shortest_miles(curated: DataFrame) -> DataFrame:
    """Find the shortest flown distance between any two connected airports, across all airlines."""
    edges = (
        curated.filter(was_flown() & (F.col("distance") > 0))
        .withColumnsRenamed(
            {"origin_airport": "from_airport", "destination_airport": "to_airport"}
        )
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.expr(f"BIGINT(min(distance)) * {_COST_PER_MILE} + 1 AS cost"))
    )
    return all_pairs_shortest_paths(edges).selectExpr(
        *ENDPOINT_COLUMNS,
        f"cost DIV {_COST_PER_MILE} AS miles",
        f"INT(cost % {_COST_PER_MILE}) AS leg_count",
        f"INT(direct_cost DIV {_COST_PER_MILE}) AS direct_miles",
    )


def all_pairs_shortest_paths(
    edges: DataFrame, network: Sequence[str] = ()
) -> DataFrame:
    """Find the minimum total ``cost`` for each connected pair of distinct airports per network.

    ``edges`` has one row per network and endpoint pair, with a positive integer ``cost`` that is
    returned as ``direct_cost``. Each iteration materializes only new or improved paths (the
    frontier), and the next extends only those by one edge, until the frontier is empty.
    """
    path_key = [*network, *ENDPOINT_COLUMNS]
    edges = edges.filter("from_airport <> to_airport").select(*path_key, "cost")
    edges, frontier_size = materialize_and_observe(edges, "links", F.count("*"))
    known_paths, frontier = edges, edges
    next_edges = edges.toDF(*network, "via", "to_airport", "tail_cost")
    while frontier_size:
        path_prefixes = frontier.toDF(*network, "from_airport", "via", "head_cost")
        candidates = (
            path_prefixes.join(next_edges, [*network, "via"])
            .filter("from_airport <> to_airport")
            .selectExpr(*path_key, "head_cost + tail_cost AS offer")
        )
        improved_paths = (
            known_paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*path_key)
            .agg(F.min("cost").alias("known"), F.min("offer").alias("cost"))
            .filter("known IS NULL OR cost < known")
            .drop("known")
        )
        frontier, frontier_size = materialize_and_observe(
            improved_paths, "paths", F.count("*")
        )
        known_paths = known_paths.unionByName(frontier)
    return (
        known_paths.unionByName(
            edges.withColumnRenamed("cost", "direct_cost"), allowMissingColumns=True
        )
        .groupBy(*path_key)
        .agg(F.min("cost").alias("cost"), F.min("direct_cost").alias("direct_cost"))
    )
