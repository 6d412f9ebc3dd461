"""PageRank centrality of airports in the flight network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import ROUTE_KEY
from skyledger.scratch import materialize, materialize_and_observe

_STEPS_PER_CHECK = 10


def pagerank(
    curated: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute PageRank, weighting each origin-to-destination edge by its flight count.

    Flights are read once, to count them per route. The iteration solves
    ``rank = 1 + damping * inflow`` and normalizes the result to sum to 1. This equals PageRank with
    dangling nodes (airports without departures) distributing their score uniformly, but needs no
    global sum per step. Once no rank changes by more than ``tolerance / 2``, every score is within
    a relative error of ``tolerance`` of its fixed point.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(_links(curated), "links")
    ranks = edges.filter("airport = target").selectExpr(
        "airport", f"1D / (1 - {damping}) AS rank"
    )
    max_delta = F.expr("coalesce(max(abs(rank - previous)), 0) AS movement")
    metrics_expr = F.struct(max_delta, F.sum("rank").alias("total"))
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ranks = _step(ranks, edges, damping)
        ranks, metrics = materialize_and_observe(ranks, "ranks", metrics_expr)
        if metrics.movement <= tolerance / 2:
            score = F.col("rank") / metrics.total
            return ranks.select("airport", "departures", score.alias("score"))


def _links(curated: DataFrame) -> DataFrame:
    """Build edges weighted by each airport's share of departures per target.

    Every airport gets a self-loop, with zero weight unless flights use it. This keeps airports
    without arrivals in the iteration and carries their own values from step to step.
    """
    total_departures = F.sum("flights").over(Window.partitionBy("airport"))
    return (
        curated.groupBy(*ROUTE_KEY)
        .count()
        .selectExpr(
            """stack(3, origin_airport, destination_airport, count,
                        origin_airport, origin_airport, 0L,
                        destination_airport, destination_airport, 0L) AS (airport, target, n)"""
        )
        .groupBy("airport", "target")
        .agg(F.sum("n").alias("flights"))
        .withColumn("outgoing", total_departures)
        .selectExpr(
            "airport", "target", "outgoing", "flights / greatest(outgoing, 1) AS share"
        )
    )


def _step(ranks: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    return (
        ranks.selectExpr("airport", "rank AS sent")
        .join(edges, "airport")
        .groupBy("target")
        .agg(
            F.expr(f"1 + {damping} * sum(sent * share) AS rank"),
            F.expr("max(sent) FILTER (WHERE airport = target) AS previous"),
            F.expr("max(outgoing) FILTER (WHERE airport = target) AS departures"),
        )
        .withColumnRenamed("target", "airport")
    )
