"""Connected components of each airline's daily network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import was_flown
from skyledger.operators.curation import drop_undated
from skyledger.schemas import ROUTE_KEY

# Reduces sets of connected airports to disjoint components by merging each with those it overlaps.
_MERGE_COMPONENTS_SQL = """
    aggregate(stars, CAST(array() AS array<array<string>>), (pieces, star) ->
        array_append(
            filter(pieces, piece -> NOT arrays_overlap(piece, star)),
            array_union(star, flatten(filter(pieces, piece -> arrays_overlap(piece, star))))))"""


def daily_components(curated: DataFrame) -> DataFrame:
    """Label each airport with the lowest code in its connected component, per airline and day.

    Operated flights are first aggregated into adjacency lists (``stars``): an origin and its
    destinations. Curated flights only use airports in the lookup, so a network has at most one list
    per lookup airport, regardless of traffic. The many small networks are then solved in parallel,
    without iterating over the data.
    """
    network_key = ["event_date", "airline_name"]
    return (
        drop_undated(curated)
        .filter(was_flown() & F.isnotnull("airline_name"))
        .select(*network_key, *ROUTE_KEY)
        .distinct()
        .repartition(*network_key)
        .groupBy(*network_key, "origin_airport")
        .agg(F.collect_list("destination_airport").alias("destinations"))
        .groupBy(*network_key)
        .agg(
            F.expr("collect_list(array_append(destinations, origin_airport)) AS stars")
        )
        .selectExpr(*network_key, f"explode({_MERGE_COMPONENTS_SQL}) AS piece")
        .selectExpr(
            "*",
            "array_min(piece) AS component",
            "BIGINT(size(piece)) AS component_size",
        )
        .selectExpr(
            "airline_name",
            "event_date",
            "explode(piece) AS airport",
            "component",
            "component_size",
        )
    )
