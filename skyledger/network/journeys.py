"""Earliest-arrival routing over each day's timetable, subject to a minimum transfer time."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.outcomes import was_flown
from skyledger.functions.times import planned_arrival, planned_departure, to_timestamp
from skyledger.operators.versions import current_flights
from skyledger.scratch import materialize, materialize_and_observe


def timetable(flights: DataFrame) -> DataFrame:
    """Return the date, origin, destination ``airport`` and scheduled times of operated flights.

    Flights without a valid schedule are dropped. Those with the same route and departure minute are
    aggregated into one row, with their count in ``flights`` and their earliest arrival. The
    timetable therefore scales with the number of routes rather than with traffic.
    """
    columns = [
        "destination_airport",
        "scheduled_departure",
        "scheduled_time",
        "cancelled",
    ]
    return (
        current_flights(flights, columns)
        .filter(was_flown() & (F.col("scheduled_time") > 0))
        .select(
            "event_date",
            "origin_airport",
            F.col("destination_airport").alias("airport"),
            planned_departure().alias("departure"),
            planned_arrival().alias("arrival"),
        )
        .dropna()
        .groupBy("event_date", "origin_airport", "airport", "departure")
        .agg(F.min("arrival").alias("arrival"), F.count("*").alias("flights"))
    )


def busiest_origin(legs: DataFrame) -> str | None:
    """Return the origin with the most flights (lowest code on ties), or None for empty input."""
    origin_counts = legs.groupBy("origin_airport").agg(
        F.sum("flights").alias("flights")
    )
    top_row = origin_counts.orderBy(F.desc("flights"), "origin_airport").first()
    return top_row and top_row.origin_airport


def drop_dominated_legs(legs: DataFrame) -> DataFrame:
    """Drop legs for which a later departure on the same route and date arrives no later."""
    route_window = Window.partitionBy("event_date", "origin_airport", "airport")
    latest_first = route_window.orderBy(F.desc("departure"))
    min_later_arrival = F.min("arrival").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    annotated_legs = legs.withColumn("rival", min_later_arrival)
    return annotated_legs.filter("rival IS NULL OR arrival < rival").drop(
        "rival", "flights"
    )


def earliest_arrivals(
    flights: DataFrame, hub: str | None = None, min_transfer: int = 30
) -> DataFrame:
    """Find the earliest arrival from the hub per date and airport, and the fewest legs it takes.

    The hub defaults to the busiest origin. All dates are processed together, one leg per iteration.
    An iteration keeps only its earliest arrival per date and airport, and only if that improves on
    all previous iterations, so a flight is joined to at most one row per iteration.
    """
    legs = materialize(timetable(flights), "timetable")
    hub_code = F.lit(busiest_origin(legs) if hub is None else hub).cast("string")
    # Prune legs back to the hub: any onward flight could have been taken as the first leg.
    legs = materialize(
        drop_dominated_legs(legs.filter(F.col("airport") != hub_code)), "useful-legs"
    )
    candidates = legs.filter(F.col("origin_airport") == hub_code)
    stop_key = ["event_date", "airport"]
    known_arrivals = legs.selectExpr(
        *stop_key, "arrival AS reached", "0 AS leg_count"
    ).limit(0)
    for leg_count in count(1):
        improved_arrivals = (
            known_arrivals.unionByName(
                candidates.select(*stop_key, "arrival"), allowMissingColumns=True
            )
            .groupBy(*stop_key)
            .agg(F.min("reached").alias("known"), F.min("arrival").alias("reached"))
            .filter("known IS NULL OR reached < known")
            .selectExpr(*stop_key, "reached", f"{leg_count} AS leg_count")
        )
        frontier, frontier_size = materialize_and_observe(
            improved_arrivals, "arrivals", F.count("*")
        )
        if not frontier_size:
            break
        known_arrivals = known_arrivals.unionByName(frontier)
        candidates = (
            frontier.selectExpr("event_date", "airport AS origin_airport", "reached")
            .join(legs, ["event_date", "origin_airport"])
            .filter(f"departure >= reached + {min_transfer}")
        )
    # Each new row for a stop has a strictly earlier arrival, so the earliest has the most legs.
    best_arrivals = known_arrivals.groupBy(*stop_key).agg(
        F.min("reached").alias("reached"), F.max("leg_count").alias("leg_count")
    )
    return best_arrivals.select(
        *stop_key,
        hub_code.alias("hub"),
        to_timestamp("reached").alias("earliest_arrival"),
        "leg_count",
    )
