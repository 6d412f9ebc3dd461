"""Rebooking options for cancelled flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import is_cancelled, was_flown
from skyledger.functions.times import planned_departure, to_timestamp
from skyledger.operators.timelines import Timeline
from skyledger.operators.versions import current_flights
from skyledger.schemas import FLIGHT_KEY, ROUTE_KEY
from skyledger.scratch import materialize


def next_flights(flights: DataFrame) -> DataFrame:
    """Find the next operated flight on the same route for each cancelled flight.

    Any airline qualifies and there is no limit on the wait. Ties are broken by the lowest airline
    code and flight number. The replacement columns are null if there is no later flight. The search
    runs over one row per route and minute, and the result is joined back to the cancelled flights.
    """
    legs = materialize(
        current_flights(
            flights, ["destination_airport", "scheduled_departure", "cancelled"]
        )
        .withColumn("departure", planned_departure())
        .dropna(subset=["destination_airport", "departure"])
        .drop("landed_at", "scheduled_departure"),
        "planned-legs",
    )
    candidate = F.when(was_flown(), F.struct("airline", "flight_number", "departure"))
    best_per_minute = legs.groupBy("departure", *ROUTE_KEY).agg(
        F.min(candidate).alias("best")
    )
    replacements = Timeline(ROUTE_KEY, "departure").with_next(
        best_per_minute, F.col("best"), "replacement"
    )
    return (
        legs.filter(is_cancelled())
        .join(replacements, ["departure", *ROUTE_KEY], "left")
        .select(
            *FLIGHT_KEY,
            "destination_airport",
            F.col("replacement.airline").alias("next_airline"),
            F.col("replacement.flight_number").alias("next_flight_number"),
            to_timestamp("replacement.departure").alias("next_departure"),
            F.expr("replacement.departure - departure AS wait_minutes"),
        )
    )
