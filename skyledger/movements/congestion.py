"""Airport congestion metrics. Overlaps are counted with running sums to avoid pairwise joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    MINUTES_PER_HOUR,
    actual_departure,
    planned_departure,
    to_date,
    to_timestamp,
)
from skyledger.operators.timelines import Timeline
from skyledger.operators.versions import current_flights
from skyledger.schemas import FLIGHT_KEY
from skyledger.scratch import materialize


def peak_periods(
    flights: DataFrame, period_minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Find each airport's busiest period of scheduled departures and arrivals on each UTC day.

    A period starts at one of the day's movements, lasts ``period_minutes`` and may run past
    midnight. Movements are pre-aggregated per minute, and a day's earliest minutes are replicated
    to the previous day, so a window partition holds little more than one day's minutes however
    busy the airport is.
    """
    per_minute = (
        current_flights(
            flights, ["destination_airport", "scheduled_departure", "scheduled_time"]
        )
        .withColumn("departure", planned_departure())
        .selectExpr(
            """stack(2, origin_airport, departure,
                        destination_airport, departure + scheduled_time) AS (airport, minute)"""
        )
        .dropna()
        .groupBy("airport", "minute")
        .agg(F.count("*").alias("movements"))
    )
    period_start_days = F.sequence(
        F.unix_date(to_date(f"(minute - {period_minutes - 1})")),
        F.unix_date(to_date("minute")),
    )
    window = (
        Window.partitionBy("day", "airport")
        .orderBy("minute")
        .rangeBetween(0, period_minutes - 1)
    )
    return (
        per_minute.withColumn("day", F.explode(period_start_days))
        .withColumn("in_period", F.sum("movements").over(window))
        .filter(F.col("day") == F.unix_date(to_date("minute")))
        .groupBy("day", "airport")
        .agg(
            F.sum("movements").alias("movement_count"),
            F.expr("min_by(minute, struct(-in_period, minute)) AS peak_minute"),
            F.max("in_period").alias("peak_count"),
        )
        .select(
            "airport",
            F.date_from_unix_date("day").alias("movement_date"),
            "movement_count",
            to_timestamp("peak_minute").alias("peak_start"),
            "peak_count",
        )
    )


def taxi_queues(flights: DataFrame) -> DataFrame:
    """For each departure, count the other aircraft taxiing out at its airport as it leaves the gate.

    A flight enters the queue when it leaves the gate and exits ``taxi_out`` minutes later. These
    deltas are summed per airport and minute. Their running total is the queue length, which is
    joined back to each flight.
    """
    taxiing = materialize(
        current_flights(flights, ["scheduled_departure", "departure_delay", "taxi_out"])
        .withColumn("minute", actual_departure())
        .filter("taxi_out > 0 AND minute IS NOT NULL")
        .select(*FLIGHT_KEY, "minute", "taxi_out"),
        "taxiing",
    )
    queue_deltas = (
        taxiing.selectExpr(
            "origin_airport",
            "stack(2, minute, 1, minute + taxi_out, -1) AS (minute, change)",
        )
        .groupBy("minute", "origin_airport")
        .agg(F.sum("change").alias("change"))
    )
    queue_lengths = Timeline(["origin_airport"], "minute").with_running_total(
        queue_deltas, F.col("change"), "in_queue"
    )
    return taxiing.join(queue_lengths, ["minute", "origin_airport"], "left").select(
        *FLIGHT_KEY,
        to_timestamp("minute").alias("left_gate_at"),
        "taxi_out",
        F.expr("in_queue - 1 AS queue_length"),
    )
