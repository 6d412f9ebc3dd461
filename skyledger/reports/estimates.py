"""Approximate aggregates from sketches and samples whose size does not grow with flight volume."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skyledger.functions.outcomes import is_on_time
from skyledger.operators.curation import drop_undated, with_event_date
from skyledger.schemas import CURATED_SCHEMA, INT, LONG, ROUTE_KEY, TEXT, schema
from skyledger.scratch import materialize_and_observe

AIRCRAFT_SKETCHES_SCHEMA = schema(
    origin_airport=TEXT, year=INT, month=INT, flight_count=LONG, sketch=BinaryType()
)

# Each sampled flight includes its airline's total flight count (the population size).
AIRLINE_SAMPLE_SCHEMA = schema(*CURATED_SCHEMA, airline_flight_count=LONG)

_SKETCH_MERGE_GROUPS = 256


def aircraft_sketches(flights: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of tail numbers per origin airport and month.

    A sketch has at most ``2 ** precision`` registers; the default gives about 0.8% relative error.
    """
    # Hash the tail numbers because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tail_number"), precision)
    return (
        drop_undated(with_event_date(flights))
        .filter("origin_airport IS NOT NULL AND tail_number IS NOT NULL")
        .groupBy("origin_airport", "year", "month")
        .agg(F.count("*").alias("flight_count"), sketch.alias("sketch"))
    )


def distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport, by month and overall (null year and month)."""
    overall = sketches.groupBy("origin_airport").agg(
        F.sum("flight_count").alias("flight_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        sketches.unionByName(overall, allowMissingColumns=True)
        .withColumn("aircraft_estimate", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def delay_quantiles(flights: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of arrival delay per destination and month."""
    quantiles = F.percentile_approx(
        "arrival_delay", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        drop_undated(with_event_date(flights))
        .filter("destination_airport IS NOT NULL AND arrival_delay IS NOT NULL")
        .groupBy("destination_airport", "year", "month")
        .agg(F.count("*").alias("flight_count"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def busiest_routes(
    flights: DataFrame, min_share: float = 0.002, error_share: float = 0.0004
) -> DataFrame:
    """Find the airline routes with at least ``min_share`` of all flights in a single pass.

    Counts come from frequent-items sketches, with an error of at most ``error_share`` of all
    flights. There are no false negatives, but a route below the threshold by less than twice that
    error may be included. Partial sketches are merged in a fixed number of groups, whose counts are
    then summed, so that no single task receives every sketch.
    """
    key_cols = ["airline", *ROUTE_KEY]
    # With k counters the error bound is 3.5 / k, or twice that for an item the sketch omits.
    k = math.ceil(7 / error_share)
    frequent_items = F.expr(
        f"approx_top_k(to_json(array({', '.join(key_cols)})), {k}, {k})"
    )
    summaries, total_flights = materialize_and_observe(
        flights.filter(" AND ".join(f"{column} IS NOT NULL" for column in key_cols))
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("flights")),
        "frequent-routes",
        F.expr("coalesce(sum(flights), 0)"),
    )
    return (
        summaries.select(F.inline("frequent"))
        .groupBy(F.from_json("item", "array<string>").alias("codes"))
        .agg(F.sum("count").alias("flight_estimate"))
        .filter(F.col("flight_estimate") >= (min_share - error_share) * total_flights)
        .selectExpr(
            *(f"codes[{index}] AS {column}" for index, column in enumerate(key_cols)),
            "flight_estimate",
            f"{total_flights}L AS total_flights",
        )
    )


def sample_per_airline(
    curated: DataFrame, size: int, seed: int, oversampling: float = 1.5
) -> DataFrame:
    """Sample ``size`` rows per non-null airline name, uniformly and without replacement.

    Each row is assigned a random value and the lowest values are kept. Airlines with fewer than
    ``size`` rows keep them all. A threshold on the value limits the shuffle to about
    ``oversampling * size`` rows per airline. If that leaves an airline with too few rows, sampling
    is retried with a higher oversampling factor.
    """
    if size < 1 or oversampling <= 0:
        raise ValueError("size and oversampling must be positive")
    population = curated.filter("airline_name IS NOT NULL")
    totals = population.groupBy("airline_name").agg(
        F.count("*").alias("airline_flight_count")
    )
    expected_count_expr = F.expr(
        f"coalesce(sum(least(airline_flight_count, {size})), 0)"
    )
    totals, expected_count = materialize_and_observe(
        totals, "airline-totals", expected_count_expr
    )
    candidates = population.withColumn("draw", F.rand(seed)).join(
        totals, "airline_name"
    )
    row_number = F.row_number().over(Window.partitionBy("airline_name").orderBy("draw"))
    while True:
        sample, sampled_count = materialize_and_observe(
            candidates.filter(
                F.col("draw") * F.col("airline_flight_count") < oversampling * size
            )
            .withColumn("place", row_number)
            .filter(F.col("place") <= size)
            .select(*curated.columns, "airline_flight_count"),
            "airline-sample",
            F.count("*"),
        )
        if sampled_count >= expected_count:
            return sample
        oversampling *= 4


def on_time_estimate(sample: DataFrame) -> DataFrame:
    """Estimate each airline's on-time ratio from the output of ``sample_per_airline``."""
    return sample.groupBy("airline_name").agg(
        F.max("airline_flight_count").alias("flight_count"),
        F.count("*").alias("sample_size"),
        (F.count_if(is_on_time()) / F.count("*")).alias("on_time_estimate"),
    )
