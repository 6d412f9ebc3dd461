"""The five standard reports over curated flights.

Each report is a single scan with partial aggregation before the shuffle. Reports group by name, so
codes that share a name are merged.

``weight`` names a column holding the number of flights each row represents. It lets the same
reports run over pre-aggregated summaries (see ``summarize``) instead of individual flights.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import (
    CANCELLATION_REASONS,
    has_cancellation_reason,
    is_delayed,
    is_on_time,
    cancellation_reason_label,
)
from skyledger.schemas import INT, LONG, ROUTE_KEY, TEXT, schema

MONTHLY_KEY = ("year", "month", "airline_name", "origin_airport_name")

GROUPINGS_SCHEMA = schema(
    year=INT,
    month=INT,
    airline_name=TEXT,
    origin_airport_name=TEXT,
    cancellation_reason=TEXT,
)

SUMMARY_SCHEMA = schema(
    *GROUPINGS_SCHEMA,
    origin_airport=TEXT,
    destination_airport=TEXT,
    arrival_delay=INT,
    total_delay=INT,
    flights=LONG,
)


def _flight_weight(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)


def monthly_flights(curated: DataFrame, weight: str | None = None) -> DataFrame:
    """Count flights per month, airline and origin airport, including cancelled flights."""
    counts = curated.groupBy(*MONTHLY_KEY).agg(
        F.sum(_flight_weight(weight)).alias("flight_count")
    )
    return counts.select("flight_count", *MONTHLY_KEY)


def on_time_ratio(
    curated: DataFrame, weight: str | None = None, year: int | None = None
) -> DataFrame:
    """Compute the fraction of each airline's flights that were on time, optionally for one year.

    Despite its name, ``ontime_percnt`` ranges from 0 to 1. Flights with a null arrival delay count
    as not on time. Airlines with a null name or no on-time flights are excluded.
    """
    if year is not None:
        curated = curated.filter(F.col("year") == year)
    weights = _flight_weight(weight)
    return (
        curated.filter("airline_name IS NOT NULL")
        .groupBy("airline_name")
        .agg(
            F.sum(F.when(is_on_time(), weights)).alias("on_time"),
            F.sum(weights).alias("total"),
        )
        .filter("on_time > 0")
        .selectExpr("round(on_time / total, 6) AS ontime_percnt", "airline_name")
    )


def delayed_flights(curated: DataFrame, weight: str | None = None) -> DataFrame:
    """Count flights with a positive total delay per airline, sorted by count descending."""
    return (
        curated.filter(is_delayed())
        .groupBy("airline_name")
        .agg(F.sum(_flight_weight(weight)).alias("delayed_flights_count"))
        .select("delayed_flights_count", "airline_name")
        .orderBy(F.desc("delayed_flights_count"), "airline_name")
    )


def cancellation_reasons(curated: DataFrame, weight: str | None = None) -> DataFrame:
    """Count flights with a cancellation reason, per reason label and origin airport.

    Unknown reason codes are grouped under a single null label.
    """
    return (
        curated.filter(has_cancellation_reason())
        .groupBy(
            cancellation_reason_label().alias("cancellation_reason"),
            "origin_airport_name",
        )
        .agg(F.sum(_flight_weight(weight)).alias("total_cancelled"))
        .select("total_cancelled", "cancellation_reason", "origin_airport_name")
    )


def count_flights_by_route(curated: DataFrame, weight: str | None = None) -> DataFrame:
    """Count flights per directed route and airline."""
    return curated.groupBy(*ROUTE_KEY, "airline_name").agg(
        F.sum(_flight_weight(weight)).alias("flights")
    )


def single_flight_routes(curated: DataFrame, weight: str | None = None) -> DataFrame:
    """Count, per airline, the directed routes that were flown exactly once across all airlines."""
    # Pre-aggregate so that the string max, a sort-based aggregate, does not run on every flight.
    return (
        count_flights_by_route(curated, weight)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("flights").alias("flights"),
            F.max("airline_name").alias("airline_name"),
        )
        .filter("flights = 1")
        .groupBy("airline_name")
        .agg(F.count("*").alias("total_unique_routes"))
        .select("total_unique_routes", "airline_name")
    )


class Report(NamedTuple):
    """A standard report's builder function and the column that holds its count or ratio."""

    build: Callable[..., DataFrame]
    measure: str


REPORTS = {
    "monthly_flights": Report(monthly_flights, "flight_count"),
    "on_time_ratio": Report(on_time_ratio, "ontime_percnt"),
    "delayed_flights": Report(delayed_flights, "delayed_flights_count"),
    "cancellation_reasons": Report(cancellation_reasons, "total_cancelled"),
    "single_flight_routes": Report(single_flight_routes, "total_unique_routes"),
}


def summarize(curated: DataFrame) -> DataFrame:
    """Pre-aggregate flight counts to the grain that the standard reports need.

    Delays are reduced to their sign and unknown reasons to one code. Any report over the union of
    such summaries, with ``weight="flights"``, equals the report over the underlying flights.
    """
    reason = F.col("cancellation_reason")
    normalized = curated.withColumns(
        {
            "arrival_delay": F.expr("INT(sign(arrival_delay))"),
            "total_delay": F.expr("INT(sign(total_delay))"),
            "cancellation_reason": F.when(
                ~reason.isin(*CANCELLATION_REASONS), "?"
            ).otherwise(reason),
        }
    )
    return normalized.groupBy(*SUMMARY_SCHEMA.names[:-1]).agg(
        F.count("*").alias("flights")
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union standard reports, keyed by name, filling missing grouping columns with null."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        group_cols = [
            (
                field.name
                if field.name in df.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in GROUPINGS_SCHEMA
        ]
        measure = F.col(REPORTS[name].measure).cast("double")
        return df.select(
            F.lit(name).alias("report"), *group_cols, measure.alias("measure")
        )

    return reduce(
        DataFrame.unionByName, (align_schema(name, df) for name, df in reports.items())
    )
