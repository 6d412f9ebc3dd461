"""Curation: one denormalized row per flight, with its airline and both airports.

Join keys must match exactly. A flight with an unmatched or null code is dropped, and a duplicate
lookup code duplicates its flights; ``skyledger.quality.lookups`` reports both cases.

The joins have no broadcast hint. Spark broadcasts a lookup after checking its size against
``spark.sql.autoBroadcastJoinThreshold``, which makes curation a single pass without a shuffle. A
larger lookup falls back to a shuffle join, where adaptive query execution splits skewed keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import total_delay
from skyledger.functions.times import date_literal, event_date, planned_departure
from skyledger.schemas import (
    AIRPORT_DETAIL_COLUMNS,
    AIRPORT_ROLES,
    CURATED_SCHEMA,
    ROUTE_KEY,
)


def with_event_date(flights: DataFrame) -> DataFrame:
    """Add ``event_date``, which is null where the date is incomplete or invalid."""
    return flights.withColumn("event_date", event_date())


def with_planned_departure(flights: DataFrame) -> DataFrame:
    """Add the scheduled departure minute as ``departure`` and drop rows where it is null."""
    with_departure = with_event_date(flights).withColumn(
        "departure", planned_departure()
    )
    return with_departure.filter("departure IS NOT NULL")


def drop_undated(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_date``."""
    return rows.filter("event_date IS NOT NULL")


def after_watermark(rows: DataFrame, watermark: date | None) -> DataFrame:
    """Return rows dated strictly after the watermark, or all rows (even undated) if it is None."""
    if watermark is None:
        return rows
    # A filter on the derived date cannot be pushed down, so also filter on the stored columns.
    year, month = watermark.year, watermark.month
    prefiltered = rows.filter(f"year > {year} OR (year = {year} AND month >= {month})")
    return prefiltered.filter(F.col("event_date") > date_literal(watermark))


def high_water_mark(rows: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``event_date``, which is null if there is none."""
    return rows.agg(F.max("event_date").alias("watermark"))


def join_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the trimmed ``airline_name``."""
    airline_names = airlines.selectExpr(
        "iata_code AS airline", "trim(airline) AS airline_name"
    )
    return flights.join(airline_names, "airline")


def join_airport(flights: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    """Add the trimmed name and the details of the ``"origin"`` or ``"destination"`` airport."""
    join_key = f"{role}_airport"
    attributes = airports.selectExpr(
        f"iata_code AS {join_key}",
        f"trim(airport) AS {join_key}_name",
        *(f"{column} AS {join_key}_{column}" for column in AIRPORT_DETAIL_COLUMNS),
    )
    return flights.join(attributes, join_key)


def _join_lookups(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    enriched = join_airline(flights, airlines)
    for role in AIRPORT_ROLES:
        enriched = join_airport(enriched, airports, role)
    return enriched


def curate(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the 45 curated columns, then the flight columns in ``keep``. Supports streaming."""
    enriched = flights.withColumns(
        {"event_date": event_date(), "total_delay": total_delay()}
    )
    return _join_lookups(enriched, airlines, airports).selectExpr(
        *CURATED_SCHEMA.names, *keep
    )


def curate_counts(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    group_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Count ``flights`` per airline, route and ``group_by`` columns, then join the lookups.

    For count-only reports, pre-aggregating joins the lookups to a few rows instead of every flight.
    """
    counts = flights.groupBy("airline", *ROUTE_KEY, *group_by).agg(
        F.count("*").alias("flights")
    )
    return _join_lookups(counts, airlines, airports)


def delays(curated: DataFrame) -> DataFrame:
    """Select the arrival, departure and total delay columns."""
    return curated.select("arrival_delay", "departure_delay", "total_delay")


def preview_delays(curated: DataFrame, rows: int = 20) -> DataFrame:
    """Return the delays of up to ``rows`` arbitrary rows. Spark stops reading at the limit."""
    return delays(curated).limit(rows)
