"""Entry points that run curation and its individual steps on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.outcomes import (
    has_cancellation_reason,
    cancellation_reason_label,
    total_delay,
)
from skyledger.operators import airport_history, curation
from skyledger.sources.dataset import read_flights, read_sources, read_table


def curate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to their airline and both airports to build the 45-column curated table."""
    return curation.curate(*read_sources(spark, data_dir))


def project_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the arrival, departure and total delay of every curated flight."""
    return curation.delays(curate_flights(spark, data_dir))


def preview_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delays of 20 arbitrary curated flights."""
    return curation.preview_delays(curate_flights(spark, data_dir))


def filter_after_watermark(
    spark: SparkSession, data_dir: str, watermark: date | None = date(2015, 9, 30)
) -> DataFrame:
    """Return the curated flights that an incremental load after the watermark would add."""
    return curation.after_watermark(curate_flights(spark, data_dir), watermark)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark that a full load would set."""
    return curation.high_water_mark(curate_flights(spark, data_dir))


def join_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the airline name, keeping flights whose airports are missing from the lookup."""
    airlines = read_table(spark, data_dir, "airlines")
    return curation.join_airline(read_flights(spark, data_dir), airlines)


def join_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the origin details, keeping all flights whose origin is in the lookup."""
    airports = read_table(spark, data_dir, "airports")
    return curation.join_airport(read_flights(spark, data_dir), airports, "origin")


def join_destination_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the destination details, keeping all flights whose destination is in the lookup."""
    airports = read_table(spark, data_dir, "airports")
    return curation.join_airport(read_flights(spark, data_dir), airports, "destination")


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per reported year, month and day, with the derived date where valid."""
    by_day = read_flights(spark, data_dir).groupBy("year", "month", "day")
    return curation.with_event_date(by_day.agg(F.count("*").alias("flight_count")))


def derive_total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by total delay in minutes."""
    by_delay = read_flights(spark, data_dir).groupBy(total_delay().alias("total_delay"))
    return by_delay.agg(F.count("*").alias("flight_count"))


def decode_cancellation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per reported cancellation reason, with its label where defined."""
    by_reason = (
        read_flights(spark, data_dir)
        .filter(has_cancellation_reason())
        .groupBy("cancellation_reason")
    )
    return by_reason.agg(F.count("*").alias("flight_count")).withColumn(
        "label", cancellation_reason_label()
    )


def airport_names_as_of_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to its airport names as of the flight date."""
    return airport_history.join_names_as_of_flight(
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "airport_updates"),
    )
