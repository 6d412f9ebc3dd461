"""Read typed input tables from a data directory, where each is stored as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

TABLE_SCHEMAS = {
    "flights": schemas.DELIVERED_FLIGHTS_SCHEMA,
    "airlines": schemas.AIRLINES_SCHEMA,
    "airports": schemas.AIRPORTS_SCHEMA,
    "airport_updates": schemas.AIRPORT_UPDATES_SCHEMA,
    "flight_lines": schemas.RAW_LINES_SCHEMA,
    "airline_lines": schemas.RAW_LINES_SCHEMA,
    "airport_lines": schemas.RAW_LINES_SCHEMA,
    "run_history": schemas.RUN_HISTORY_SCHEMA,
    "exception_log": schemas.EXCEPTION_LOG_SCHEMA,
}


class Sources(NamedTuple):
    """The three input DataFrames for curation."""

    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids inference from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered flight records, including duplicates and corrections."""
    return read_table(spark, data_dir, "flights")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the flights table and the airline and airport lookup tables."""
    return Sources(*(read_table(spark, data_dir, name) for name in Sources._fields))
