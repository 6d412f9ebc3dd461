"""Maintain a table with one current row per flight as duplicates and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.operators.curation import with_event_date
from skyledger.operators.versions import (
    VERSIONED_COLUMNS,
    has_flight_key,
    filter_keyed_flights,
    deduplicate_by_key,
)
from skyledger.schemas import (
    CURRENT_FLIGHTS_SCHEMA,
    DATE,
    DELIVERED_FLIGHTS_SCHEMA,
    FLIGHT_KEY,
    schema,
)
from skyledger.sources.merges import append_missing
from skyledger.sources.table import BY_DATE, Table


def current_flights_table(path: str, partition_by: tuple[str, ...] = BY_DATE) -> Table:
    """Return the current flights table, which may be partitioned by date or by any date part."""
    return Table(CURRENT_FLIGHTS_SCHEMA, path, partition_by=partition_by)


def keyless_flights_table(path: str) -> Table:
    """Return the quarantine table for records without a full key, partitioned by delivery month."""
    quarantine_schema = schema(*DELIVERED_FLIGHTS_SCHEMA, landed_month=DATE)
    return Table(quarantine_schema, path, partition_by=("landed_month",))


def merge_deliveries(
    incoming: DataFrame, current_table: Table, quarantine_table: Table
) -> None:
    """Upsert incoming records into the current flights, and quarantine those without a full key.

    The latest version of a flight is kept whether it is stored or incoming, so the merge is
    idempotent and independent of delivery order. Only the affected partitions are rewritten.
    """
    valid_records = filter_keyed_flights(incoming)
    versions = current_table.read_partitions_of(valid_records).unionByName(
        valid_records
    )
    key_columns = [*FLIGHT_KEY, "year", "month", "day"]
    current_table.replace_partitions(
        deduplicate_by_key(versions, key_columns, ["landed_at", *VERSIONED_COLUMNS])
    )
    invalid_records = (
        with_event_date(incoming).filter(~has_flight_key()).drop("event_date")
    )
    invalid_records = invalid_records.withColumn(
        "landed_month", F.trunc(utc_date("landed_at"), "month")
    )
    append_missing(
        quarantine_table,
        invalid_records,
        quarantine_table.read_partitions_of(invalid_records),
    )
