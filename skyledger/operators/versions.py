"""Deduplication of flight versions. A flight record may be duplicated, re-sent or corrected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.hash_filter import HashFilter
from skyledger.operators.curation import with_event_date
from skyledger.schemas import FLIGHT_KEY, FLIGHTS_SCHEMA

# The source columns that can differ between versions of one flight, in schema order.
VERSIONED_COLUMNS = tuple(
    name
    for name in FLIGHTS_SCHEMA.names
    if name not in (*FLIGHT_KEY, "year", "month", "day")
)


def has_flight_key() -> Column:
    """Return true where date, airline, flight number and origin are all non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in FLIGHT_KEY))


def filter_keyed_flights(flights: DataFrame) -> DataFrame:
    """Add ``event_date`` and keep only records with a complete flight key."""
    return with_event_date(flights).filter(has_flight_key())


def get_max_row_per_key(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``order_columns`` with nulls lowest.

    This uses an aggregate rather than a window, so each task reduces its rows for a hot key to a
    single row before the shuffle.
    """
    max_row = F.expr(f"max(struct({', '.join(order_columns)})) AS greatest")
    return df.groupBy(*key_columns).agg(max_row).select(*key_columns, "greatest.*")


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``get_max_row_per_key``, optimized for mostly unique keys.

    Comparing whole rows requires a sort, so a hash aggregate over eight bytes per row first finds
    the potential duplicate keys. All other rows bypass the sort without a shuffle. The input is
    scanned three times.
    """
    key_hash = F.xxhash64(*key_columns)
    hash_counts = df.groupBy(key_hash.alias("key_hash")).count()
    duplicate_filter = HashFilter.of(hash_counts.filter("count > 1"), F.col("key_hash"))
    df = df.select(*key_columns, *order_columns)
    deduplicated = get_max_row_per_key(
        duplicate_filter.candidates(df, key_hash), key_columns, order_columns
    )
    return duplicate_filter.others(df, key_hash).union(deduplicated)


def current_flights(
    flights: DataFrame, columns: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Return the latest version of each flight, with its key, ``landed_at`` and ``columns``.

    Ties on ``landed_at`` are broken column by column in schema order. Columns after the last
    requested one could only break ties between versions that match on all requested columns, so
    they are not read.
    """
    last_requested_index = max(VERSIONED_COLUMNS.index(column) for column in columns)
    order_columns = ["landed_at", *VERSIONED_COLUMNS[: last_requested_index + 1]]
    latest = deduplicate_by_key(
        filter_keyed_flights(flights), FLIGHT_KEY, order_columns
    )
    return latest.select(*FLIGHT_KEY, "landed_at", *columns)
