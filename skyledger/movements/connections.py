"""Count scheduled and missed connections without enumerating flight pairs.

At a hub the number of connections grows quadratically with traffic, so arrivals are not joined to
departures. Scheduled time is bucketed into blocks as long as the transfer window, so each window is
the tail of one block plus the head of the next. An arrival emits a range query for each of the two
blocks, which counts the departures in that range and how many of them left before its passengers
were ready.

A running count in scheduled order gives the first number. For the second, the queries and
departures that can still be part of a missed connection are sorted by actual time, so a running
count covers exactly the departures that have already left. To restrict it to a range, the block's
minutes are arranged in a square grid (square-root decomposition). One running count per grid row
covers the rows before the query's cutoff, and one per grid column covers the rest. Identical events
are pre-aggregated into one weighted row, so block size scales with the number of minutes and routes
rather than flights.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import planned_departure
from skyledger.operators.versions import current_flights

# Sentinel larger than any real epoch minute, used to sort flights that have no actual time.
_FAR_FUTURE = 2**40

# Event kinds, in tie-break order for equal times: passengers who are ready exactly when a flight
# departs still make the connection.
_TAIL, _HEAD, _DEPARTURE = range(3)

# Events take many times their shuffle size in memory, so tasks are sized by row count instead.
_ROWS_PER_TASK = 600_000
_MOVEMENTS_PER_FLIGHT = 2
_EVENTS_PER_FLIGHT = 6

_PARTITION_KEYS = ("block", "airport", "airline", "far_end")
_PARTITION_CLAUSE = f"PARTITION BY {', '.join(_PARTITION_KEYS)}"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

_COUNT_COLUMNS = ("connection_count", "missed_count")


def missed_connections(
    flights: DataFrame, min_transfer: int = 30, max_transfer: int = 180
) -> DataFrame:
    """Count scheduled and missed connections per airline, transfer airport and inbound flight date.

    A connection is a pair of flights on the same airline where the second is scheduled to depart
    between ``min_transfer`` and ``max_transfer`` minutes after the first arrives, and does not
    return to the first flight's origin. It is missed if either is cancelled, the first is diverted,
    or the actual transfer time is less than ``min_transfer`` minutes.
    """
    if max_transfer < min_transfer:
        raise ValueError("max_transfer must not be below min_transfer")
    block_length = max_transfer - min_transfer + 1
    grid_size = math.ceil(math.sqrt(block_length))
    legs = _prepare_legs(flights, min_transfer)
    events = _block_events(legs, min_transfer, block_length, grid_size, flights.count())
    # Sort explicitly, or the window would sort only after adding a column per running count.
    event_counts = (
        _with_connection_counts(events)
        .sortWithinPartitions(*_PARTITION_KEYS, "moment", "kind")
        .withColumn("missed_count", _count_in_full_rows(grid_size))
        .sortWithinPartitions(*_PARTITION_KEYS, "grid_row", "moment", "kind")
        .withColumn(
            "missed_count", F.col("missed_count") + _partial_row_correction(grid_size)
        )
    )
    # Departures back to the inbound flight's origin are also counted separately; subtract them.
    weight = F.expr("IF(far_end IS NULL, n, -n)")
    return (
        event_counts.filter(f"kind <> {_DEPARTURE}")
        .groupBy("airline", "airport", "event_date")
        .agg(*(F.sum(weight * F.col(name)).alias(name) for name in _COUNT_COLUMNS))
        .filter("connection_count > 0")
    )


def _prepare_legs(flights: DataFrame, min_transfer: int) -> DataFrame:
    """Return flights with their scheduled times and the actual ``leaves`` and ``ready`` times.

    A connection is missed if and only if the second flight ``leaves`` before the passengers of the
    first are ``ready``. Cancellations and diversions get the most extreme sentinels, so they always
    cause a miss. Unknown times get less extreme sentinels, so they never cause one on their own.
    """
    columns = ["destination_airport", "scheduled_departure", "scheduled_time"]
    columns += ["departure_delay", "arrival_delay", "diverted", "cancelled"]
    return (
        current_flights(flights, columns)
        .withColumn("departure", planned_departure())
        .withColumn("arrival", F.expr("departure + scheduled_time"))
        .dropna(subset=["destination_airport", "arrival"])
        .selectExpr(
            "*",
            f"""IF(cancelled = 1, {-2 * _FAR_FUTURE},
                   coalesce(departure + departure_delay, {_FAR_FUTURE})) AS leaves""",
            f"""IF(cancelled = 1 OR diverted = 1, {2 * _FAR_FUTURE},
                   coalesce(arrival + arrival_delay + {min_transfer}, {-_FAR_FUTURE})) AS ready""",
        )
    )


def _repartition_by_row_count(
    df: DataFrame, row_count: int, *key_columns: str
) -> DataFrame:
    """Repartition by key into enough partitions for ``row_count`` rows, at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(cores, math.ceil(row_count / _ROWS_PER_TASK)), *key_columns
    )


def _movements(legs: DataFrame, min_transfer: int, flight_count: int) -> DataFrame:
    """Unpivot flights into departure and arrival (tail) events, counting identical ones in ``n``.

    Aggregation happens only after the shuffle. Duplicates are rare, so map-side aggregation would
    hold a whole input split in memory.
    """
    earliest_departure = f"arrival + {min_transfer}"
    movements = legs.selectExpr(
        "airline",
        f"""stack(2,
            {_DEPARTURE}, origin_airport, destination_airport, departure, leaves, NULL,
            {_TAIL}, destination_airport, origin_airport, {earliest_departure}, ready, event_date
        ) AS (kind, airport, far_end, minute, moment, event_date)""",
    )
    movements = _repartition_by_row_count(
        movements, _MOVEMENTS_PER_FLIGHT * flight_count, *movements.columns
    )
    return movements.groupBy(*movements.columns).agg(F.count("*").alias("n"))


def _block_events(
    legs: DataFrame,
    min_transfer: int,
    block_length: int,
    grid_size: int,
    flight_count: int = 0,
) -> DataFrame:
    """Build a departure event and two range queries per flight, with block and grid positions.

    A query's position is its cutoff: a tail starts at that minute and a head ends just before it.
    Each event appears twice: in its airport-wide group, and in the group for its ``far_end``.
    The second copy is created in the task that counts the block, so it is never shuffled.
    """
    kinds = f"IF(kind = {_TAIL}, array({_TAIL}, {_HEAD}), array(kind))"
    events = (
        _movements(legs, min_transfer, flight_count)
        .withColumn("kind", F.explode(F.expr(kinds)))
        .withColumn(
            "block", F.expr(f"floor(minute / {block_length}) + INT(kind = {_HEAD})")
        )
        .withColumn("minute", F.expr(f"pmod(minute, {block_length})"))
    )
    return (
        _repartition_by_row_count(
            events, _EVENTS_PER_FLIGHT * flight_count, "block", "airport", "airline"
        )
        .withColumn("far_end", F.expr("stack(2, NULL, far_end)"))
        .selectExpr(
            "* EXCEPT (minute)",
            f"INT(minute DIV {grid_size}) AS grid_row",
            f"INT(minute % {grid_size}) AS grid_column",
        )
    )


def _with_connection_counts(events: DataFrame) -> DataFrame:
    """Add ``connection_count``, keeping queries with connections and departures that can be missed.

    A departure cannot be missed if it leaves at or after the block's latest passenger ready time.
    """
    scheduled_window = f"{_PARTITION_CLAUSE} ORDER BY grid_row, grid_column, kind"
    block_window = (
        f"{scheduled_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    departure_count = f"sum(IF(kind = {_DEPARTURE}, n, 0))"
    before_cutoff = f"{departure_count} OVER ({scheduled_window} {_CUMULATIVE_FRAME})"
    from_cutoff = f"{departure_count} OVER ({block_window}) - {before_cutoff}"
    return (
        events.selectExpr(
            "*",
            f"IF(kind = {_TAIL}, {from_cutoff}, {before_cutoff}) AS connection_count",
            f"max(IF(kind = {_DEPARTURE}, NULL, moment)) OVER ({block_window}) AS last_ready",
        )
        .filter(f"IF(kind = {_DEPARTURE}, moment < last_ready, connection_count > 0)")
        .drop("last_ready")
    )


def _count_in_full_rows(grid_size: int) -> Column:
    """Count departures in grid rows before the cutoff row for a head, or the rest for a tail."""
    window = f"{_PARTITION_CLAUSE} ORDER BY moment, kind {_CUMULATIVE_FRAME}"
    departure_count = f"sum(IF(kind = {_DEPARTURE}, n, 0)) OVER ({window})"
    tail_total = F.expr(f"IF(kind = {_TAIL}, {departure_count}, 0)")
    return tail_total + _count_before_cutoff("grid_row", window, grid_size)


def _partial_row_correction(grid_size: int) -> Column:
    """Return the correction for departures before the cutoff within the cutoff's own grid row."""
    window = f"{_PARTITION_CLAUSE}, grid_row ORDER BY moment, kind {_CUMULATIVE_FRAME}"
    return _count_before_cutoff("grid_column", window, grid_size)


def _count_before_cutoff(axis: str, window: str, grid_size: int) -> Column:
    """Count departures before the cutoff on ``axis``: positive for a head, negative for a tail."""
    when_clauses = " ".join(
        f"WHEN {cutoff} THEN sum(IF(kind = {_DEPARTURE} AND {axis} < {cutoff}, n, 0)) OVER ({window})"
        for cutoff in range(1, grid_size)
    )
    return F.expr(
        f"IF(kind = {_TAIL}, -1, 1) * CASE {axis} WHEN 0 THEN 0 {when_clauses} END"
    )
