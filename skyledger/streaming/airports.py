"""Sliding-window departure metrics per airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.outcomes import is_cancelled, is_late_departure
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    period_index,
    to_timestamp,
)
from skyledger.operators.curation import with_planned_departure
from skyledger.schemas import (
    DELIVERED_FLIGHTS_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    schema,
)
from skyledger.sources.table import Table
from skyledger.streaming.journal import append_and_read_periods
from skyledger.streaming.runs import Progress

DELAY_WINDOWS_SCHEMA = schema(
    origin_airport=TEXT,
    window_start=TIMESTAMP,
    flight_count=LONG,
    cancelled_count=LONG,
    late_count=LONG,
    max_delay=INT,
)

# Time span of each output partition, which holds at most one row per airport and hour.
_PERIOD_SECONDS = 28 * MINUTES_PER_DAY * 60


def delay_windows_table(path: str) -> Table:
    """Return the output table for ``track_delay_windows``."""
    return Table(
        schema(*DELAY_WINDOWS_SCHEMA, period=LONG), path, partition_by=("period",)
    )


def late_records_table(path: str) -> Table:
    """Return the side output table for late records excluded by ``track_delay_windows``."""
    return Table(
        schema(*DELIVERED_FLIGHTS_SCHEMA, batch_id=LONG),
        path,
        partition_by=("batch_id",),
    )


def track_delay_windows(
    flights: DataFrame,
    windows: Table,
    late_records: Table,
    config: Progress,
    max_lateness_hours: int = 168,
) -> StreamingQuery:
    """Maintain departure counts per airport in three-hour windows of planned time, sliding hourly.

    Records delivered more than ``max_lateness_hours`` after their planned departure are routed to
    ``late_records``. Lateness is evaluated per record, so batch boundaries never affect the result.
    Each batch journals its partial counts and overwrites the affected periods.
    """
    deadline = to_timestamp(f"(departure + {max_lateness_hours * MINUTES_PER_HOUR})")
    is_late_record = F.coalesce(F.col("landed_at") > deadline, F.lit(False))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_records.replace_partitions(
            batch_df.filter(is_late_record).selectExpr(
                *DELIVERED_FLIGHTS_SCHEMA.names, f"{batch_id} AS batch_id"
            )
        )
        partial_counts = _count_by_window(batch_df.filter(~is_late_record))
        history = append_and_read_periods(
            f"{config.checkpoint}/journal",
            partial_counts,
            batch_id,
            _merge_window_counts,
        )
        windows.replace_partitions(_merge_window_counts(history.distinct()))

    departures = with_planned_departure(flights).filter("origin_airport IS NOT NULL")
    return config.start_batches(departures, write_batch)


def _count_by_window(departures: DataFrame) -> DataFrame:
    return (
        departures.withColumn("planned_at", to_timestamp("departure"))
        .groupBy("origin_airport", F.window("planned_at", "3 hours", "1 hour"))
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_cancelled()).alias("cancelled_count"),
            F.count_if(is_late_departure()).alias("late_count"),
            F.max("departure_delay").alias("max_delay"),
        )
        .selectExpr("* EXCEPT (window)", "window.start AS window_start")
        .withColumn(
            "period", period_index("unix_seconds(window_start)", _PERIOD_SECONDS)
        )
    )


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in ("flight_count", "cancelled_count", "late_count")
    )
    by_window = counts.groupBy("period", "origin_airport", "window_start")
    return by_window.agg(*totals, F.max("max_delay").alias("max_delay"))
