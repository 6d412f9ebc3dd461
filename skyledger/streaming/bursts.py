"""Incremental sessionization of each airport's cancellations into bursts.

Event time is partitioned into periods. A batch recomputes only the affected periods, so cost scales
with the batch. A *fragment* is the part of a burst within one period. A fragment far from both
period boundaries is a complete burst and is stored in that period's partition. Boundary fragments,
at most two per airport and period, are merged across periods and stored in the null partition.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.outcomes import is_cancelled
from skyledger.functions.times import MINUTES_PER_DAY, period_index, to_timestamp
from skyledger.operators.curation import with_planned_departure
from skyledger.schemas import LONG, TEXT, TIMESTAMP, schema
from skyledger.scratch import cached
from skyledger.sources.table import Table
from skyledger.streaming.journal import append_and_read_periods
from skyledger.streaming.runs import Progress

_COUNTS_SCHEMA = schema(cancelled_count=LONG, weather_count=LONG)
BURSTS_SCHEMA = schema(
    *schema(origin_airport=TEXT, burst_start=TIMESTAMP, burst_end=TIMESTAMP),
    *_COUNTS_SCHEMA,
)
_FRAGMENTS_SCHEMA = schema(
    *_COUNTS_SCHEMA, origin_airport=TEXT, first=LONG, last=LONG, period=LONG
)

_PERIOD_MINUTES = 28 * MINUTES_PER_DAY


def bursts_table(path: str) -> Table:
    """Return the output table for ``track_cancellation_bursts``."""
    return Table(schema(*BURSTS_SCHEMA, period=LONG), path, partition_by=("period",))


def track_cancellation_bursts(
    flights: DataFrame, bursts: Table, config: Progress, max_gap_minutes: int = 120
) -> StreamingQuery:
    """Track each airport's bursts of cancelled flights planned at most ``max_gap_minutes`` apart.

    There is no watermark, so a late-arriving record can still merge two bursts.
    """
    boundary_table = Table(
        _FRAGMENTS_SCHEMA, f"{config.checkpoint}/edges", partition_by=("period",)
    )
    merge_within_periods = partial(_merge_fragments, max_gap=max_gap_minutes)
    is_boundary = F.expr(
        f"first - {max_gap_minutes} < period * {_PERIOD_MINUTES}"
        f" OR last + {max_gap_minutes} >= (period + 1) * {_PERIOD_MINUTES}"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        journal_path = f"{config.checkpoint}/journal"
        history = append_and_read_periods(
            journal_path, _count_by_minute(batch_df), batch_id, merge_within_periods
        )
        with cached(merge_within_periods(history.distinct())) as fragments:
            periods = F.collect_set("period")
            boundary_periods = boundary_table.replace_partitions(
                fragments.filter(is_boundary), periods
            )
            merged_fragments = _merge_fragments(
                boundary_table.read(spark).withColumn("period", F.lit(None)),
                max_gap_minutes,
            )
            updated_bursts = _fragments_to_bursts(
                fragments.filter(~is_boundary).unionByName(merged_fragments)
            )
            written_periods = bursts.replace_partitions(updated_bursts, periods)
        bursts.clear_folders(
            spark, {str(period) for period in {*boundary_periods} - {*written_periods}}
        )

    cancelled = with_planned_departure(flights).filter(is_cancelled())
    cancelled = cancelled.filter("origin_airport IS NOT NULL")
    required_columns = ["origin_airport", "departure", "cancellation_reason"]
    return config.start_batches(cancelled.select(*required_columns), write_batch)


def _count_by_minute(cancelled: DataFrame) -> DataFrame:
    return (
        cancelled.groupBy("origin_airport", F.col("departure").alias("first"))
        .agg(
            F.count("*").alias("cancelled_count"),
            F.expr("count_if(cancellation_reason = 'B') AS weather_count"),
        )
        .withColumns(
            {"last": F.col("first"), "period": period_index("first", _PERIOD_MINUTES)}
        )
    )


def _merge_fragments(fragments: DataFrame, max_gap: int) -> DataFrame:
    """Merge fragments that overlap or are at most ``max_gap`` apart, per airport and period."""
    window_spec = Window.partitionBy("origin_airport", "period").orderBy("first")
    session_end = (
        F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    return (
        fragments.withColumn("opens", F.col("first") > session_end)
        .withColumn("burst", F.count_if("opens").over(window_spec))
        .groupBy("origin_airport", "period", "burst")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names),
        )
        .drop("burst")
    )


def _fragments_to_bursts(fragments: DataFrame) -> DataFrame:
    timestamp_columns = {
        "burst_start": to_timestamp("first"),
        "burst_end": to_timestamp("last"),
    }
    return fragments.withColumns(timestamp_columns).drop("first", "last")
