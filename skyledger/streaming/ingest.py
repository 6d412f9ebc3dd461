"""Streaming jobs that append flight records to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.curation import curate, with_event_date
from skyledger.schemas import DATE, FLIGHTS_SCHEMA, schema
from skyledger.sources.merges import append_distinct
from skyledger.sources.table import Table
from skyledger.streaming.runs import Progress


def ingest_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    target: Table,
    config: Progress,
) -> StreamingQuery:
    """Curate a flight stream into a file-based table, including late-arriving and undated records.

    Spark's file sink logs the files of each committed batch and readers see only those, so a
    replayed batch adds no duplicates. For the same reason, no other job may write to this target.
    """
    if target.path is None:
        raise ValueError("Streaming ingestion needs a target with a path")
    curated = curate(flights, airlines, airports).select(*target.schema.names)
    writer = curated.writeStream.format(target.format).options(
        **target.options, path=target.path
    )
    return config.start(writer.partitionBy(*target.partition_by))


def distinct_records_table(path: str, by_month: bool = False) -> Table:
    """Return the output table for ``drop_repeats``, partitioned by day (the default) or month.

    Daily partitions reduce the data read per batch. Records with no valid date share one partition.
    """
    partition_column = "event_month" if by_month else "event_date"
    return Table(
        schema(*FLIGHTS_SCHEMA, **{partition_column: DATE}),
        path,
        partition_by=(partition_column,),
    )


def drop_repeats(flights: DataFrame, target: Table, config: Progress) -> StreamingQuery:
    """Deduplicate a stream into ``target``, regardless of how far apart duplicates arrive.

    Each batch is deduplicated against the matching partitions of the target table. A state store
    would have to retain a second copy of every record indefinitely.
    """
    dated_flights = with_event_date(flights).withColumn(
        "event_month", F.trunc("event_date", "month")
    )
    return config.start_batches(
        dated_flights.select(*target.schema.names),
        lambda batch_df, _: append_distinct(target, batch_df),
    )
