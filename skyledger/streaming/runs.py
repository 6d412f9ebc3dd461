"""Streaming sources for flight data and helpers for starting streaming queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.schemas import DELIVERED_FLIGHTS_SCHEMA, FLIGHTS_SCHEMA
from skyledger.sources.delimited import UNQUOTED, Dialect, parse_files
from skyledger.sources.table import Table

BatchWriter = Callable[[DataFrame, int], None]


def watch_flight_files(
    spark: SparkSession, folder: str, dialect: Dialect = UNQUOTED, **options: str | int
) -> DataFrame:
    """Stream delimited flight files under ``folder``, using the same parsing as the batch reader.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    lines = spark.readStream.options(recursiveFileLookup=True, **options).text(folder)
    return parse_files(lines, FLIGHTS_SCHEMA, dialect).drop("file_path")


def watch_deliveries(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream typed flight records, including ``landed_at``, from Parquet files under ``folder``."""
    reader = spark.readStream.schema(DELIVERED_FLIGHTS_SCHEMA).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class Progress:
    """Checkpoint, trigger and state settings for a streaming job.

    Attributes:
        checkpoint: The checkpoint directory on shared storage. Reuse it to resume a job.
        interval: The processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available data and then stops.
        state_partitions: The number of state store partitions for aggregations. State scales with
            the number of groups, not input volume, so it needs far fewer partitions than the
            session's shuffles. The number cannot change once Spark has created the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int = 8

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Apply the checkpoint location and trigger to a configured writer and start the query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self, stream: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch(batch_df, batch_id)`` for each micro-batch of a stream.

        On restart, Spark replays the uncommitted batch with the same ID, so ``write_batch`` must be
        idempotent.
        """
        return self.start(stream.writeStream.foreachBatch(write_batch))

    def start_aggregate(
        self, aggregate: DataFrame, output_mode: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like ``start_batches``, for a streaming aggregation in the given output mode."""
        # The state partition count is a session-level setting, so run in a cloned session.
        spark = aggregate.sparkSession
        view = f"aggregate_{uuid.uuid4().hex}"
        aggregate.createTempView(view)
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        rebound_df = cloned_session.table(view)
        spark.catalog.dropTempView(view)
        return self.start(
            rebound_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def start_snapshots(
        self,
        aggregate: DataFrame,
        target: Table,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """After each batch, apply ``finish`` to the complete aggregate and overwrite ``target``.

        The previous snapshot remains readable until the new one is fully written.
        """
        return self.start_aggregate(
            aggregate,
            "complete",
            lambda snapshot, _: target.overwrite(finish(snapshot)),
        )
