"""Table-backed state for streaming jobs that must handle arbitrarily late data.

Spark bounds its state with an event-time watermark. A single flight misdated to next year would
advance the watermark and cause valid records to be dropped, but without a watermark the state grows
indefinitely. A journal instead stores history in a table partitioned by event-time period, and each
batch reads only the periods it affects.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.table import Table


def append_and_read_periods(
    journal_path: str,
    entries: DataFrame,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame],
    max_files: int = 16,
) -> DataFrame:
    """Append a batch's distinct entries to the journal and return all entries in those periods.

    Each returned entry includes its ``batch_id``. A replayed batch leaves exact duplicates, which
    the caller must not double-count. Once a period has accumulated more than ``max_files`` writes,
    the batches before the current one are merged into one using ``compact``. A journal must not be
    shared between checkpoints.
    """
    spark = entries.sparkSession
    batch_entries = entries.withColumn("batch_id", F.lit(batch_id).cast("long"))
    journal = Table(
        batch_entries.schema.toNullable(), journal_path, partition_by=("period",)
    )
    affected_periods = set(
        map(str, journal.append(batch_entries, observe=F.collect_set("period")))
    )
    history = journal.read_folders(spark, lambda period: period in affected_periods)
    periods_to_compact = {
        period
        for period, write_count in _count_writes(history).items()
        if write_count > max_files
    }
    if not periods_to_compact:
        return history
    stored_entries = journal.read_folders(
        spark, lambda period: period in periods_to_compact
    ).distinct()
    compacted_entries = compact(
        stored_entries.filter(F.col("batch_id") < batch_id).drop("batch_id")
    )
    current_entries = stored_entries.filter(F.col("batch_id") == batch_id)
    journal.replace_partitions(
        current_entries.unionByName(
            compacted_entries.withColumn("batch_id", F.lit(batch_id - 1))
        )
    )
    return journal.read_folders(spark, lambda period: period in affected_periods)


def _count_writes(df: DataFrame) -> Counter[str]:
    """Count distinct writes per period from file names of the form ``part-<task>-<write>-...``."""
    path_parts = (path.rpartition("/period=")[2].split("/") for path in df.inputFiles())
    writes = {(period, filename.split("-")[2]) for period, filename in path_parts}
    return Counter(period for period, _ in writes)
