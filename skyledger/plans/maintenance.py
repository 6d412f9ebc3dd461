"""Target table maintenance between loads: drift detection and small-file compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.curation import curate
from skyledger.schemas import CURATED_SCHEMA
from skyledger.scratch import materialize
from skyledger.sources.dataset import Sources
from skyledger.sources.table import Table


def find_drift(sources: Sources, target: Table) -> DataFrame:
    """Return the dates, including null, on which the target differs from the curated sources.

    Unlike the row count check in a backfill, this detects changed values, such as a renamed airport.
    Each side is aggregated to a count and a sum of 64-bit row hashes per date, so only one row per
    date and task is shuffled. ``finding`` is ``rows_missing``, ``rows_surplus`` or, when the
    counts match, ``values_differ``.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{column}, isnull({column})" for column in CURATED_SCHEMA.names
    )
    row_hash = f"CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)) AS row_hash"
    target_df = target.read(sources.flights.sparkSession)
    return (
        curate(*sources)
        .selectExpr("event_date", row_hash, "false AS stored")
        .union(target_df.selectExpr("event_date", row_hash, "true"))
        .groupBy("event_date")
        .agg(
            F.expr("count_if(NOT stored) AS source_rows"),
            F.expr("count_if(stored) AS target_rows"),
            F.expr("sum(IF(stored, -row_hash, row_hash)) AS difference"),
        )
        .selectExpr(
            "* EXCEPT (difference)",
            """CASE WHEN target_rows < source_rows THEN 'rows_missing'
                    WHEN target_rows > source_rows THEN 'rows_surplus'
                    WHEN difference <> 0 THEN 'values_differ' END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )


def compact(
    spark: SparkSession, table: Table, small_file_bytes: int = 8 * 2**20
) -> DataFrame:
    """Compact partitions with a small average file size, leaving the data unchanged.

    Each append adds a file to every partition it writes, and many small files slow down reads.
    Returns the compacted partitions with their ``row_count`` and ``files_before``. Do not compact
    a table written by Spark's streaming file sink, because the sink tracks its files in a log.
    """
    if not table.partition_by:
        raise ValueError(f"{table} has no partitions to compact")
    table_df = table.read(spark)
    if not table_df.inputFiles():
        return table_df.selectExpr(
            *table.partition_by, "0L AS row_count", "0L AS files_before"
        )
    fragmented_df = materialize(
        table_df.groupBy(
            *table.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        .agg(F.count("*").alias("n"))
        .groupBy(*table.partition_by)
        .agg(
            F.sum("n").alias("row_count"),
            F.count("*").alias("files_before"),
            F.avg("file_size").alias("mean_bytes"),
        )
        .filter(f"files_before > 1 AND mean_bytes < {small_file_bytes}")
        .drop("mean_bytes"),
        "fragmented-partitions",
    )
    table.replace_partitions(table.read_partitions_of(fragmented_df))
    return fragmented_df
