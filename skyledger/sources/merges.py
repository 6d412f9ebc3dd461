"""Idempotent writes for formats without a MERGE statement.

Each operation reads only the partitions affected by its input. The input is evaluated more than
once, so materialize or cache it if it is expensive to compute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.hash_filter import HashFilter
from skyledger.scratch import materialize
from skyledger.sources.table import Table

# Full rows are compared in memory, where they are many times larger than on disk or in a shuffle.
_COMPARED_ROWS_PER_TASK = 150_000


def upsert(table: Table, changes: DataFrame, key: Sequence[str]) -> None:
    """Upsert into a partitioned table, inserting new keys and replacing rows with existing keys.

    A key must always map to the same partition.
    """
    values = F.struct(*(column for column in changes.columns if column not in key))
    versions = _union_with_source_flag(table.read_partitions_of(changes), changes)
    merged = versions.groupBy(*key).agg(F.max_by(values, "given").alias("row"))
    table.replace_partitions(merged.select(*key, "row.*"))


def append_missing(
    table: Table, rows: DataFrame, existing: DataFrame, row_count: int | None = None
) -> None:
    """Append the ``rows`` missing from ``existing``, the subset of the table to compare against.

    Duplicates follow ``EXCEPT ALL`` semantics: a row that occurs three times in the input and once
    in the table is appended twice. Pass ``row_count``, if known, to avoid counting ``rows``.
    """
    rows = rows.select(*existing.columns)
    if existing_count := existing.count():
        total_count = existing_count + (
            rows.count() if row_count is None else row_count
        )
        rows = materialize(_except_all_bounded(rows, existing, total_count), "missing")
    table.append(rows)


def append_distinct(table: Table, rows: DataFrame) -> None:
    """Deduplicate ``rows`` and append those not already in the table, using null-safe equality.

    A first pass over row hashes finds input rows that may have a duplicate in the table or the
    input. Only those are compared in full, with partial aggregation collapsing heavily duplicated
    rows before the shuffle.
    """
    combined = _union_with_source_flag(table.read_partitions_of(rows), rows)
    row_hash = F.xxhash64(*rows.columns)
    hashes = combined.groupBy(row_hash.alias("row_hash")).agg(
        F.expr("count(*) > 1 AND bool_or(given) AS repeated")
    )
    duplicate_filter = HashFilter.of(hashes.filter("repeated"), F.col("row_hash"))
    candidate_groups = duplicate_filter.candidates(combined, row_hash).groupBy(
        *rows.columns
    )
    deduplicated = candidate_groups.agg(F.bool_and("given").alias("given"))
    distinct_rows = duplicate_filter.others(combined, row_hash).unionByName(
        deduplicated
    )
    table.append(distinct_rows.filter("given").drop("given"))


def prefilter_by_hash(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Filter ``large_df``, without shuffling it, to rows that may match a row in ``small_df``."""
    row_hash = F.xxhash64(*small_df.columns)
    return HashFilter.of(small_df, row_hash).candidates(large_df, row_hash)


def _except_all_bounded(
    rows: DataFrame, existing: DataFrame, total_count: int
) -> DataFrame:
    """Run ``exceptAll`` with bounded task size. ``total_count`` is the combined row count.

    By default, ``exceptAll`` partially aggregates each split in memory, even though a row's match
    is in another split. Co-partitioning both sides defers aggregation until after a single shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_count / _COMPARED_ROWS_PER_TASK))
    rows, existing = (
        df.repartition(num_partitions, *df.columns) for df in (rows, existing)
    )
    return rows.exceptAll(existing)


def _union_with_source_flag(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Union existing and incoming rows, setting ``given`` to true for the incoming ones."""
    flagged_existing = existing.withColumn("given", F.lit(False))
    return flagged_existing.unionByName(rows.withColumn("given", F.lit(True)))
