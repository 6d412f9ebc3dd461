"""Repair a partitioned target by overwriting only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.airport_history import apply_updates
from skyledger.operators.curation import curate
from skyledger.plans.loads import curate_for_write
from skyledger.schemas import ROUTE_KEY
from skyledger.scratch import materialize, materialize_and_observe
from skyledger.sources.dataset import Sources
from skyledger.sources.table import BY_DATE, Table


def backfill(sources: Sources, target: Table) -> DataFrame:
    """Load the late-arriving and undated rows that delta loads skipped.

    Each date partition, including null, with fewer rows than the curated sources is fully
    reloaded. Returns those dates with the target's ``rows_before`` and ``rows_after``.
    """
    if target.partition_by != BY_DATE:
        raise ValueError(
            f"{target} is not partitioned by date; repair it with a full load"
        )
    spark = sources.flights.sparkSession
    curated_df = curate(*sources)
    incomplete_dates_df = materialize(
        target.read(spark)
        .selectExpr("event_date", "true AS stored")
        .union(curated_df.selectExpr("event_date", "false"))
        .groupBy("event_date")
        .agg(
            F.expr("count_if(stored) AS rows_before"),
            F.expr("count_if(NOT stored) AS due"),
        )
        .filter("rows_before < due"),
        "incomplete-dates",
    )
    partition_filter = target.partitions_of(incomplete_dates_df)
    target.replace_partitions(
        curate_for_write(sources, target).filter(partition_filter), arranged=True
    )
    repaired_counts_df = (
        target.read(spark)
        .filter(partition_filter)
        .groupBy(F.col("event_date").alias("repaired_date"))
        .agg(F.count("*").alias("rows_after"))
    )
    counts_df = incomplete_dates_df.join(
        repaired_counts_df, F.expr("event_date <=> repaired_date")
    )
    return counts_df.select("event_date", "rows_before", "rows_after")


def merge_airport_updates(
    sources: Sources, updates_df: DataFrame, merged_airports: Table, target: Table
) -> None:
    """Write the airports lookup with all updates to date applied, and restate affected flights.

    Partitions with a flight from or to an airport that changed since the last merge are rebuilt
    from the sources, because a new airport can match flights that were never loaded. The merged
    lookup is written last, so a retry after an interruption detects the same changes.
    """
    merged_df = materialize(apply_updates(sources.airports, updates_df), "airports")
    last_merged_df = merged_airports.read(updates_df.sparkSession)
    is_first_merge = last_merged_df.isEmpty()
    previous_df = sources.airports if is_first_merge else last_merged_df
    diff_df = (
        merged_df.exceptAll(previous_df)
        .union(previous_df.exceptAll(merged_df))
        .select("iata_code")
    )
    changed_df, change_count = materialize_and_observe(
        diff_df, "changed-airports", F.count("*")
    )
    if change_count:
        updated_sources = sources._replace(airports=merged_df)
        affected_df = (
            curate(*updated_sources)
            .select(
                *target.partition_by, F.explode(F.array(*ROUTE_KEY)).alias("iata_code")
            )
            .distinct()
            .join(changed_df, "iata_code", "left_semi")
        )
        restated_df = curate_for_write(updated_sources, target).filter(
            target.partitions_of(affected_df)
        )
        target.replace_partitions(restated_df, arranged=True)
    if change_count or is_first_merge:
        merged_airports.overwrite(merged_df)
