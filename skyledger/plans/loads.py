"""Load curated flights into a target by full load, delta load, or append with report views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.curation import after_watermark, curate, with_event_date
from skyledger.reports.views import publish_views, read_views
from skyledger.schemas import CURATED_SCHEMA, CURATED_SORT_COLUMNS
from skyledger.scratch import materialize_and_observe
from skyledger.sources.dataset import Sources
from skyledger.sources.delimited import SourceFiles
from skyledger.sources.merges import append_missing
from skyledger.sources.table import BY_DATE, Table


def curated_table(path: str, partition_by: tuple[str, ...] = BY_DATE) -> Table:
    """Return a Parquet target. The default date partitioning allows overwriting single dates."""
    return Table(
        CURATED_SCHEMA, path, partition_by=partition_by, sort_by=CURATED_SORT_COLUMNS
    )


def curate_for_write(sources: Sources, target: Table) -> DataFrame:
    """Return the curated rows, partitioned and sorted for writing to the target.

    The lookup columns double the row size. Broadcast joins need no shuffle, so when both lookups
    can be broadcast, the narrower flight rows are shuffled first and joined in the write tasks.
    """
    flights = with_event_date(sources.flights)
    lookups = (sources.airlines, sources.airports)
    if set(target.partition_by) <= set(flights.columns) and all(
        map(_fits_broadcast, lookups)
    ):
        return curate(target.arrange(flights), *lookups)
    return target.arrange(curate(*sources))


def full_load(
    sources: Sources, target: Table, keep_as: str | None = None
) -> date | None:
    """Overwrite the target with all curated rows and return the maximum event date.

    A read or write failure leaves the target unchanged. A file-based target retains its previous
    data as a version, optionally named by ``keep_as``.
    """
    curated_df = curate_for_write(sources, target)
    max_event_date = F.max("event_date")
    if target.path:
        return target.overwrite(
            curated_df, observe=max_event_date, keep_as=keep_as, arranged=True
        )
    staged_df, new_watermark = materialize_and_observe(
        curated_df, "full-load", max_event_date
    )
    target.overwrite(staged_df)
    return new_watermark


def delta_load(sources: Sources, target: Table, watermark: date | None) -> date | None:
    """Append the curated rows dated strictly after the watermark and return the new watermark.

    Earlier dates are not modified, so late-arriving and undated rows are skipped until a backfill.
    An empty delta leaves the watermark unchanged. Without a watermark, this runs a full load.

    Only rows missing from the target are inserted, and none are deleted. The load is therefore
    idempotent, and rewinding the watermark is safe even if old source files have been removed.
    """
    if watermark is None:
        return full_load(sources, target)
    spark = sources.flights.sparkSession
    max_event_date = F.max("event_date")
    if target.path is None:
        target.create(spark)
    if target.partition_by == BY_DATE:
        existing_df = target.read_folders(
            spark, lambda day: day > watermark.isoformat()
        )
    else:
        existing_df = after_watermark(target.read(spark), watermark)
    delta_df = after_watermark(curate_for_write(sources, target), watermark)
    if target.path and existing_df.isEmpty():
        return (
            target.append(delta_df, observe=max_event_date, arranged=True) or watermark
        )
    metrics = F.struct(max_event_date, F.count("*"))
    staged_df, (new_watermark, row_count) = materialize_and_observe(
        delta_df, "delta-load", metrics
    )
    append_missing(target, staged_df, existing_df, row_count)
    return new_watermark or watermark


def load_and_report(
    spark: SparkSession, files: SourceFiles, target: Table
) -> dict[str, DataFrame]:
    """Append all curated rows to a catalog table, then publish and return the report views.

    This one-off job has no ledger and is not idempotent: rerunning the same files adds duplicates.
    """
    if target.name is None:
        raise ValueError("The target needs a catalog name for the views to refer to")
    target.append(curate(*files.read(spark)))
    publish_views(spark, target.name)
    return read_views(spark)


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's estimated size is within the session's broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
