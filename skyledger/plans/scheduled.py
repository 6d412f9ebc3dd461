"""Scheduled loads: execute the ledger's current instruction, then record the next one."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import parse_iso_date
from skyledger.plans.ledger import WATERMARK_COLUMN, Action, Ledger
from skyledger.plans.loads import delta_load, full_load
from skyledger.plans.settings import read_settings
from skyledger.sources.dataset import Sources
from skyledger.sources.file_index import IndexedFiles
from skyledger.sources.swaps import FolderVersions
from skyledger.sources.table import Table

log = logging.getLogger(__name__)

# Run ID used to log a failure when the ledger itself could not be read.
UNKNOWN_RUN_ID = 0


class InvalidLedgerEntryError(ValueError):
    """Raised when a delta ledger entry has an unknown watermark column or a malformed date."""


class LoadResult(NamedTuple):
    """The action a run performed and the watermark for the next run."""

    action: Action
    watermark: date | None = None


def run_load(
    spark: SparkSession,
    job: str,
    read_sources: Callable[[SparkSession], Sources],
    target: Table,
    ledger: Ledger,
    read_after: Callable[[SparkSession, date], Sources] | None = None,
) -> LoadResult:
    """Run one load for a job. An unknown, skipped or inactive job is a no-op.

    The ledger is updated only after the target is written, and both load types are idempotent, so
    an interrupted run is safe to retry. Errors, including those from ``read_sources``, are recorded
    in the failure log and re-raised. A delta load uses ``read_after`` if provided, which may skip
    flights dated on or before the watermark.
    """
    run_id = UNKNOWN_RUN_ID
    try:
        instruction = ledger.instruction(spark, job)
        if instruction is None or instruction.action is Action.NONE:
            log.warning("Job %s has no runnable ledger row; nothing was loaded", job)
            return LoadResult(Action.NONE)
        run_id = instruction.run_id
        if instruction.action is Action.FAIL:
            raise InvalidLedgerEntryError(
                f"A delta needs the column {WATERMARK_COLUMN} and a yyyy-MM-dd date, but row "
                f"{run_id} has {instruction.filter_name!r} and {instruction.filter_value!r}"
            )
        if (watermark := instruction.watermark) is None:
            watermark = full_load(
                read_sources(spark), target, keep_as=f"before-run-{run_id}"
            )
        else:
            sources = (
                read_after(spark, watermark) if read_after else read_sources(spark)
            )
            watermark = delta_load(sources, target, watermark)
        ledger.advance(spark, job, run_id, watermark)
    except Exception as error:
        try:
            ledger.record_failure(spark, job, run_id, error)
        except Exception:
            log.exception("The failure of job %s could not be recorded", job)
        raise
    log.info(
        "Job %s finished a %s load up to %s", job, instruction.action.value, watermark
    )
    return LoadResult(instruction.action, watermark)


def run_configured_load(
    spark: SparkSession, environment: str, settings_path: str
) -> LoadResult:
    """Run the job configured for the given environment in a JSON settings file."""
    settings = read_settings(spark, settings_path, environment)
    files = settings.sources
    index_path = settings.file_index
    read_after = IndexedFiles(files, index_path).read_after if index_path else None
    return run_load(
        spark, settings.job, files.read, settings.target, settings.ledger, read_after
    )


def run_jobs(
    spark: SparkSession,
    targets: Mapping[str, Table],
    read_sources: Callable[[SparkSession], Sources],
    ledger: Ledger,
    max_workers: int = 16,
) -> dict[str, LoadResult | Exception]:
    """Run jobs concurrently into their own targets and return each job's result or exception."""

    @inheritable_thread_target(spark)
    def run_job(job: str) -> LoadResult:
        return run_load(spark, job, read_sources, targets[job], ledger)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {job: pool.submit(run_job, job) for job in targets}
    return {
        job: future.exception() or future.result() for job, future in futures.items()
    }


def undo_full_load(
    spark: SparkSession, job: str, target: Table, ledger: Ledger
) -> date | None:
    """Roll back a file-based target and its watermark to their state before the job's last run.

    That run must have been a full load. No sources are read, the replaced data is retained as a
    version, and a ledger row is added as for any run. An interrupted rollback is safe to retry.
    """
    current_entry = ledger.instruction(spark, job)
    previous_entry = current_entry and ledger.instruction(
        spark, job, before=current_entry.run_id
    )
    if previous_entry is None or target.path is None:
        raise ValueError(
            f"Job {job} has no finished load into a folder that could be undone"
        )
    versions = FolderVersions(spark, target.path)
    before_version = f"before-run-{previous_entry.run_id}"
    after_version = f"after-run-{previous_entry.run_id}"
    if versions.has(before_version):
        target.restore(spark, before_version, keep_as=after_version)
    versions.settle(keep_as=after_version)
    if not versions.has(after_version):
        raise ValueError(
            f"The last run of job {job} replaced nothing that is still kept"
        )
    previous_watermark = parse_iso_date(
        F.lit(previous_entry.filter_value).cast("string")
    )
    [watermark] = (
        target.read(spark)
        .agg(F.coalesce(previous_watermark, F.max("event_date")))
        .first()
    )
    ledger.advance(spark, job, current_entry.run_id, watermark)
    return watermark
