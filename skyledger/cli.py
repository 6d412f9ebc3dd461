"""The command line. A failed command raises, so a scheduler sees a non-zero exit status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.curation import curate
from skyledger.plans import loads, maintenance, monitoring, recovery, repairs
from skyledger.plans.scheduled import run_configured_load, undo_full_load
from skyledger.plans.settings import read_settings
from skyledger.quality.files import audit_files, expected_layouts
from skyledger.schemas import FLIGHTS_SCHEMA
from skyledger.sources.table import Table
from skyledger.streaming.jobs import BATCH_BYTES, JOBS, start_job
from skyledger.streaming.runs import Progress

QUERY_PACKAGES = (
    "operators",
    "reports",
    "plans",
    "quality",
    "movements",
    "network",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"skyledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full or delta load that the ledger asks for."""
    outcome = run_configured_load(spark, args.environment, args.settings)
    print(f"action={outcome.action.value} watermark={outcome.watermark}")


def request_full_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the next load a full one. A new job starts with this."""
    settings = read_settings(spark, args.settings, args.environment)
    settings.ledger.request_full_load(spark, settings.job)


def undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the job's last run, a full load, by restoring the target and the watermark."""
    settings = read_settings(spark, args.settings, args.environment)
    print(
        f"watermark={undo_full_load(spark, settings.job, settings.target, settings.ledger)}"
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each source file's header check, ragged and shared lines, and dates."""
    files = read_settings(spark, args.settings, args.environment).sources
    found = audit_files(spark, expected_layouts(files), files.dialect)
    found.orderBy("source", "file_path").drop("file_path").show(
        args.rows, truncate=False
    )


def reload_dropped(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the flights whose unlisted codes can be repaired, and quarantine the others."""
    settings = read_settings(spark, args.settings, args.environment)
    quarantine = Table(FLIGHTS_SCHEMA, args.quarantine)
    recovery.reload_dropped_flights(
        settings.sources.read(spark), settings.target, quarantine
    )
    print(f"quarantined={quarantine.read(spark).count()}")


def dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what the next load of each job in the ledger would do."""
    settings = read_settings(spark, args.settings, args.environment)
    curated = curate(*settings.sources.read(spark))
    monitoring.dry_run(curated, settings.ledger.history(spark)).show(
        args.rows, truncate=False
    )


def failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each job's failures, and whether it is stuck."""
    ledger = read_settings(spark, args.settings, args.environment).ledger
    summary = monitoring.failure_summary(
        ledger.history(spark), ledger.failures.read(spark)
    )
    summary.show(args.rows, truncate=False)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the dates on which the target lacks late rows."""
    settings = read_settings(spark, args.settings, args.environment)
    repaired = repairs.backfill(settings.sources.read(spark), settings.target)
    repaired.orderBy("event_date").show(args.rows)


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the dates on which the target has other rows or values than its sources."""
    settings = read_settings(spark, args.settings, args.environment)
    drift = maintenance.find_drift(settings.sources.read(spark), settings.target)
    drift.orderBy("event_date").show(args.rows)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a partitioned target."""
    target = read_settings(spark, args.settings, args.environment).target
    maintenance.compact(spark, target).show(args.rows)


def load_and_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append everything without the ledger, then publish and show the five reports."""
    settings = read_settings(spark, args.settings, args.environment)
    for name, report in loads.load_and_report(
        spark, settings.sources, settings.target
    ).items():
        print(name)
        report.show(args.rows, truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    options = ("data_dir", "interval", "by_month", "batch_bytes", "state_partitions")
    chosen = {name: getattr(args, name) for name in options}
    job = start_job(spark, args.name, args.inbox, args.folder, **chosen)
    job.query.awaitTermination()
    job.result.read(spark).show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """The parser, with one subcommand per function above."""
    parser = argparse.ArgumentParser(prog="skyledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[..., None]) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        command.add_argument("--ui", action="store_true", help="serve Spark's web page")
        command.set_defaults(run=run)
        return command

    jobs = (
        load,
        request_full_load,
        dry_run,
        failures,
        backfill,
        verify,
        compact,
        load_and_report,
    )
    for job in (*jobs, undo, audit, reload_dropped):
        command = add(job)
        command.add_argument("environment", help="an environment in the settings file")
        command.add_argument("settings", help="the JSON settings file")
        if job is reload_dropped:
            command.add_argument(
                "quarantine", help="the folder for flights that stay unmatched"
            )

    command = add(query)
    _add_name_argument(
        command,
        {name: run.__doc__.splitlines()[0] for name, run in discover_queries().items()},
    )
    command.add_argument("data_dir", help="the folder with the input tables")
    command.add_argument(
        "--output", help="a new folder to which the result is written as Parquet"
    )

    command = add(stream)
    _add_name_argument(command, JOBS)
    command.add_argument("inbox", help="the folder to watch")
    command.add_argument(
        "folder", help="the folder for the job's checkpoint and tables"
    )
    command.add_argument(
        "--data-dir", help="the folder with the lookups, for jobs that curate"
    )
    command.add_argument(
        "--interval", help="keep running, and look this often, as in '1 minute'"
    )
    command.add_argument(
        "--by-month", action="store_true", help="store distinct records by month"
    )
    command.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="the size of a batch"
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        default=Progress.state_partitions,
        help="over how many tasks a new job spreads its state",
    )
    return parser


def _add_name_argument(
    command: argparse.ArgumentParser, purposes: dict[str, str]
) -> None:
    """Let a command take one of some names, and list them with their purposes in its help."""
    command.add_argument(
        "name", choices=purposes, metavar="name", help="one of the names below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"  {name:33}{purpose}" for name, purpose in purposes.items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in one that ``spark-submit`` has configured."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("skyledger").config(
        "spark.ui.enabled", args.ui
    )
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
