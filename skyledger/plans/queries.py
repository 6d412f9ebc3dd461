"""Monitoring queries for the load jobs, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.queries import curate_flights
from skyledger.plans import monitoring
from skyledger.sources.dataset import read_table


def plan_ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each job's next run would do, without writing anything."""
    history_df = read_table(spark, data_dir, "run_history")
    return monitoring.dry_run(curate_flights(spark, data_dir), history_df)


def load_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per job and flag stuck jobs."""
    return monitoring.failure_summary(
        read_table(spark, data_dir, "run_history"),
        read_table(spark, data_dir, "exception_log"),
    )
