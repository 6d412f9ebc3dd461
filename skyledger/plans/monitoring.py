"""Read-only job monitoring: dry runs, failure summaries, control totals and source statistics."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.ledger import Action, instructions
from skyledger.sources.dataset import Sources


def dry_run(curated_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each job's next action, expected row count and resulting watermark.

    A single scan counts rows per date for all jobs. The jobs are unioned with those counts and
    sorted by date descending, so that a running total ends exactly at each job's watermark. The
    window contains only one row per date and one per job.
    """
    daily_counts_df = curated_df.groupBy("event_date").agg(F.count("*").alias("n"))
    timeline_df = daily_counts_df.withColumn(
        "watermark", F.col("event_date")
    ).unionByName(instructions(history_df), allowMissingColumns=True)
    # Sort a job before its watermark date, or after the undated rows if it has no watermark.
    tiebreaker = F.isnull("watermark") != F.isnull("etl_name")
    window = Window.orderBy(F.desc_nulls_last("watermark"), tiebreaker)
    is_load = f"action IN ('{Action.FULL.value}', '{Action.DELTA.value}')"
    return (
        timeline_df.withColumns(
            {"due": F.sum("n").over(window), "newest": F.max("event_date").over(window)}
        )
        .filter("etl_name IS NOT NULL")
        .selectExpr(
            "etl_name",
            "run_id",
            "action",
            f"IF({is_load}, coalesce(due, 0), 0) AS row_count",
            f"IF({is_load}, coalesce(newest, watermark), NULL) AS next_watermark",
        )
    )


def failure_summary(history_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Count failures per job and flag jobs stuck on an active ledger row that has failed.

    Each failure is attributed to the ledger row that controlled its run. Failures with no matching
    ledger row are reported under a null job name.
    """
    run_failures_df = failures_df.groupBy(F.col("run_id")).agg(
        F.count("*").alias("n"), F.max("date_time").alias("latest")
    )
    return (
        history_df.join(run_failures_df, F.col("id") == F.col("run_id"), "full")
        .groupBy("etl_name")
        .agg(
            F.count("id").alias("ledger_rows"),
            F.expr("coalesce(sum(n), 0) AS failures"),
            F.count("run_id").alias("failed_runs"),
            F.max("latest").alias("last_failure"),
            F.expr("max_by(is_active = 'Y' AND n IS NOT NULL, id) IS TRUE AS stuck"),
        )
    )


def control_totals(curated_df: DataFrame) -> DataFrame:
    """Return the row count and total delay per date, for reconciling a load with its source."""
    return curated_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"), F.sum("total_delay").alias("total_delay_sum")
    )


def describe_sources(sources: Sources) -> DataFrame:
    """Return the row count and column names of each source."""
    summary_dfs = (
        df.agg(
            F.lit(name).alias("source"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in sources._asdict().items()
    )
    return reduce(DataFrame.union, summary_dfs)
