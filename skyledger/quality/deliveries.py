"""Delivery quality checks for duplicate, corrected, late-arriving and missing records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import MINUTES_PER_DAY, utc_date
from skyledger.operators.curation import curate, drop_undated, with_event_date
from skyledger.operators.timelines import Timeline
from skyledger.operators.versions import (
    VERSIONED_COLUMNS,
    get_max_row_per_key,
    filter_keyed_flights,
)
from skyledger.schemas import FLIGHT_KEY
from skyledger.scratch import materialize

_MICROS_PER_DAY = MINUTES_PER_DAY * 60_000_000


def _find_duplicate_candidates(flights: DataFrame) -> DataFrame:
    """Return records with a duplicate flight key, plus rare false positives from hash collisions.

    Duplicates are uncommon, so prefiltering keeps most wide rows out of the expensive stages. The
    join key is a hash of the flight key. It is compact, and no later stage relies on partitioning
    by it, so adaptive query execution can split a skewed key across many tasks.
    """
    hashed_df = filter_keyed_flights(flights).withColumn(
        "key_hash", F.xxhash64(*FLIGHT_KEY)
    )
    duplicate_keys_df = (
        hashed_df.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    return hashed_df.join(
        materialize(duplicate_keys_df, "repeated-keys"), "key_hash", "left_semi"
    )


def repeated_keys(flights: DataFrame) -> DataFrame:
    """Return flights delivered more than once. A ``version_count`` of 1 means exact duplicates."""
    return (
        _find_duplicate_candidates(flights)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"count(DISTINCT struct({', '.join(VERSIONED_COLUMNS)})) AS version_count"
            ),
            F.count_distinct("landed_at").alias("delivery_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter("row_count > 1")
    )


def correction_log(flights: DataFrame) -> DataFrame:
    """Return old and new values of fields that changed between a flight's successive deliveries."""
    version_key = [*FLIGHT_KEY, "landed_at"]
    string_casts = ", ".join(f"STRING({column})" for column in VERSIONED_COLUMNS)
    versions_df = get_max_row_per_key(
        _find_duplicate_candidates(flights), version_key, VERSIONED_COLUMNS
    )
    versions_df = versions_df.selectExpr(
        *version_key,
        "unix_micros(landed_at) AS landed",
        f"array({string_casts}) AS new_value",
    )
    return (
        Timeline(FLIGHT_KEY, "landed", slice_length=_MICROS_PER_DAY)
        .with_previous(versions_df, F.col("new_value"), "old_value")
        .filter("old_value IS NOT NULL")
        .withColumn("column_name", F.lit(list(VERSIONED_COLUMNS)))
        .select(
            *version_key,
            F.inline(F.arrays_zip("column_name", "old_value", "new_value")),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def late_rows_missed(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count the curated rows that a nightly delta load would miss, per delivery date.

    A row is missed if it is undated, or dated on or before the watermark from earlier delivery days.
    Use ``skyledger.plans.repairs.backfill`` to load these rows.
    """
    counts_df = materialize(
        curate(flights, airlines, airports, keep=["landed_at"])
        .groupBy(utc_date("landed_at").alias("landing_date"), "event_date")
        .agg(F.count("*").alias("n")),
        "landed-dates",
    )
    # An unpartitioned window is safe here because there is only one row per day.
    prior_days_window = Window.orderBy("landing_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        counts_df.groupBy("landing_date")
        .agg(F.max("event_date").alias("newest"))
        .select(
            "landing_date", F.max("newest").over(prior_days_window).alias("watermark")
        )
    )
    is_missed = F.expr(
        "watermark IS NOT NULL AND (event_date IS NULL OR event_date <= watermark)"
    )
    return (
        counts_df.join(watermarks_df, "landing_date")
        .withColumn("missed", is_missed)
        .groupBy("landing_date", "watermark")
        .agg(
            F.sum("n").alias("landed_rows"),
            F.expr("sum(IF(missed, n, 0)) AS missed_rows"),
            F.expr(
                "sum(IF(missed AND event_date IS NULL, n, 0)) AS undated_missed_rows"
            ),
            F.expr("min(event_date) FILTER (WHERE missed) AS oldest_missed_date"),
        )
    )


def delivery_lag(
    flights: DataFrame, threshold_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Return the share of flights delivered within each lag threshold, per airline and month.

    Each flight is counted once, at its earliest delivery. The shares indicate how long a month's
    reports take to become reliable, and ``max_lag_days`` gives the lookback needed for a backfill.
    """
    return (
        filter_keyed_flights(flights)
        .groupBy(*FLIGHT_KEY)
        .agg(F.min(F.datediff(utc_date("landed_at"), "event_date")).alias("lag_days"))
        .withColumns({"year": F.year("event_date"), "month": F.month("event_date")})
        .groupBy("airline", "year", "month")
        .agg(
            F.count("*").alias("flight_count"),
            *(
                F.expr(
                    f"count_if(lag_days <= {days}) / count(*) AS share_within_{days}d"
                )
                for days in threshold_days
            ),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def missing_days(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Find date gaps in each known airline's flights, which suggest missing files."""
    airline_window = Window.partitionBy("airline").orderBy("event_date")
    return (
        drop_undated(with_event_date(flights))
        .groupBy("airline", "event_date")
        .agg(F.count("*").alias("rows_after"))
        .join(
            airlines.select(F.col("iata_code").alias("airline")), "airline", "left_semi"
        )
        .withColumns(
            {
                "day_before": F.lag("event_date").over(airline_window),
                "rows_before": F.lag("rows_after").over(airline_window),
            }
        )
        .selectExpr(
            "airline",
            "date_add(day_before, 1) AS gap_start",
            "date_sub(event_date, 1) AS gap_end",
            "datediff(event_date, day_before) - 1 AS missing_days",
            "rows_before",
            "rows_after",
        )
        .filter("missing_days > 0")
    )
