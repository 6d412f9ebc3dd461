"""Punctuality reports over curated flights.

Each report first aggregates the flights to its own grain, such as airport and day. Windows run only
over those aggregates, whose size depends on the date range and the lookups, not on flight volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.outcomes import (
    DELAY_CAUSES,
    is_cancelled,
    is_delayed,
    is_on_time,
    is_late_departure,
)
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    iso_weekday,
    planned_departure,
    to_date,
)
from skyledger.operators.curation import drop_undated
from skyledger.schemas import ROUTE_KEY

# The output column that counts each cancellation reason code.
REASON_COLUMNS = {
    "A": "carrier_count",
    "B": "weather_count",
    "C": "air_system_count",
    "D": "security_count",
}


def on_time_ranking(curated: DataFrame, year: int) -> DataFrame:
    """Rank airlines with a non-null name by on-time percentage in one year. Ties share a rank."""
    rank_window = Window.orderBy(F.desc("on_time_percent"))
    return (
        curated.filter((F.col("year") == year) & F.isnotnull("airline_name"))
        .groupBy("airline_name")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_on_time()).alias("on_time_count"),
        )
        .withColumn("on_time_percent", F.expr("100 * on_time_count / flight_count"))
        .withColumn("on_time_rank", F.rank().over(rank_window))
    )


def top_delayed_airlines(curated: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` airlines by delayed flight count per origin airport and month."""
    key_cols = ["year", "month", "origin_airport"]
    window = Window.partitionBy(*key_cols)
    rank_window = window.orderBy(F.desc("delayed_count"), "airline_name")
    return (
        drop_undated(curated)
        .filter(is_delayed() & F.isnotnull("airline_name"))
        .groupBy(*key_cols, "airline_name")
        .agg(
            F.count("*").alias("delayed_count"),
            F.sum("total_delay").alias("delay_minutes"),
        )
        .select(
            *key_cols,
            F.row_number().over(rank_window).alias("place"),
            "airline_name",
            "delayed_count",
            "delay_minutes",
            (F.col("delayed_count") / F.sum("delayed_count").over(window)).alias(
                "delayed_share"
            ),
        )
        .filter(F.col("place") <= places)
    )


def cancellation_rates(curated: DataFrame) -> DataFrame:
    """Compute each origin airport's monthly cancellation rate and cancellation counts by reason."""
    reason_counts = [
        F.count_if(is_cancelled() & F.expr(f"cancellation_reason = '{code}'")).alias(
            column
        )
        for code, column in REASON_COLUMNS.items()
    ]
    return (
        drop_undated(curated)
        .groupBy("origin_airport", "year", "month")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_cancelled()).alias("cancelled_count"),
            (F.count_if(is_cancelled()) / F.count("*")).alias("cancellation_rate"),
            *reason_counts,
        )
        .withColumn(
            "other_count",
            F.expr(f"cancelled_count - ({' + '.join(REASON_COLUMNS.values())})"),
        )
    )


def delay_cause_shares(curated: DataFrame) -> DataFrame:
    """Break down each airline's monthly delay minutes by cause, counting only positive values."""
    key_cols = ["airline_name", "year", "month"]
    cause_totals = [
        F.expr(f"""struct('{cause}' AS cause,
                       count_if({cause}_delay > 0) AS flight_count,
                       sum(greatest({cause}_delay, 0)) AS delay_minutes)""")
        for cause in DELAY_CAUSES
    ]
    return (
        drop_undated(curated)
        .filter(" OR ".join(f"{cause}_delay > 0" for cause in DELAY_CAUSES))
        .groupBy(*key_cols)
        .agg(F.array(*cause_totals).alias("causes"))
        .selectExpr(
            *key_cols,
            "aggregate(causes.delay_minutes, 0L, (total, minutes) -> total + minutes) AS total",
            "inline(causes)",
        )
        .filter("flight_count > 0")
        .withColumn("minutes_share", F.expr("delay_minutes / total"))
        .drop("total")
    )


def route_delay_percentiles(
    curated: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles, mean and maximum per airline and route.

    Percentiles come from a histogram with one row per delay value, so the cost of a busy route is
    bounded by its number of distinct delays. They use the nearest-rank method (no interpolation).
    """
    key_cols = ["airline_name", *ROUTE_KEY]
    window = Window.partitionBy(*key_cols).orderBy("arrival_delay")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        curated.filter("arrival_delay IS NOT NULL")
        .groupBy(*key_cols, "arrival_delay")
        .agg(F.count("*").alias("flights"))
        .withColumns(
            {
                "so_far": F.sum("flights").over(window),
                "total": F.sum("flights").over(full_window),
            }
        )
    )
    percentiles = [
        F.expr(
            f"min(arrival_delay) FILTER (WHERE 100 * so_far >= {percent} * total) AS p{percent}"
        )
        for percent in percents
    ]
    return histogram.groupBy(*key_cols).agg(
        F.sum("flights").alias("flight_count"),
        F.expr("sum(DOUBLE(arrival_delay) * flights) / sum(flights) AS mean_delay"),
        *percentiles,
        F.max("arrival_delay").alias("max_delay"),
    )


def schedule_padding(curated: DataFrame) -> DataFrame:
    """Compute padding (scheduled minus actual gate-to-gate minutes) per airline and route.

    Padding absorbs delays: ``rescued_count`` counts the flights that departed late but arrived on
    time. A high ``overrun_share`` means the route is scheduled too tightly.
    """
    return (
        curated.filter(
            "airline_name IS NOT NULL AND scheduled_time > 0 AND elapsed_time > 0"
        )
        .groupBy("airline_name", *ROUTE_KEY)
        .agg(
            F.count("*").alias("flight_count"),
            F.avg("scheduled_time").alias("mean_scheduled_minutes"),
            F.expr("avg(scheduled_time - elapsed_time) AS mean_padding_minutes"),
            F.expr(
                "count_if(elapsed_time > scheduled_time) / count(*) AS overrun_share"
            ),
            F.count_if(is_late_departure() & is_on_time()).alias("rescued_count"),
        )
    )


def rolling_on_time_ratio(
    curated: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute the on-time ratio per airline and origin over trailing calendar-day windows."""
    key_cols = ["airline_name", "origin_airport"]
    base_window = Window.partitionBy(*key_cols).orderBy("day_number")
    windows = {days: base_window.rangeBetween(1 - days, 0) for days in window_days}
    totals = {days: F.sum("flight_count").over(windows[days]) for days in window_days}
    return (
        drop_undated(curated)
        .filter("airline_name IS NOT NULL")
        .groupBy(*key_cols, "event_date")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_on_time()).alias("on_time"),
        )
        .withColumn("day_number", F.unix_date("event_date"))
        .select(
            *key_cols,
            "event_date",
            "flight_count",
            *(totals[days].alias(f"flights_{days}d") for days in window_days),
            *(
                (F.sum("on_time").over(windows[days]) / totals[days]).alias(
                    f"on_time_{days}d"
                )
                for days in window_days
            ),
        )
    )


def delay_by_weekday_and_hour(curated: DataFrame) -> DataFrame:
    """Aggregate departure delays by origin and UTC weekday and hour of the planned departure."""
    hour = F.expr(f"INT(pmod(departure, {MINUTES_PER_DAY}) DIV {MINUTES_PER_HOUR})")
    return (
        curated.withColumn("departure", planned_departure())
        .filter("departure IS NOT NULL")
        .groupBy(
            "origin_airport",
            iso_weekday(to_date("departure")).alias("weekday"),
            hour.alias("departure_hour"),
        )
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_late_departure()).alias("late_count"),
            F.avg("departure_delay").alias("mean_delay"),
            F.stddev_samp("departure_delay").alias("stddev_delay"),
        )
    )


def disruption_streaks(curated: DataFrame) -> DataFrame:
    """Find streaks of days on which at least half of an airport's departures were affected.

    A departure is affected if it was cancelled or delayed. A day without departures ends a streak.
    """
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("origin_airport").orderBy("event_date")
    )
    return (
        drop_undated(curated)
        .groupBy("origin_airport", "event_date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled() | is_delayed()).alias("affected"),
        )
        .filter("2 * affected >= flights")
        .withColumn("spell", F.unix_date("event_date") - row_number)
        .groupBy("origin_airport", "spell")
        .agg(
            F.min("event_date").alias("spell_start"),
            F.max("event_date").alias("spell_end"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("flights").alias("flight_count"),
            F.sum("affected").alias("affected_count"),
        )
        .drop("spell")
    )
