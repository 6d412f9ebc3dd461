"""Forecast each airport's daily departures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import date_literal
from skyledger.models.evaluation import Backtest
from skyledger.operators.curation import drop_undated
from skyledger.scratch import materialize_and_observe


def forecast_departures(
    curated: DataFrame, first_day: date, last_day: date, weekly_decay: float = 0.9
) -> Backtest:
    """Forecast daily departures for a period from prior history and compare with the actuals.

    A forecast is the exponentially weighted mean of the airport's counts on that weekday, in which
    a day without flights counts as 0. The seasonal naive baseline repeats the last week. All
    airports are fitted in a single aggregation over the daily counts.
    """
    if not 0 < weekly_decay < 1 or last_day < first_day:
        raise ValueError(
            "weekly_decay must lie between 0 and 1, and the period must not be empty"
        )
    daily_counts, history_start = materialize_and_observe(
        drop_undated(curated)
        .groupBy(
            "origin_airport",
            F.datediff("event_date", date_literal(first_day)).alias("day"),
        )
        .agg(F.count("*").alias("n")),
        "daily-departures",
        F.expr("least(min(day), -1)"),
    )

    def sum_by_weekday(value_expr: str) -> str:
        sums = (
            f"sum(IF(pmod(day, 7) = {weekday}, {value_expr}, 0))"
            for weekday in range(7)
        )
        return f"array({', '.join(sums)})"

    # Days without flights have no row, so the sum of all weights comes from the geometric series.
    n_weeks = f"greatest((day % 7 - ({history_start})) DIV 7, 1)"
    total_weight = f"(1 - pow({weekly_decay}, {n_weeks})) / (1 - {weekly_decay})"
    forecasts = (
        daily_counts.filter("day < 0")
        .groupBy("origin_airport")
        .agg(
            F.expr(sum_by_weekday(f"n * pow({weekly_decay}, (-1 - day) DIV 7)")).alias(
                "weighted"
            ),
            F.expr(sum_by_weekday("IF(day >= -7, n, 0)")).alias("last_week"),
        )
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit((last_day - first_day).days)))
        )
        .join(daily_counts.filter("day >= 0"), ["origin_airport", "day"], "left")
        .select(
            "origin_airport",
            F.date_add(date_literal(first_day), "day").alias("event_date"),
            F.expr("coalesce(n, 0) AS actual_count"),
            F.expr(f"weighted[day % 7] / ({total_weight}) AS forecast_count"),
            F.expr("last_week[day % 7] AS baseline"),
        )
    )
    errors = forecasts.selectExpr(
        "sum(pow(actual_count - forecast_count, 2)) AS model_squared_error",
        "sum(pow(actual_count - baseline, 2)) AS baseline_squared_error",
    )
    return Backtest(forecasts.drop("baseline"), errors.first().asDict())
