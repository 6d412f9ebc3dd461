"""Traffic and route reports over curated flights.

As in the punctuality reports, window functions run only on aggregates, never on flight-level rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.outcomes import is_cancelled, is_delayed, is_on_time, was_flown
from skyledger.operators.curation import drop_undated
from skyledger.reports.standard import MONTHLY_KEY, count_flights_by_route
from skyledger.schemas import ROUTE_KEY


def traffic_rollup(curated: DataFrame) -> DataFrame:
    """Roll up traffic by year, month, airline and origin, with subtotals and a grand total.

    ``depth`` is the number of active grouping columns, which distinguishes a subtotal from a null
    in the data. Flights are pre-aggregated per aircraft, so the five rollup levels expand the
    aggregated rows rather than every flight.
    """
    counts = {
        "flight_count": F.count("*"),
        "on_time_count": F.count_if(is_on_time()),
        "delayed_count": F.count_if(is_delayed()),
        "cancelled_count": F.count_if(is_cancelled()),
    }
    return (
        curated.groupBy(*MONTHLY_KEY, "tail_number")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .rollup(*MONTHLY_KEY)
        .agg(
            (len(MONTHLY_KEY) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in counts),
            F.count_distinct("tail_number").alias("aircraft_count"),
        )
        .select("depth", *MONTHLY_KEY, *counts, "aircraft_count")
    )


def monthly_traffic_change(curated: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year traffic change per airline and origin airport."""
    partition_columns = ["airline_name", "origin_airport"]
    month_window = Window.partitionBy(*partition_columns).orderBy("month_number")

    def lagged_flight_count(months: int) -> Column:
        lag_window = month_window.rangeBetween(-months, -months)
        return F.coalesce(F.sum("flight_count").over(lag_window), F.lit(0))

    return (
        drop_undated(curated)
        .filter("airline_name IS NOT NULL")
        .groupBy(*partition_columns, "year", "month")
        .agg(F.count("*").alias("flight_count"))
        .withColumn("month_number", F.expr("12 * year + month"))
        .withColumns(
            {
                "previous_month_count": lagged_flight_count(1),
                "previous_year_count": lagged_flight_count(12),
            }
        )
        .selectExpr(
            "* EXCEPT (month_number)",
            "try_divide(flight_count - previous_month_count, previous_month_count) AS month_change",
            "try_divide(flight_count - previous_year_count, previous_year_count) AS year_change",
        )
    )


def single_flight_route_details(curated: DataFrame) -> DataFrame:
    """Return each directed route with exactly one flight, plus its airline, date and number."""
    # The maximum of a one-row group is that row's value, so no join back to the flights is needed.
    flight_aggs = [
        F.max(column).alias(column) for column in ("event_date", "flight_number")
    ]
    return (
        curated.groupBy(*ROUTE_KEY, "airline_name")
        .agg(F.count("*").alias("flights"), *flight_aggs)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("flights").alias("total"),
            F.max("airline_name").alias("airline_name"),
            *flight_aggs,
        )
        .filter("total = 1")
        .drop("total")
    )


def route_coverage(curated: DataFrame) -> DataFrame:
    """Rank non-null airlines by route count, and count their airports and exclusive routes."""
    rank_window = Window.orderBy(F.desc("route_count"))
    route_endpoints = (
        count_flights_by_route(curated.filter("airline_name IS NOT NULL"))
        .withColumn("airlines", F.count("*").over(Window.partitionBy(*ROUTE_KEY)))
        .select(
            "airline_name",
            "airlines",
            F.posexplode(F.array(*ROUTE_KEY)).alias("side", "airport"),
        )
    )
    return (
        route_endpoints.groupBy("airline_name")
        .agg(
            F.expr("count_if(side = 0) AS route_count"),
            F.expr("count_if(side = 0 AND airlines = 1) AS exclusive_route_count"),
            F.count_distinct("airport").alias("airport_count"),
        )
        .withColumn("coverage_rank", F.rank().over(rank_window))
    )


def market_shares(curated: DataFrame) -> DataFrame:
    """Compute the leading airline and the market concentration for each airport pair.

    Both directions form one market. ``concentration`` is the Herfindahl index: the sum of the
    squared shares, which is 1 for a monopoly.
    """
    return (
        curated.filter("airline_name IS NOT NULL")
        .groupBy(
            F.least(*ROUTE_KEY).alias("airport_a"),
            F.greatest(*ROUTE_KEY).alias("airport_b"),
            "airline_name",
        )
        .agg(F.count("*").alias("flights"))
        .groupBy("airport_a", "airport_b")
        .agg(
            F.sum("flights").alias("flight_count"),
            F.count("*").alias("airline_count"),
            F.expr(
                "min_by(airline_name, struct(-flights, airline_name)) AS leader_name"
            ),
            F.expr("max(flights) / sum(flights) AS leader_share"),
            F.expr("sum(pow(flights, 2)) / pow(sum(flights), 2) AS concentration"),
        )
    )


def service_periods(curated: DataFrame, max_pause_days: int = 28) -> DataFrame:
    """Find service periods per airline and route, showing launches, closures and seasonal service.

    A period ends after more than ``max_pause_days`` consecutive days without an operated flight.
    """
    service_key = ["airline_name", *ROUTE_KEY]
    date_window = Window.partitionBy(*service_key).orderBy("event_date")
    gap_days = F.datediff("event_date", F.lag("event_date").over(date_window)) - 1
    return (
        drop_undated(curated)
        .filter(was_flown() & F.isnotnull("airline_name"))
        .groupBy(*service_key, "event_date")
        .agg(F.count("*").alias("flights"))
        .withColumn("resumes", gap_days > max_pause_days)
        .withColumn("period", F.count_if("resumes").over(date_window))
        .groupBy(*service_key, "period")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("days_flown"),
            F.sum("flights").alias("flight_count"),
        )
        .drop("period")
    )
