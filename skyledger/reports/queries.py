"""Entry points that run the reports on a data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.outcomes import total_delay
from skyledger.operators.curation import curate_counts
from skyledger.operators.queries import curate_flights
from skyledger.reports import correlation, estimates, punctuality, standard, traffic
from skyledger.schemas import CURATED_SCHEMA
from skyledger.scratch import new_scratch_path
from skyledger.sources.database import read_query
from skyledger.sources.dataset import read_flights, read_sources
from skyledger.sources.table import Table

TRAFFIC_BETWEEN_STATES_SQL = """
    SELECT origin_airport_state, destination_airport_state,
           count(*) AS flight_count,
           count(DISTINCT origin_airport, destination_airport) AS route_count,
           sum(distance) AS miles,
           avg(total_delay) AS mean_total_delay
    FROM {table}
    GROUP BY origin_airport_state, destination_airport_state"""


def _read_flight_counts(
    spark: SparkSession, data_dir: str, *group_cols: Column | str
) -> DataFrame:
    return curate_counts(*read_sources(spark, data_dir), group_cols)


def report_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per month, airline and origin airport."""
    counts = _read_flight_counts(spark, data_dir, "year", "month")
    return standard.monthly_flights(counts, weight="flights")


def report_on_time_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each airline's flights that arrived on time."""
    counts = _read_flight_counts(
        spark, data_dir, F.sign("arrival_delay").alias("arrival_delay")
    )
    return standard.on_time_ratio(counts, weight="flights")


def report_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by their number of delayed flights."""
    counts = _read_flight_counts(
        spark, data_dir, F.sign(total_delay()).alias("total_delay")
    )
    return standard.delayed_flights(counts, weight="flights")


def report_cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellation reasons per origin airport."""
    counts = _read_flight_counts(spark, data_dir, "cancellation_reason")
    return standard.cancellation_reasons(counts, weight="flights")


def report_single_flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per airline, the routes that were flown exactly once."""
    counts = _read_flight_counts(spark, data_dir)
    return standard.single_flight_routes(counts, weight="flights")


def list_single_flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes that were flown exactly once, with the details of that flight."""
    return traffic.single_flight_route_details(curate_flights(spark, data_dir))


def query_stored_target(
    spark: SparkSession, data_dir: str, query: str = TRAFFIC_BETWEEN_STATES_SQL
) -> DataFrame:
    """Write the curated flights to a named table and run a SQL query against it.

    The ``{table}`` placeholder in ``query`` is replaced with the table name, unique to each call.
    """
    name = f"curated_flights_{uuid.uuid4().hex}"
    Table(CURATED_SCHEMA, new_scratch_path(spark, "curated"), name=name).append(
        curate_flights(spark, data_dir)
    )
    return read_query(spark, query.replace("{table}", name))


def on_time_percentage(
    spark: SparkSession, data_dir: str, year: int = 2015
) -> DataFrame:
    """Rank airlines by their on-time percentage in one year."""
    return punctuality.on_time_ranking(curate_flights(spark, data_dir), year)


def top_delayed_airlines_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airlines by delayed flight count per origin airport and month."""
    return punctuality.top_delayed_airlines(curate_flights(spark, data_dir))


def cancellation_rates_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin airport's monthly cancellation rate, with a count column per reason."""
    return punctuality.cancellation_rates(curate_flights(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly delay minutes by cause."""
    return punctuality.delay_cause_shares(curate_flights(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles, mean and maximum per airline and route."""
    return punctuality.route_delay_percentiles(curate_flights(spark, data_dir))


def rolling_on_time_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day on-time ratios per airline and origin airport."""
    return punctuality.rolling_on_time_ratio(curate_flights(spark, data_dir))


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by origin airport, weekday and hour."""
    return punctuality.delay_by_weekday_and_hour(curate_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of days with at least half of an airport's departures cancelled or delayed."""
    return punctuality.disruption_streaks(curate_flights(spark, data_dir))


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily mean departure delays for each pair of airports."""
    return correlation.delay_correlation(curate_flights(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly traffic and aircraft counts with all subtotals and the grand total."""
    return traffic.traffic_rollup(curate_flights(spark, data_dir))


def monthly_traffic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flight counts month over month and year over year per airline and airport."""
    return traffic.monthly_traffic_change(curate_flights(spark, data_dir))


def airline_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by the number of routes served and count their exclusive routes."""
    return traffic.route_coverage(curate_flights(spark, data_dir))


def route_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the leading airline and the market concentration for each pair of airports."""
    return traffic.market_shares(curate_flights(spark, data_dir))


def route_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each airline opened, paused and closed each of its routes."""
    return traffic.service_periods(curate_flights(spark, data_dir))


def schedule_padding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual gate-to-gate time per airline and route."""
    return punctuality.schedule_padding(curate_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly aircraft sketches per airport, and estimate distinct aircraft from them."""
    sketches = Table(
        estimates.AIRCRAFT_SKETCHES_SCHEMA, new_scratch_path(spark, "aircraft-sketches")
    )
    sketches.append(estimates.aircraft_sketches(read_flights(spark, data_dir)))
    return estimates.distinct_aircraft(sketches.read(spark))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of arrival delay per destination and month."""
    return estimates.delay_quantiles(read_flights(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airline routes that account for at least 0.2% of all flights."""
    return estimates.busiest_routes(read_flights(spark, data_dir))


def approx_on_time_ratio(
    spark: SparkSession, data_dir: str, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Store a random sample of each airline's flights, and estimate its on-time ratio from it."""
    sample = Table(
        estimates.AIRLINE_SAMPLE_SCHEMA, new_scratch_path(spark, "flight-sample")
    )
    sample.append(
        estimates.sample_per_airline(curate_flights(spark, data_dir), sample_size, seed)
    )
    return estimates.on_time_estimate(sample.read(spark))
