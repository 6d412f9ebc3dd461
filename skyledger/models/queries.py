"""Run the models on a data directory, saving models and metrics to the shared scratch directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import anomalies, clusters, forecast, predictions, regressions
from skyledger.models.evaluation import Backtest
from skyledger.operators.queries import curate_flights
from skyledger.scratch import new_scratch_path
from skyledger.sources.dataset import read_flights

# Default train/test cutoff: earlier flights are used for training and the rest are scored.
CUTOFF = date(2016, 1, 1)


def predict_late_arrival(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a flight arrives late, using only schedule features."""
    return _run_backtest(
        predictions.backtest_late_arrival, read_flights(spark, data_dir), cutoff
    )


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a flight's arrival delay at the moment it takes off."""
    return _run_backtest(
        predictions.backtest_arrival_delay, read_flights(spark, data_dir), cutoff
    )


def predict_cancellations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a scheduled flight is cancelled."""
    return _run_backtest(
        predictions.backtest_cancellations, read_flights(spark, data_dir), cutoff
    )


def forecast_airport_departures(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 2, 1),
    last_day: date = date(2016, 2, 29),
) -> DataFrame:
    """Forecast each airport's daily departures for a month from prior history."""
    backtest = forecast.forecast_departures(
        curate_flights(spark, data_dir), first_day, last_day
    )
    return backtest.report(new_scratch_path(spark, "forecast-metrics"))


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into five clusters by size, punctuality and cancellations."""
    return clusters.cluster_airports(curate_flights(spark, data_dir))


def fit_air_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of air time on distance for each airline."""
    return regressions.fit_air_time_regressions(curate_flights(spark, data_dir))


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of airline, origin and destination on arrival delay."""
    return regressions.estimate_delay_effects(curate_flights(spark, data_dir))


def detect_unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flights with anomalous durations, taxi times or distance for their route and season."""
    return anomalies.detect_anomalous_flights(read_flights(spark, data_dir))


def _run_backtest(
    backtest_fn: Callable[[DataFrame, date, str], Backtest],
    flights: DataFrame,
    cutoff: date,
) -> DataFrame:
    output_dir = new_scratch_path(flights.sparkSession, backtest_fn.__name__)
    return backtest_fn(flights, cutoff, f"{output_dir}/model").report(
        f"{output_dir}/metrics"
    )
