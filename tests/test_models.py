"""Tests that evaluate models on held-out flights or against a closed-form solution."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.models import (
    anomalies,
    clusters,
    forecast,
    predictions,
    queries,
    regressions,
)
from skyledger.operators.queries import curate_flights
from skyledger.sources.dataset import read_flights
from tests.builders import curated, flight, flights
from tests.support import assert_same_rows, to_tuples

CUTOFF = date(2016, 1, 1)


def area_under_roc(labels, scores):
    positive_scores = scores[labels].to_numpy()
    negative_scores = scores[~labels].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores) / 2 + 0.5).mean()


def test_late_arrival_model_beats_random_baseline(spark, medium_dir, tmp_path):
    df = read_flights(spark, medium_dir)
    backtest = predictions.backtest_late_arrival(df, CUTOFF, f"{tmp_path}/model")
    scored_pdf = backtest.report(f"{tmp_path}/metrics").toPandas()
    auc = area_under_roc(scored_pdf.is_late, scored_pdf.late_probability)
    assert scored_pdf.event_date.min() >= CUTOFF
    assert auc > 0.57
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.1
    )
    saved_metrics = json.loads(next((tmp_path / "metrics").glob("*.json")).read_text())
    assert saved_metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_arrival_delay_model_beats_departure_delay_baseline(spark, small_dir, tmp_path):
    # The fit must be robust to one synthetic outlier of two billion minutes.
    df = read_flights(spark, small_dir).union(
        flights(spark, flight(taxi_out=10, arrival_delay=2**31 - 1))
    )
    backtest = predictions.backtest_arrival_delay(df, CUTOFF, f"{tmp_path}/model")
    scored_pdf = backtest.predictions.toPandas()
    mae = (scored_pdf.arrival_delay - scored_pdf.predicted_delay).abs().mean()
    assert mae == pytest.approx(backtest.metrics["model_mean_absolute_error"])
    assert mae < 0.85 * backtest.metrics["baseline_mean_absolute_error"]


def test_cancellation_model_uses_only_schedule_features(spark, tmp_path):
    train_rows = [
        flight(
            airline=airline,
            flight_number=number,
            cancelled=int(number % cancel_interval == 0),
        )
        for airline, cancel_interval in (("XA", 100), ("XB", 10))
        for number in range(3000)
    ]
    test_rows = [
        flight("2016-01-07", flight_number=1),
        flight(
            "2016-01-07",
            flight_number=2,
            cancelled=1,
            tail_number=None,
            departure_delay=None,
        ),
        flight("2016-01-07", flight_number=3, airline="XB"),
        flight(
            "2016-01-08",
            "NEW-X",
            flight_number=4,
            airline="?",
            scheduled_departure=None,
        ),
    ]
    df = flights(spark, *train_rows, *test_rows)
    backtest = predictions.backtest_cancellations(df, CUTOFF, f"{tmp_path}/model")
    risk = dict(
        to_tuples(backtest.predictions.select("flight_number", "cancel_probability"))
    )
    assert risk[1] == risk[2] < 0.03
    assert 0.08 < risk[3] < 0.11
    assert risk[1] < risk[4] < risk[3]


def test_models_return_fallback_predictions_without_training_data(spark, tmp_path):
    df = flights(spark, flight("2016-01-07", departure_delay=3, taxi_out=10))
    late_backtest = predictions.backtest_late_arrival(df, CUTOFF, f"{tmp_path}/late")
    delay_backtest = predictions.backtest_arrival_delay(df, CUTOFF, f"{tmp_path}/delay")
    assert late_backtest.predictions.first().late_probability == pytest.approx(0.5)
    assert late_backtest.metrics["area_under_roc"] is None
    assert delay_backtest.predictions.first().predicted_delay == 13


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    train_dates = [date(2015, 1, 1) + timedelta(offset) for offset in range(31)]
    train_rows = [
        flight(day.isoformat()) for day in train_dates for _ in range(day.weekday())
    ]
    test_rows = [flight("2015-02-02")] * 9 + [flight("2015-02-02", "NEW-AAA")]
    df = curated(spark, *train_rows, *test_rows)
    backtest = forecast.forecast_departures(df, date(2015, 2, 1), date(2015, 2, 10))
    forecast_dates = [date(2015, 2, day) for day in range(1, 11)]
    expected = [
        ("AAA", day, 9 * (day.day == 2), float(day.weekday())) for day in forecast_dates
    ]
    assert_same_rows(backtest.predictions, expected)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    df = curate_flights(spark, medium_dir)
    metrics = forecast.forecast_departures(
        df, date(2016, 2, 1), date(2016, 2, 29)
    ).metrics
    assert metrics["model_squared_error"] < metrics["baseline_squared_error"]


def test_airports_are_assigned_to_nearest_centroid(spark, medium_dir):
    clusters_pdf = queries.cluster_airports(spark, medium_dir).toPandas()
    features = clusters_pdf.assign(log_flight_count=np.log(clusters_pdf.flight_count))[
        list(clusters.FEATURE_COLUMNS)
    ]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(clusters_pdf.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).all()
    assert distances.min(axis=1).sum() < 0.6 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("sizes", "kinds"), [([20, 20], 1), ([20, 21, 22, 23, 900, 900, 19], 5)]
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, sizes, kinds):
    rows = [
        flight(route=f"P{number}-X")
        for number, size in enumerate(sizes)
        for _ in range(size)
    ]
    assignments = clusters.cluster_airports(curated(spark, *rows)).collect()
    assert sorted(row.flight_count for row in assignments) == [
        size for size in sizes if size >= 20
    ]
    assert {row.cluster for row in assignments} == set(range(kinds))


def test_regression_is_exact_for_linear_data_and_null_for_constant_distance(spark):
    linear_rows = [flight(distance=7 * n, air_time=11 + n) for n in (13, 170, 333)]
    constant_distance_rows = [
        flight(airline="XB", distance=301, air_time=n) for n in (40, 45, 47)
    ]
    assert_same_rows(
        regressions.fit_air_time_regressions(
            curated(spark, *linear_rows, *constant_distance_rows)
        ),
        [("Alpha", 3, 11.0, 1 / 7, 0.0), ("Beta", 3, None, None, None)],
    )


def test_regression_is_null_for_constant_distance_across_partitions(spark):
    df = spark.range(30_011, numPartitions=7).selectExpr(
        "STRING(pmod(hash(id), 40)) AS airline_name",
        "733 AS distance",
        "90 + id % 37 AS air_time",
    )
    fits_df = regressions.fit_air_time_regressions(df).drop(
        "airline_name", "flight_count"
    )
    assert_same_rows(fits_df, [(None, None, None)] * 40)


@pytest.mark.parametrize(
    "subset",
    ["true", "airline_name = 'Beta'", "arrival_delay = 30", "arrival_delay IS NULL"],
)
def test_delay_effects_match_closed_form_ridge_solution(spark, awkward_dir, subset):
    df = curate_flights(spark, awkward_dir).where(subset)
    train_pdf = (
        df.select(*regressions.FACTORS.values(), "arrival_delay").dropna().toPandas()
    )
    train_pdf.columns = [*regressions.FACTORS, "delay"]
    one_hot_pdf = pd.get_dummies(
        train_pdf.drop(columns="delay").astype(str), prefix_sep="=", dtype=float
    )
    x = one_hot_pdf.to_numpy()
    y = (train_pdf.delay - train_pdf.delay.mean()).to_numpy(dtype=float)
    expected_effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)

    estimates = {
        f"{row.factor}={row.member}": row
        for row in regressions.estimate_delay_effects(df).collect()
    }
    assert set(estimates) == set(one_hot_pdf)
    for term, effect in zip(one_hot_pdf, expected_effects, strict=True):
        delays = train_pdf.delay[one_hot_pdf[term] == 1]
        assert estimates[term].flight_count == len(delays)
        assert estimates[term].mean_delay == pytest.approx(delays.mean())
        assert estimates[term].effect == pytest.approx(effect, abs=0.001)


def test_flags_injected_anomalies_but_not_seasonal_variation(spark):
    rng = random.Random(5)

    def make_flight(number, day="2015-07-01", air_time=100, route="AAA-BBB"):
        air_time += rng.randrange(-5, 6)
        taxi_times = {"taxi_out": rng.randrange(10, 20), "taxi_in": rng.randrange(4, 9)}
        durations = {
            "scheduled_time": 130,
            "elapsed_time": air_time + sum(taxi_times.values()),
        }
        durations |= {"air_time": air_time, **taxi_times}
        return flight(day, route, flight_number=number, distance=700, **durations)

    rows = [make_flight(n) for n in range(60)] + [
        make_flight(n, "2015-01-01", 190) for n in range(30)
    ]
    rows += [make_flight(100) | {"distance": 1127}, make_flight(101) | {"taxi_out": -4}]
    rows += [make_flight(102, air_time=190)]
    rows += [
        make_flight(103) | {"air_time": None},
        make_flight(104, air_time=900, route="AAA-RARE"),
    ]
    rows += [make_flight(105, "2015-04-01") | {"distance": 0}]
    phase_durations = {"taxi_out": 10, "air_time": 95, "taxi_in": 4}
    rows += [
        make_flight(106) | phase_durations | {"elapsed_time": 139},
        make_flight(107, route="AAA-NEW"),
    ]
    assert anomalies.detect_anomalous_flights(
        flights(spark, *rows), threshold=0
    ).count() == len(rows)
    anomalies_df = anomalies.detect_anomalous_flights(flights(spark, *rows))
    assert_same_rows(
        anomalies_df.select("flight_number", "main_measure", F.col("basis") == "route"),
        [
            (100, "distance", False),
            (101, "taxi_out", False),
            (102, "air_time", False),
            (104, "air_time", False),
            (105, "distance", True),
            (106, "unexplained_minutes", False),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_airport_departures,
        queries.cluster_airports,
        queries.detect_unusual_flights,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
