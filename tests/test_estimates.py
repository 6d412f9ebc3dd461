"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.queries import curate_flights
from skyledger.reports import estimates, queries
from skyledger.reports.correlation import delay_correlation
from skyledger.statements import load_statement, with_shared_ctes
from tests.builders import curated, flight, flights
from tests.support import assert_matches_sql, assert_same_rows, to_tuples, run_sql


def generate_flights(spark, count, *columns):
    """Generate ``count`` synthetic flights in January and February across several partitions."""
    date_exprs = ("2015 AS year", "INT(id % 2 + 1) AS month", "1 AS day")
    return spark.range(count, numPartitions=6).selectExpr(*date_exprs, *columns)


def test_sketches_estimate_high_cardinality_and_merge_across_months(spark):
    df = generate_flights(
        spark, 150_000, "'HUB' AS origin_airport", "STRING(id % 40001) AS tail_number"
    )
    actual = estimates.distinct_aircraft(estimates.aircraft_sketches(df)).collect()
    assert {row.month: row.flight_count for row in actual} == {
        1: 75_000,
        2: 75_000,
        None: 150_000,
    }
    assert [row.aircraft_estimate for row in actual] == pytest.approx(
        [40_001] * 3, rel=0.03
    )


def test_stored_sketches_are_exact_at_low_cardinality(spark, awkward_dir):
    query = """SELECT origin_airport, year, month, count(*), count(DISTINCT tail_number)
               FROM timed_flights
               WHERE event_date IS NOT NULL AND origin_airport || tail_number IS NOT NULL
               GROUP BY GROUPING SETS ((origin_airport, year, month), (origin_airport))"""
    actual = queries.approx_distinct_aircraft(spark, awkward_dir)
    assert_same_rows(actual, run_sql(awkward_dir, with_shared_ctes(query)))


def test_empty_tail_number_counts_as_distinct_aircraft(spark):
    sketches = estimates.aircraft_sketches(flights(spark, flight(tail_number="")))
    assert {
        row.aircraft_estimate for row in estimates.distinct_aircraft(sketches).collect()
    } == {1}


def test_quantiles_are_within_rank_error_bound(spark):
    delay_expr = (
        "IF(id % 97 = 0, NULL, INT(exp(3 * randn(1)) * 1000) - 500) AS arrival_delay"
    )
    df = generate_flights(spark, 200_000, "'HUB' AS destination_airport", delay_expr)
    delays_by_month = (
        df.dropna().toArrow().to_pandas().groupby("month")["arrival_delay"]
    )
    actual = estimates.delay_quantiles(df).collect()
    assert len(actual) == 2
    for row in actual:
        values = delays_by_month.get_group(row.month).to_numpy()
        assert row.flight_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.001
            assert (values <= estimate).mean() >= quantile - 0.001


def test_busiest_routes_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    destination = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'a",b'
                          WHEN id % 500 = 2 THEN 'quiet' WHEN id % 1000 = 7 THEN NULL
                          ELSE STRING(id) END AS destination_airport"""
    df = generate_flights(
        spark, 60_000, "'' AS airline", "'HUB' AS origin_airport", destination
    )
    exact_counts = dict(to_tuples(df.dropna().groupBy("destination_airport").count()))
    total = sum(exact_counts.values())
    actual = estimates.busiest_routes(df, min_share=0.013, error_share=0.004).collect()
    assert {row.destination_airport for row in actual} == {"hot", 'a",b'}
    for row in actual:
        assert (row.airline, row.total_flights) == ("", total)
        assert (
            abs(row.flight_estimate - exact_counts[row.destination_airport])
            <= 0.004 * total
        )


@pytest.mark.parametrize("oversampling", [1.5, 0.1])
def test_stratified_sample_has_exact_size_and_is_uniform(spark, oversampling):
    alpha_rows = [
        flight(flight_number=n, arrival_delay=0 if n < 1500 else None)
        for n in range(6000)
    ]
    beta_rows = [flight(airline="XB")] * 3 + [flight(airline="XB", arrival_delay=5)]
    sample = estimates.sample_per_airline(
        curated(spark, *alpha_rows, *beta_rows), 1000, 7, oversampling
    )
    flight_numbers = [
        row.flight_number for row in sample.where("airline_name = 'Alpha'").collect()
    ]
    assert len(set(flight_numbers)) == len(flight_numbers) == 1000
    assert np.bincount(np.array(flight_numbers) // 1500) == pytest.approx(
        [250] * 4, abs=50
    )
    alpha, beta = sorted(to_tuples(estimates.on_time_estimate(sample)))
    assert alpha == ("Alpha", 6000, 1000, pytest.approx(0.25, abs=0.05))
    assert beta == ("Beta", 4, 4, 0.75)


def test_sampling_is_deterministic_per_seed(spark, small_dir):
    baseline, same_seed, different_seed = (
        sorted(to_tuples(queries.approx_on_time_ratio(spark, small_dir, 20, seed)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed


def test_correlations_are_independent_of_block_size(spark, small_dir):
    tiled_df = delay_correlation(curate_flights(spark, small_dir), block_size=4)
    assert tiled_df.where(F.isnotnull("correlation")).count() > 10
    reference_sql = load_statement("skyledger.reports", "airport_delay_correlation")
    assert_matches_sql(tiled_df, small_dir, reference_sql)


def test_correlation_is_null_when_series_is_constant_on_overlapping_days(spark):
    rows = [flight("2015-01-09", "AAA-X", departure_delay=50)]
    for day in range(1, 8):
        rows += [
            flight(f"2015-01-0{day}", "AAA-X", departure_delay=delay)
            for delay in (0, 0, 1)
        ]
        rows += [flight(f"2015-01-0{day}", "BBB-X", departure_delay=day)]
    actual = delay_correlation(curated(spark, *rows), min_days=7)
    assert_same_rows(actual, [("AAA", "BBB", 7, None)])


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_aircraft,
        queries.approx_delay_quantiles,
        queries.approx_busiest_routes,
        queries.approx_on_time_ratio,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
