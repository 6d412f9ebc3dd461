"""Test punctuality and traffic reports against hand-computed results."""

from datetime import date

from skyledger.reports import punctuality, traffic
from tests.builders import curated, flight
from tests.support import assert_same_rows


def january(day):
    return date(2015, 1, day)


def test_tied_airlines_share_an_on_time_rank(spark):
    rows = [flight("2015-02-30"), flight(arrival_delay=None), flight("2016-01-01")]
    rows += [flight(airline="XB", arrival_delay=delay) for delay in (-5, 0, 1, 2)]
    rows += [flight(airline="XC", arrival_delay=1)]
    assert_same_rows(
        punctuality.on_time_ranking(curated(spark, *rows), 2015),
        [("Alpha", 2, 1, 50.0, 1), ("Beta", 4, 2, 50.0, 1), ("Gamma", 1, 0, 0.0, 3)],
    )


def test_delay_share_denominator_includes_airlines_outside_top_n(spark):
    delays = [("XC", 1), ("XC", 2), ("XB", 90), ("XA", 5), ("XA", 0)]
    df = curated(
        spark, *(flight(airline=code, arrival_delay=delay) for code, delay in delays)
    )
    assert_same_rows(
        punctuality.top_delayed_airlines(df, places=2),
        [
            (2015, 1, "AAA", 1, "Gamma", 2, 3, 0.5),
            (2015, 1, "AAA", 2, "Alpha", 1, 5, 0.25),
        ],
    )


def test_reason_counts_include_only_cancelled_flights(spark):
    rows = [
        flight(cancelled=1, cancellation_reason=reason)
        for reason in ("B", "D", "b", None)
    ]
    rows += [flight(cancellation_reason="A"), flight("2015-01-32", cancelled=1)]
    assert_same_rows(
        punctuality.cancellation_rates(curated(spark, *rows)),
        [("AAA", 2015, 1, 5, 4, 0.8, 0, 1, 0, 1, 2)],
    )


def test_delay_cause_shares_count_only_positive_minutes(spark):
    rows = [
        flight(weather_delay=10, airline_delay=10),
        flight(weather_delay=20, airline_delay=-4),
    ]
    assert_same_rows(
        punctuality.delay_cause_shares(curated(spark, *rows, flight(security_delay=0))),
        [
            ("Alpha", 2015, 1, "weather", 2, 30, 0.75),
            ("Alpha", 2015, 1, "airline", 1, 10, 0.25),
        ],
    )


def test_percentiles_use_nearest_rank(spark):
    delays = [-10, 0, 0, 0, 5, 6, 7, 8, 20, 64, None]
    df = curated(spark, *(flight(arrival_delay=delay) for delay in delays))
    assert_same_rows(
        punctuality.route_delay_percentiles(df),
        [("Alpha", "AAA", "BBB", 10, 10.0, 5, 20, 64, 64)],
    )


def test_schedule_padding_offsets_departure_delay(spark):
    rows = [flight(elapsed_time=50, departure_delay=10), flight(elapsed_time=64)]
    assert_same_rows(
        punctuality.schedule_padding(curated(spark, *rows, flight(elapsed_time=0))),
        [("Alpha", "AAA", "BBB", 2, 60.0, 3.0, 0.5, 1)],
    )


def test_rolling_window_uses_calendar_days(spark):
    rows = [
        flight("2015-01-01"),
        flight("2015-01-07", arrival_delay=None),
        flight("2015-01-08"),
    ]
    rolling_df = punctuality.rolling_on_time_ratio(
        curated(spark, *rows, flight("2015-01-29"))
    )
    assert_same_rows(
        rolling_df.drop("airline_name", "origin_airport"),
        [
            (january(1), 1, 1, 1, 1.0, 1.0),
            (january(7), 1, 2, 2, 0.5, 0.5),
            (january(8), 1, 2, 3, 0.5, 2 / 3),
            (january(29), 1, 1, 3, 1.0, 2 / 3),
        ],
    )


def test_departure_at_2400_rolls_over_to_next_weekday(spark):
    rows = [
        flight(scheduled_departure=1059, departure_delay=delay)
        for delay in (-1, 2, 5, None)
    ]
    rows += [flight(scheduled_departure=2400), flight(scheduled_departure=1060)]
    assert_same_rows(
        punctuality.delay_by_weekday_and_hour(curated(spark, *rows)),
        [("AAA", 4, 10, 4, 2, 2.0, 3.0), ("AAA", 5, 0, 1, 0, 0.0, None)],
    )


def test_disruption_streak_ends_on_undisrupted_or_missing_day(spark):
    days = {1: [1, 0], 2: [1], 4: [1], 5: [1, 0, 0]}
    rows = [
        flight(day=day, cancelled=flag) for day, flags in days.items() for flag in flags
    ]
    assert_same_rows(
        punctuality.disruption_streaks(
            curated(spark, *rows, flight(day=6, departure_delay=1))
        ),
        [
            ("AAA", january(1), january(2), 2, 3, 2),
            *(("AAA", january(day), january(day), 1, 1, 1) for day in (4, 6)),
        ],
    )


def test_rollup_depth_distinguishes_subtotal_from_null_month(spark):
    rows = [
        flight(),
        flight(month=None, arrival_delay=3),
        flight(tail_number=None, cancelled=1),
    ]
    keys_by_depth = {2: (None, None), 3: ("Alpha", None), 4: ("Alpha", "AAA")}
    assert_same_rows(
        traffic.traffic_rollup(curated(spark, *rows)),
        [
            (0, None, None, None, None, 3, 2, 1, 1, 1),
            (1, 2015, None, None, None, 3, 2, 1, 1, 1),
            *(
                (depth, 2015, 1, *keys_by_depth[depth], 2, 2, 0, 1, 1)
                for depth in keys_by_depth
            ),
            *(
                (depth, 2015, None, *keys_by_depth[depth], 1, 0, 1, 0, 1)
                for depth in keys_by_depth
            ),
        ],
    )


def test_monthly_change_treats_missing_months_as_zero(spark):
    days = ["2015-01-01"] * 4 + ["2015-12-01"] + ["2016-01-01"] * 2
    change_df = traffic.monthly_traffic_change(curated(spark, *map(flight, days)))
    assert_same_rows(
        change_df.drop("airline_name", "origin_airport"),
        [
            (2015, 1, 4, 0, 0, None, None),
            (2015, 12, 1, 0, 0, None, None),
            (2016, 1, 2, 1, 4, 1.0, -0.5),
        ],
    )


def test_routes_are_directed_and_markets_are_undirected(spark):
    legs = [
        ("XA", "A-B"),
        ("XB", "A-B"),
        ("XB", "B-A"),
        ("XA", "A-B"),
        *[("XC", "A-C")] * 2,
    ]
    df = curated(
        spark, *(flight(airline=airline, route=route) for airline, route in legs)
    )
    assert_same_rows(
        traffic.single_flight_route_details(df), [("B", "A", "Beta", january(1), 1)]
    )
    assert_same_rows(
        traffic.route_coverage(df),
        [("Beta", 2, 1, 2, 1), ("Alpha", 1, 0, 2, 2), ("Gamma", 1, 1, 2, 2)],
    )
    assert_same_rows(
        traffic.market_shares(df),
        [("A", "B", 4, 2, "Alpha", 0.5, 0.5), ("A", "C", 2, 1, "Gamma", 1.0, 1.0)],
    )


def test_service_period_ends_when_gap_exceeds_threshold(spark):
    rows = [*(flight(day=day) for day in (1, 1, 4, 8)), flight(day=6, cancelled=1)]
    assert_same_rows(
        traffic.service_periods(curated(spark, *rows), max_pause_days=2),
        [
            ("Alpha", "AAA", "BBB", january(1), january(4), 2, 3),
            ("Alpha", "AAA", "BBB", january(8), january(8), 1, 1),
        ],
    )
