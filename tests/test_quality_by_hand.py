"""Test lookup, field and delivery quality checks against hand-computed results."""

import math
from datetime import date

from skyledger.operators.airport_history import join_names_as_of_flight
from skyledger.quality import deliveries, fields, lookups
from skyledger.schemas import AIRPORT_UPDATES_SCHEMA, AIRPORTS_SCHEMA, FLIGHT_KEY
from tests.builders import flight, flights, make_df, sources
from tests.support import assert_same_rows, parse_timestamp


def january(day):
    return date(2015, 1, day)


def with_airports(spark, inputs, *airport_rows):
    columns = ("iata_code", "airport", "latitude", "longitude")
    rows = [dict(zip(columns, row, strict=False)) for row in airport_rows]
    return inputs._replace(airports=make_df(spark, AIRPORTS_SCHEMA, rows))


def test_unmatched_codes_are_counted_per_role(spark):
    rows = [flight(route=" aaa-ZZZ", day=day) for day in (3, 5, 40)] + [
        flight(airline=None)
    ]
    assert_same_rows(
        lookups.unmatched_codes(*sources(spark, *rows)),
        [
            ("origin", " aaa", 3, january(3), january(5), True),
            ("destination", "ZZZ", 3, january(3), january(5), False),
            ("airline", None, 1, january(1), january(1), False),
        ],
    )


def test_duplicate_keys_fan_out_and_drops_are_attributed_to_first_failed_lookup(spark):
    rows = [flight(route=route) for route in ("A-A", "A-B", "Z-Z", "B-Z")]
    airports = [
        ("A", "One"),
        ("A", "One "),
        ("B", "Two"),
        ("C", " Two"),
        ("D", None),
        ("E", None),
    ]
    inputs = with_airports(
        spark, sources(spark, *rows, flight(route="Z-Z", airline="?")), *airports
    )
    assert_same_rows(lookups.reconcile_counts(*inputs), [(2015, 1, 5, 1, 1, 1, 4, 6)])
    assert_same_rows(
        lookups.lookup_conflicts(*inputs),
        [
            ("airports", "A", 2, 1, False, 2),
            ("airports", "B", 1, 1, True, 2),
            ("airports", "C", 1, 1, True, 0),
        ],
    )


def test_airport_code_recovery_counts_one_vote_per_service(spark):
    services = {1: ["100", "CCC", "CCC", "CCC"], 2: ["100", "AAA"], 3: ["200"]}
    rows = [
        flight(route=f"{code}-BBB", flight_number=n)
        for n in services
        for code in services[n]
    ]
    inputs = sources(spark, *rows)
    assert_same_rows(
        lookups.recover_airport_codes(inputs.flights, inputs.airports),
        [("100", "AAA", 1, 2), ("200", None, 0, 0)],
    )


def test_distances_are_validated_against_great_circle_distance(spark):
    rows = [flight(distance=miles) for miles in (6218, 6529, 6530, None)] + [
        flight(route="AAA-C")
    ]
    airports = [("AAA", "", "0", "0"), ("BBB", "", "0", "90.0"), ("BBB", "", "5", "0")]
    airports += [("C", "", "north", "0")]
    inputs = with_airports(spark, sources(spark, *rows), *airports)
    assert_same_rows(
        lookups.check_distances(inputs.flights, inputs.airports),
        [("AAA", "BBB", 3958.8 * math.pi / 2, 4, 1, 1)],
    )


def test_as_of_join_uses_airport_name_effective_on_flight_date(spark):
    inputs = sources(
        spark, flight(day=4), flight(day=5, route="AAA-ZZZ"), flight(day=40)
    )
    updates = [
        {
            "update_id": i,
            "iata_code": "AAA",
            "airport": name,
            "effective_date": january(day),
        }
        for i, (name, day) in enumerate([("Future", 6), ("Outdone", 5), (" New ", 5)])
    ]
    updates = make_df(spark, AIRPORT_UPDATES_SCHEMA, updates)
    assert_same_rows(
        join_names_as_of_flight(inputs.flights, inputs.airports, updates).drop(
            *FLIGHT_KEY
        ),
        [("BBB", None, "Aport", None, "Bport"), ("ZZZ", 2, "New", None, None)],
    )


def test_column_profile_distinguishes_null_from_empty_string(spark):
    values = [("", -3), ("é😀", 9), (None, 9)]
    df = flights(
        spark, *(flight(tail_number=tail, distance=miles) for tail, miles in values)
    )
    assert_same_rows(
        fields.profile_columns(df).filter(
            "column_name IN ('tail_number', 'distance', 'taxi_in')"
        ),
        [
            ("tail_number", 3, 1, 2, None, None, 2),
            ("distance", 3, 0, 2, -3, 9, None),
            ("taxi_in", 3, 3, 0, None, None, None),
        ],
    )


def test_rules_are_checked_only_when_required_values_are_present(spark):
    times = {"taxi_out": 1, "air_time": 2, "taxi_in": 3}
    valid_row = flight(scheduled_arrival=2400, day_of_week=4, elapsed_time=6, **times)
    invalid_row = flight(
        day=32, day_of_week=1, elapsed_time=7, cancelled=1, diverted=None, **times
    )
    violations = [
        (rule, 2, 1) for rule in ("date", "clock", "flags", "reason", "elapsed")
    ]
    assert_same_rows(
        fields.rule_violations(flights(spark, valid_row, invalid_row)).drop("airline"),
        [*violations, ("weekday", 1, 0), ("causes", 0, 0)],
    )


def test_duplicates_are_distinguished_from_corrections(spark):
    redelivered = [flight(landed="2015-01-05")]
    redelivered += [flight(landed="2015-01-09", arrival_delay=None, taxi_in=7)]
    df = flights(
        spark,
        flight(),
        flight(),
        *redelivered,
        flight(day=2),
        *[flight(airline=None)] * 2,
    )
    last_landed_at = parse_timestamp("2015-01-09")
    assert_same_rows(
        deliveries.repeated_keys(df),
        [
            (
                january(1),
                "XA",
                1,
                "AAA",
                4,
                2,
                3,
                parse_timestamp("2015-01-02"),
                last_landed_at,
            )
        ],
    )
    assert_same_rows(
        deliveries.correction_log(df).drop(*FLIGHT_KEY),
        [
            (last_landed_at, "arrival_delay", "0", None),
            (last_landed_at, "taxi_in", None, "7"),
        ],
    )


def test_late_rows_at_or_before_watermark_are_reported_as_missed(spark):
    initial = [flight(day=day, landed="2015-01-06") for day in (5, 40)]
    inputs = sources(
        spark,
        *initial,
        *(flight(day=day, landed="2015-01-10") for day in (2, 5, 6, 40)),
    )
    assert_same_rows(
        deliveries.late_rows_missed(*inputs),
        [
            (january(6), None, 2, 0, 0, None),
            (january(10), january(5), 4, 3, 1, january(2)),
        ],
    )
    lag_df = deliveries.delivery_lag(inputs.flights)
    assert_same_rows(lag_df, [("XA", 2015, 1, 3, 1 / 3, 2 / 3, 1.0, 8)])


def test_missing_days_reports_date_gaps_for_known_airlines_only(spark):
    rows = [
        flight(day=day, airline=airline)
        for day in (1, 2, 2, 5)
        for airline in ("XA", "ZZ")
    ]
    inputs = sources(spark, *rows)
    assert_same_rows(
        deliveries.missing_days(inputs.flights, inputs.airlines),
        [("XA", january(3), january(4), 2, 2, 1)],
    )
