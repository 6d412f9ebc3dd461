"""Edge cases for the time-ordered analyses. The reference SQL statements cover the general cases."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from skyledger.movements import aircraft, congestion, connections, rebooking
from skyledger.operators.versions import current_flights
from skyledger.sources.dataset import read_flights
from tests.builders import flight, flights
from tests.support import assert_same_rows, parse_timestamp


def test_corrections_are_applied_before_filtering(spark):
    df = flights(spark, flight(cancelled=1), flight(landed="2015-03-01", cancelled=0))
    assert_same_rows(current_flights(df, ["cancelled"]).select("cancelled"), [(0,)])
    assert rebooking.next_flights(df).isEmpty()


def test_delay_chain_spans_any_number_of_days(spark):
    legs = [
        flight(
            (date(2015, 1, 1) + timedelta(day)).isoformat(),
            "BBB-AAA" if day % 2 else "AAA-BBB",
            arrival_delay=20 + day,
            late_aircraft_delay=2,
        )
        for day in [*range(60), *range(62, 65)]
    ]
    chains_df = aircraft.delay_chains(flights(spark, *legs))
    assert_same_rows(
        chains_df.select(
            "event_date", "root_delay", "follower_count", "inherited_minutes"
        ),
        [(date(2015, 1, 1), 20, 59, 118), (date(2015, 3, 4), 82, 2, 4)],
    )


def test_peak_hour_window_spans_midnight_and_is_end_exclusive(spark):
    departures = [("2015-01-01", 2330), ("2015-01-02", 29), ("2015-01-02", 30)]
    rows = [
        flight(day, flight_number=hhmm, scheduled_departure=hhmm, scheduled_time=None)
        for day, hhmm in departures
    ]
    assert_same_rows(
        congestion.peak_periods(flights(spark, *rows)).drop("airport", "movement_date"),
        [
            (1, parse_timestamp("2015-01-01 23:30"), 2),
            (2, parse_timestamp("2015-01-02 00:29"), 2),
        ],
    )


def test_taxi_queue_handles_same_minute_ties_and_extreme_taxi_times(spark):
    df = flights(
        spark,
        flight("2014-01-01", flight_number=1, taxi_out=2**31 - 1),
        flight(flight_number=2, taxi_out=10),
        flight(flight_number=3, taxi_out=11),
        flight(flight_number=4, departure_delay=10, taxi_out=5),
    )
    queues_df = congestion.taxi_queues(df).select("flight_number", "queue_length")
    assert_same_rows(queues_df, [(1, 0), (2, 2), (3, 2), (4, 2)])


def test_rebooking_selects_strictly_later_flight_with_no_wait_limit(spark):
    df = flights(
        spark,
        flight(cancelled=1),
        flight(flight_number=2),
        flight("2016-01-01", airline="XB", flight_number=1),
        flight("2016-01-01", airline="XA", flight_number=9),
    )
    options_df = rebooking.next_flights(df).select("next_airline", "wait_minutes")
    assert_same_rows(options_df, [("XA", 365 * 24 * 60)])


@pytest.mark.parametrize(("shortest", "longest"), [(30, 180), (0, 0), (45, 60)])
def test_connection_counts_match_brute_force(spark, shortest, longest):
    rng = random.Random(longest)
    legs = []
    for number in range(500):
        minute = rng.randrange(600)
        leg = flight(
            route="-".join(rng.choices(["HUB", "HUB", "AAA", "BBB"], k=2)),
            flight_number=number,
            scheduled_departure=minute // 60 * 100 + minute % 60,
            departure_delay=rng.choice([None, 0, 1, rng.randrange(-20, 200)]),
            arrival_delay=rng.choice([None, 0, 1, rng.randrange(-20, 200)]),
            cancelled=rng.choice([0] * 8 + [1, None]),
            diverted=rng.choice([0] * 8 + [1, None]),
        )
        legs.append(leg | {"minute": minute})

    connection_counts = Counter()
    missed_counts = Counter()
    for inbound, outbound in product(legs, legs):
        airport, layover = (
            inbound["destination_airport"],
            outbound["minute"] - inbound["minute"] - 60,
        )
        is_onward = outbound["destination_airport"] != inbound["origin_airport"]
        if (
            outbound["origin_airport"] == airport
            and is_onward
            and shortest <= layover <= longest
        ):
            departure_delay = outbound["departure_delay"]
            arrival_delay = inbound["arrival_delay"]
            is_too_short = (
                None not in (departure_delay, arrival_delay)
                and layover + departure_delay - arrival_delay < shortest
            )
            connection_counts[airport] += 1
            is_disrupted = 1 in (
                inbound["cancelled"],
                inbound["diverted"],
                outbound["cancelled"],
            )
            missed_counts[airport] += is_too_short or is_disrupted

    counts_df = connections.missed_connections(flights(spark, *legs), shortest, longest)
    assert connection_counts["HUB"] > missed_counts["HUB"] > 0
    assert_same_rows(
        counts_df.select("airport", "connection_count", "missed_count"),
        [
            (airport, connection_counts[airport], missed_counts[airport])
            for airport in connection_counts
        ],
    )


def test_connection_counts_ignore_duplicate_and_incomplete_flights(spark):
    inbound = flight(arrival_delay=45)
    outbound = flight(route="BBB-CCC", scheduled_departure=1200)
    required_columns = [
        "day",
        "airline",
        "flight_number",
        "origin_airport",
        "destination_airport",
    ]
    required_columns += ["scheduled_departure", "scheduled_time"]
    incomplete_legs = [
        leg | {"flight_number": number, column: None}
        for leg in (inbound, outbound)
        for number, column in enumerate(required_columns, 2)
    ]
    counts_df = connections.missed_connections(
        flights(spark, *[inbound, outbound] * 2, *incomplete_legs)
    )
    assert_same_rows(counts_df.drop("event_date"), [("XA", "BBB", 1, 1)])
    assert connections.missed_connections(flights(spark)).isEmpty()


@pytest.mark.parametrize("max_slice_rows", [1, 100])
def test_turnarounds_use_latest_version_of_each_flight(spark, max_slice_rows):
    schedule = {"AAA-BBB": 2200, "BBB-CCC": 2345}
    legs = [
        flight(route=route, scheduled_departure=hhmm)
        for route, hhmm in schedule.items()
    ]
    legs += [flight(scheduled_departure=2200, arrival_delay=5, landed="2015-02-01")]
    legs += [flight("2015-01-02", "CCC-AAA", scheduled_departure=40)]
    legs += [flight("2015-01-02", "DDD-AAA")]
    turnarounds_df = aircraft.turnarounds(
        flights(spark, *legs, flight(day=3, cancelled=1)), max_slice_rows
    )
    assert_same_rows(
        turnarounds_df.select(
            "origin_airport", "previous_destination", "ground_minutes", "status"
        ),
        [
            ("BBB", "BBB", 40, "ok"),
            ("CCC", "CCC", -5, "overlap"),
            ("DDD", "AAA", 500, "gap"),
        ],
    )


def test_delay_chains_are_independent_of_slice_size(spark, awkward_dir):
    df = read_flights(spark, awkward_dir)
    assert_same_rows(
        aircraft.delay_chains(df, max_slice_rows=1), aircraft.delay_chains(df)
    )


def test_utilization_counts_flown_minutes_per_aircraft(spark):
    legs = [
        ("N1", 100, 0),
        ("N1", 50, 0),
        ("N2", None, 0),
        ("N3", 70, 1),
        (None, 70, 0),
    ]
    rows = [
        flight(
            flight_number=number,
            tail_number=tail,
            elapsed_time=minutes,
            cancelled=cancelled,
        )
        for number, (tail, minutes, cancelled) in enumerate(legs)
    ]
    utilization_df = aircraft.fleet_utilization(flights(spark, *rows, rows[0]))
    assert_same_rows(utilization_df.drop("event_date"), [("XA", 2, 3, 75.0, 150)])
