import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from skyledger.network import components, journeys, paths
from skyledger.network.pagerank import pagerank
from tests.builders import curated, flight, flights
from tests.support import assert_same_rows, parse_timestamp


def make_route_chain(length):
    """Return shuffled airport codes and flights connecting each airport to the next."""
    codes = [
        f"P{number:03}"
        for number in random.Random(length).sample(range(length), length)
    ]
    return codes, [flight(route=f"{a}-{b}", distance=10) for a, b in pairwise(codes)]


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    # Covers a hub, a dangling node, a self-loop, source nodes, a disconnected component and a cycle.
    routes = (
        ["HUB-A"] * 30
        + ["A-HUB"] * 20
        + ["HUB-END", "A-A", "NEW-HUB", "I-J", "J-I", "K-I"]
    )
    routes += ["A-R1", "R1-R2", "R2-R3", "R3-R1"]
    codes = sorted({code for route in routes for code in route.split("-")})
    weights = np.zeros((len(codes), len(codes)))
    for route in routes:
        weights[tuple(map(codes.index, route.split("-")))] += 1
    departures = weights.sum(axis=1)
    weights[departures == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(codes), 0.15 / len(codes))
    exact_scores = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * transition_matrix, teleport
    )

    ranked = sorted(
        pagerank(curated(spark, *(flight(route=route) for route in routes))).collect()
    )
    assert [row.airport for row in ranked] == codes
    assert [row.departures for row in ranked] == list(departures)
    assert [row.score for row in ranked] == pytest.approx(exact_scores, rel=1e-4)
    assert sum(row.score for row in ranked) == pytest.approx(1)


def test_pagerank_is_empty_for_empty_input(spark):
    assert pagerank(curated(spark)).isEmpty()


def test_fewest_legs_has_no_path_length_limit(spark):
    codes, legs = make_route_chain(40)
    expected = [
        ("Alpha", codes[i], codes[j], j - i) for i, j in combinations(range(40), 2)
    ]
    assert_same_rows(paths.fewest_legs(curated(spark, *legs)), expected)


def test_shortest_miles_breaks_ties_by_leg_count(spark):
    miles = {"A-B": 1, "B-C": 1, "A-C": 2, "C-D": 1, "A-D": 9, "D-E": 2**31 - 1}
    df = curated(
        spark, *(flight(route=route, distance=miles[route]) for route in miles)
    )
    assert_same_rows(
        paths.shortest_miles(df).filter("from_airport = 'A'").drop("from_airport"),
        [("B", 1, 1, 1), ("C", 2, 1, 2), ("D", 3, 2, 9), ("E", 2**31 + 2, 3, None)],
    )


def test_components_handle_long_chains_and_isolated_airports(spark):
    codes, legs = make_route_chain(200)
    components_df = components.daily_components(
        curated(spark, *legs, flight(route="LONE-LONE"))
    )
    assert_same_rows(
        components_df.select("airport", "component", "component_size"),
        [("LONE", "LONE", 1), *((code, "P000", 200) for code in codes)],
    )


def test_earliest_arrivals_break_ties_by_leg_count(spark):
    # The earliest arrival at B is via A, but the later direct flight also makes the connection to C.
    schedule = {"HUB-A": 600, "A-B": 730, "HUB-B": 900, "B-C": 1030, "C-D": 1159}
    legs = [
        flight(route=route, flight_number=hhmm, scheduled_departure=hhmm)
        for route, hhmm in schedule.items()
    ]
    arrivals_df = journeys.earliest_arrivals(flights(spark, *legs))
    assert_same_rows(
        arrivals_df.select("airport", "earliest_arrival", "leg_count"),
        [
            ("A", parse_timestamp("2015-01-01 07:00"), 1),
            ("B", parse_timestamp("2015-01-01 08:30"), 2),
            ("C", parse_timestamp("2015-01-01 11:30"), 2),
        ],
    )


def test_dominated_legs_are_dropped_from_timetable(spark):
    schedule = [(1000, 60), (1000, 70), (1000, 60), (900, 120), (800, 60)]
    rows = [
        flight(flight_number=number, scheduled_departure=hhmm, scheduled_time=minutes)
        for number, (hhmm, minutes) in enumerate(schedule)
    ]
    legs = journeys.timetable(flights(spark, *rows))
    assert_same_rows(legs.select("flights"), [(3,), (1,), (1,)])
    pruned_df = journeys.drop_dominated_legs(legs).selectExpr(
        "departure % 1440", "arrival % 1440"
    )
    assert_same_rows(pruned_df, [(480, 540), (600, 660)])
