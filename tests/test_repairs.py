"""Test backfills, airport updates and flight corrections."""

from datetime import date

import pytest

from skyledger.operators.curation import curate
from skyledger.plans import corrections, loads, recovery, repairs
from skyledger.schemas import (
    AIRPORT_UPDATES_SCHEMA,
    AIRPORTS_SCHEMA,
    DELIVERED_FLIGHTS_SCHEMA,
)
from skyledger.sources.table import BY_DATE, BY_MONTH, Table
from tests.builders import list_data_files, flight, flights, make_df, sources
from tests.support import assert_same_rows


def test_backfill_rewrites_only_incomplete_partitions(spark, tmp_path):
    initial_rows = [flight("2015-01-01"), flight("2015-01-03")]
    late_rows = [flight("2015-01-02"), flight("2015-01-03"), flight("2015-02-30")]
    inputs = sources(spark, *initial_rows, *late_rows)
    target = loads.curated_table(str(tmp_path))
    loads.full_load(sources(spark, *initial_rows), target)
    unaffected_files = list_data_files(tmp_path / "event_date=2015-01-01")

    result_df = repairs.backfill(inputs, target)
    assert_same_rows(
        result_df, [(None, 0, 1), (date(2015, 1, 2), 0, 1), (date(2015, 1, 3), 1, 2)]
    )
    assert_same_rows(target.read(spark), curate(*inputs))
    assert unaffected_files and unaffected_files <= (
        backfilled_files := list_data_files(tmp_path)
    )
    assert repairs.backfill(inputs, target).isEmpty()
    assert list_data_files(tmp_path) == backfilled_files


def test_backfill_rejects_target_not_partitioned_by_date(spark, tmp_path):
    with pytest.raises(ValueError, match="full load"):
        repairs.backfill(sources(spark), loads.curated_table(str(tmp_path), BY_MONTH))


def test_airport_updates_restate_names_add_flights_and_remove_join_duplicates(
    spark, tmp_path
):
    routes = ["AAA-BBB", "BBB-AAA", "BBB-AAA", "NEW-BBB", "BBB-CCC"]
    inputs = sources(
        spark, *(flight(f"2015-01-0{n}", route) for n, route in enumerate(routes, 1))
    )
    airports = Table(AIRPORTS_SCHEMA, f"{tmp_path}/airports")
    inputs = inputs._replace(
        airports=inputs.airports.union(inputs.airports.filter("iata_code = 'AAA'"))
    )
    target = loads.curated_table(f"{tmp_path}/target")
    loads.full_load(inputs, target)
    unaffected_files = list_data_files(f"{target.path}/event_date=2015-01-05")
    updates = [
        ("AAA", "Outdone", date(2015, 6, 1)),
        ("AAA", "Renamed", date(2015, 6, 1)),
        ("AAA", "Older", date(2015, 5, 1)),
        ("NEW", "Nport", date(2015, 5, 1)),
        ("BBB", "Undated", None),
    ]
    columns = ("update_id", "iata_code", "airport", "effective_date")
    rows = [
        dict(zip(columns, (n, *update), strict=True))
        for n, update in enumerate(updates)
    ]
    merge_args = (
        inputs,
        make_df(spark, AIRPORT_UPDATES_SCHEMA, rows),
        airports,
        target,
    )

    repairs.merge_airport_updates(*merge_args)
    assert_same_rows(
        target.read(spark).select("origin_airport_name", "destination_airport_name"),
        [
            ("Renamed", "Bport"),
            *[("Bport", "Renamed")] * 2,
            ("Nport", "Bport"),
            ("Bport", "Cport"),
        ],
    )
    assert airports.read(spark).count() == 4
    assert unaffected_files and unaffected_files <= (
        merged_files := list_data_files(tmp_path)
    )
    repairs.merge_airport_updates(*merge_args)
    assert list_data_files(tmp_path) == merged_files


@pytest.mark.parametrize(
    ("order", "layout"), [((0, 1, 1), BY_DATE), ((1, 0), BY_MONTH)]
)
def test_merge_deliveries_is_order_independent_and_idempotent(
    spark, tmp_path, order, layout
):
    deliveries = [
        [
            flight(arrival_delay=5),
            flight(flight_number=2),
            flight("2015-01-09", flight_number=3),
        ],
        [
            flight(landed="2015-02-01", arrival_delay=None),
            flight(
                landed="2015-02-01", flight_number=4, tail_number=None, arrival_delay=9
            ),
            flight(landed="2015-02-01", flight_number=4, arrival_delay=1),
            *[flight("2015-02-30", landed="2015-02-01")] * 2,
            flight(landed="2015-02-01", airline=None),
        ],
    ]
    current = corrections.current_flights_table(f"{tmp_path}/current", layout)
    keyless = corrections.keyless_flights_table(f"{tmp_path}/keyless")
    for i in order:
        corrections.merge_deliveries(flights(spark, *deliveries[i]), current, keyless)
    result_df = current.read(spark).select("flight_number", "arrival_delay")
    assert_same_rows(result_df, [(1, None), (2, 0), (3, 0), (4, 1)])
    assert_same_rows(
        keyless.read(spark).drop("landed_month"), flights(spark, *deliveries[1][3:])
    )


def test_dropped_flights_are_reloaded_once_with_repaired_codes(spark, tmp_path):
    valid = [
        flight(),
        flight(flight_number=2),
        flight("2015-01-02", "CCC-BBB", flight_number=2),
    ]
    repairable = [
        flight(airline=" xa", route="aaa-BBB "),
        flight("2015-02-30", "10001-BBB"),
    ]
    unrepairable = [flight(route="10002-BBB", flight_number=2), flight(route="ZZZ-bbb")]
    unrepairable += [flight(airline=None)]
    inputs = sources(spark, *valid, *repairable, *unrepairable)
    target = loads.curated_table(f"{tmp_path}/target")
    quarantine = Table(DELIVERED_FLIGHTS_SCHEMA, f"{tmp_path}/quarantine")
    loads.full_load(inputs, target)
    initial_files = list_data_files(target.path)
    for _ in range(2):
        recovery.reload_dropped_flights(inputs, target, quarantine)
    expected_df = curate(*sources(spark, *valid, flight(), flight("2015-02-30")))
    assert_same_rows(target.read(spark), expected_df)
    assert_same_rows(quarantine.read(spark), flights(spark, *unrepairable))
    assert initial_files < list_data_files(target.path)


@pytest.mark.parametrize("copies", [0, 2])
def test_reload_preserves_duplicates_and_flights_with_null_service_keys(
    spark, tmp_path, copies
):
    nulls = {"flight_number": None, "scheduled_departure": None}
    unrepairable = [
        flight(origin_airport=None),
        flight(route="10001-BBB", **nulls),
    ] * copies
    inputs = sources(
        spark, *[flight(airline="xa", route="ccc-BBB", **nulls)] * copies, *unrepairable
    )
    inputs = inputs._replace(airlines=inputs.airlines.union(inputs.airlines))
    target = loads.curated_table(f"{tmp_path}/target", BY_MONTH)
    quarantine = Table(DELIVERED_FLIGHTS_SCHEMA, f"{tmp_path}/quarantine")
    loads.full_load(inputs, target)
    for _ in range(2):
        recovery.reload_dropped_flights(inputs, target, quarantine)
    repaired = [flight(route="CCC-BBB", **nulls)] * copies * 2
    assert_same_rows(target.read(spark), curate(*sources(spark, *repaired)))
    assert_same_rows(quarantine.read(spark), flights(spark, *unrepairable))
