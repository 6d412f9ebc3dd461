"""Test curation and the five standard reports with flights that each exercise one rule."""

import uuid
from datetime import date

import pytest

from skyledger.operators import curation
from skyledger.plans.loads import load_and_report
from skyledger.plans.refresh import ReportStore
from skyledger.reports import standard, views
from skyledger.schemas import CURATED_SCHEMA
from skyledger.sources.dataset import read_sources
from skyledger.sources.table import Table
from tests.builders import flight, write_source_files, sources
from tests.support import assert_same_rows, to_tuples

# Date, airline, route, departure delay, arrival delay and cancellation reason for flights 1 to 11.
EDGE_CASES = [
    ("2015-01-01", "XA", "AAA-BBB", -5, 0, None),
    ("2015-01-01", "XA", "AAA-BBB", 10, -3, None),
    ("2015-01-02", "XA", "BBB-AAA", 5, 5, None),
    ("2015-01-02", "XB", "AAA-CCC", None, None, "B"),
    ("2015-01-03", "XC", "AAA-CCC", -4, 4, None),
    ("2015-01-03", "XB", "CCC-AAA", None, None, "X"),
    ("2015-02-30", "XB", "CCC-BBB", 0, -1, ""),
    ("2015-03-01", "ZZ", "AAA-BBB", 1, 1, None),
    ("2015-03-02", "XA", "10397-BBB", 1, 1, None),
    ("2015-03-03", "XA", "BBB-ZZZ", 1, 1, None),
    ("2016-01-01", "XA", "AAA-BBB", 30, None, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    fields = (
        "on",
        "airline",
        "route",
        "departure_delay",
        "arrival_delay",
        "cancellation_reason",
    )
    rows = [
        flight(flight_number=number, **dict(zip(fields, case, strict=True)))
        for number, case in enumerate(EDGE_CASES, start=1)
    ]
    return curation.curate(*sources(spark, *rows))


def numbers(df):
    return sorted(row.flight_number for row in df.collect())


def all_reports(curated_df):
    reports = {
        name: report.build(curated_df) for name, report in standard.REPORTS.items()
    }
    return standard.union_reports(reports)


def test_curate_drops_unmatched_flights_and_keeps_null_dates(edge):
    assert edge.schema == CURATED_SCHEMA
    assert numbers(edge) == [1, 2, 3, 4, 5, 6, 7, 11]
    assert numbers(edge.filter("event_date IS NULL")) == [7]


def test_watermark_filter_is_exclusive(edge):
    assert numbers(curation.after_watermark(edge, date(2015, 1, 2))) == [5, 6, 11]
    assert numbers(curation.after_watermark(edge, date(2015, 12, 31))) == [11]
    assert numbers(curation.after_watermark(edge, None)) == numbers(edge)
    assert_same_rows(curation.high_water_mark(edge), [(date(2016, 1, 1),)])


def test_preview_returns_subset_of_delays(edge):
    preview = to_tuples(curation.preview_delays(edge, rows=3))
    assert len(preview) == 3
    assert set(preview) <= set(to_tuples(curation.delays(edge)))


def test_monthly_flights(edge):
    report = sorted(to_tuples(standard.monthly_flights(edge)))
    assert report[-1] == (2, 2015, 1, "Alpha", "Aport")
    assert [row[0] for row in report[:-1]] == [1] * 6


def test_on_time_ratio_counts_null_delays_as_not_on_time(edge):
    assert_same_rows(standard.on_time_ratio(edge), [(0.5, "Alpha"), (0.333333, "Beta")])
    report_2015 = standard.on_time_ratio(edge, year=2015)
    assert_same_rows(report_2015, [(0.666667, "Alpha"), (0.333333, "Beta")])


def test_flight_can_be_both_on_time_and_delayed(edge):
    assert_same_rows(standard.delayed_flights(edge), [(2, "Alpha")])


def test_delayed_flights_are_sorted_by_count_descending(spark, small_dir):
    report = standard.delayed_flights(curation.curate(*read_sources(spark, small_dir)))
    counts = [row.delayed_flights_count for row in report.collect()]
    assert len(set(counts)) > 5
    assert counts == sorted(counts, reverse=True)


def test_unknown_cancellation_reasons_are_grouped_as_null(edge):
    report = standard.cancellation_reasons(edge)
    assert_same_rows(report, [(1, "Weather", "Aport"), (2, None, "Cport")])


def test_single_flight_routes_are_directed_and_flown_once_across_airlines(edge):
    assert_same_rows(standard.single_flight_routes(edge), [(1, "Alpha"), (2, "Beta")])


def test_views_match_dataframe_reports(spark, awkward_dir):
    session = spark.newSession()
    curated_df = curation.curate(*read_sources(session, awkward_dir))
    curated_df.createTempView("awkward")
    views.publish_views(session, "awkward", temporary=True)
    for name, view in views.read_views(session).items():
        report = standard.REPORTS[name].build(curated_df)
        assert view.dtypes == report.dtypes
        assert_same_rows(view, report)


def test_views_reflect_appended_rows(spark, tmp_path):
    target = Table(
        CURATED_SCHEMA, f"{tmp_path}/target", name=f"curated_{uuid.uuid4().hex}"
    )
    reports = load_and_report(spark, write_source_files(tmp_path, flight()), target)
    assert_same_rows(reports["single_flight_routes"], [(1, "Alpha")])
    target.append(curation.curate(*sources(spark, flight())))
    assert_same_rows(spark.table("task1_view"), [(2, 2015, 1, "Alpha", "Aport")])
    assert spark.table("task6_view").isEmpty()


def test_incremental_refresh_with_replayed_batch_matches_full_recompute(
    spark, tmp_path, awkward_dir
):
    inputs = read_sources(spark, awkward_dir)
    store = ReportStore(str(tmp_path))
    for batch_name, operator in [("early", "<"), ("late", ">="), ("early", "<")]:
        batch_df = inputs.flights.filter(f"landed_at {operator} '2015-12-20'")
        store.refresh(batch_name, inputs._replace(flights=batch_df))
    assert_same_rows(
        standard.union_reports(store.read(spark)), all_reports(curation.curate(*inputs))
    )
