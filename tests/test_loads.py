"""Tests for successive full and delta loads, and target state after an interruption or failure."""

import os
from dataclasses import replace
from datetime import date

import pytest

from skyledger.plans import loads
from skyledger.schemas import CURATED_SCHEMA, EXCEPTION_LOG_SCHEMA, RUN_HISTORY_SCHEMA
from skyledger.sources import swaps
from skyledger.sources.delimited import SourceFiles
from skyledger.sources.file_index import IndexedFiles
from skyledger.sources.locks import folder_lock
from skyledger.sources.table import BY_DATE, BY_MONTH, Table
from tests.builders import (
    list_data_files,
    flight,
    write_source_files,
    sources,
    write_flight_file,
)
from tests.support import derby_url

JOB = "nightly"
FILE_LAYOUTS = {"by date": BY_DATE, "by month": BY_MONTH, "flat": ()}

INITIAL_FLIGHTS = [
    flight("2015-01-10", flight_number=1),
    flight("2015-02-30", flight_number=2),
]
NEWER_FLIGHTS = [flight("2015-01-11", flight_number=3)] * 2 + [
    flight("2015-02-01", flight_number=4)
]
LATE_FLIGHTS = [
    flight("2015-01-10", flight_number=5),
    flight("2015-13-01", flight_number=6),
]


def make_target(base_dir, kind):
    if kind == "database":
        return Table(
            CURATED_SCHEMA,
            format="jdbc",
            options={"url": derby_url(), "dbtable": "curated"},
        )
    return loads.curated_table(f"{base_dir}/target", FILE_LAYOUTS[kind])


@pytest.fixture
def target(tmp_path):
    return make_target(tmp_path, "by date")


def read_flight_numbers(spark, target):
    return sorted(
        row.flight_number
        for row in target.read(spark).select("flight_number").collect()
    )


@pytest.mark.parametrize("kind", [*FILE_LAYOUTS, "database"])
def test_delta_load_appends_only_newer_dates_and_is_idempotent(spark, tmp_path, kind):
    target = make_target(tmp_path, kind)
    watermark = loads.full_load(sources(spark, *INITIAL_FLIGHTS), target)
    assert watermark == date(2015, 1, 10)
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        new_watermark = loads.delta_load(
            sources(spark, *INITIAL_FLIGHTS, *NEWER_FLIGHTS, *LATE_FLIGHTS),
            target,
            watermark,
        )
        assert new_watermark == date(2015, 2, 1)
        assert read_flight_numbers(spark, target) == [1, 2, 3, 3, 4]
    assert initial_files <= list_data_files(tmp_path)


@pytest.mark.parametrize("kind", ["by date", "by month", "database"])
def test_delta_load_rerun_completes_partial_write(spark, tmp_path, kind):
    target = make_target(tmp_path, kind)
    loads.delta_load(sources(spark, NEWER_FLIGHTS[0]), target, date(2015, 1, 10))
    loads.delta_load(sources(spark, *NEWER_FLIGHTS), target, date(2015, 1, 10))
    assert read_flight_numbers(spark, target) == [3, 3, 4]


def test_empty_delta_load_preserves_rewound_watermark_and_existing_rows(spark, target):
    loads.full_load(sources(spark, *NEWER_FLIGHTS), target)
    assert loads.delta_load(sources(spark), target, date(2015, 1, 10)) == date(
        2015, 1, 10
    )
    assert read_flight_numbers(spark, target) == [3, 3, 4]


def test_full_load_removes_partitions_missing_from_source(spark, target):
    loads.full_load(sources(spark, *INITIAL_FLIGHTS), target)
    loads.full_load(sources(spark, *NEWER_FLIGHTS), target)
    assert read_flight_numbers(spark, target) == [3, 3, 4]
    assert loads.full_load(sources(spark), target) is None
    assert read_flight_numbers(spark, target) == []


@pytest.mark.parametrize(
    ("kind", "adaptive"), [("by date", True), ("by date", False), ("flat", True)]
)
def test_unreadable_file_leaves_target_unchanged(
    spark, tmp_path, configure, kind, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    target = make_target(tmp_path, kind)
    source_files = write_source_files(tmp_path, *INITIAL_FLIGHTS)
    loads.full_load(source_files.read(spark), target)
    # Simulate a corrupt gzip file.
    (tmp_path / "flights" / "second.csv.gz").write_text("not an archive")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loads.full_load(source_files.read(spark), target)
    assert read_flight_numbers(spark, target) == [1, 2]


@pytest.mark.parametrize("kind", [*FILE_LAYOUTS, "database"])
def test_delta_load_with_rewound_watermark_preserves_rows_removed_from_source(
    spark, tmp_path, kind
):
    target = make_target(tmp_path, kind)
    loads.full_load(sources(spark, INITIAL_FLIGHTS[0], LATE_FLIGHTS[0]), target)
    remaining_inputs = sources(
        spark, LATE_FLIGHTS[0], flight("2015-01-10", flight_number=7)
    )
    loads.delta_load(remaining_inputs, target, date(2015, 1, 1))
    assert read_flight_numbers(spark, target) == [1, 5, 7]


@pytest.mark.parametrize("kind", ["by date", "flat", "database"])
def test_full_load_write_failure_leaves_target_unchanged(spark, tmp_path, kind):
    target = make_target(tmp_path, kind)
    loads.full_load(sources(spark, *INITIAL_FLIGHTS), target)
    # Force a write failure with a missing codec (files) or an undersized column (JDBC).
    bad_options = {
        "compression": "lzo",
        "createTableColumnTypes": "airline_name VARCHAR(1)",
    }
    with pytest.raises(Exception, match="LzoCodec|truncation"):
        loads.full_load(
            sources(spark, *NEWER_FLIGHTS),
            replace(target, options=target.options | bad_options),
        )
    assert read_flight_numbers(spark, target) == [1, 2]


@pytest.mark.parametrize(
    ("renames", "expected"), [(0, [1, 2]), (1, [3, 3, 4]), (2, [3, 3, 4])]
)
def test_interrupted_swap_leaves_either_old_or_new_rows(
    spark, target, monkeypatch, renames, expected
):
    loads.full_load(sources(spark, *INITIAL_FLIGHTS), target)
    allowed_renames = [swaps.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(swaps, "rename", lambda *paths: allowed_renames.pop()(*paths))
        loads.full_load(sources(spark, *NEWER_FLIGHTS), target)
    assert read_flight_numbers(spark, target) == expected
    march_inputs = sources(spark, flight("2015-03-01", flight_number=9))
    loads.delta_load(march_inputs, target, date(2015, 2, 1))
    assert read_flight_numbers(spark, target) == [*expected, 9]


def test_lock_held_by_another_process_blocks_until_lease_expires(spark, tmp_path):
    (tmp_path / "other").touch()
    with pytest.raises(TimeoutError), folder_lock(spark, str(tmp_path), wait_seconds=0):
        pass
    os.utime(tmp_path / "other", (0, 0))
    with folder_lock(spark, str(tmp_path), wait_seconds=0):
        pass
    assert os.listdir(tmp_path) == ["other"]


def test_file_index_reads_only_new_modified_or_post_watermark_files(spark, tmp_path):
    indexed_files = IndexedFiles(
        write_source_files(tmp_path, *INITIAL_FLIGHTS), f"{tmp_path}/index"
    )
    first_file = tmp_path / "flights" / "first.csv"
    second_file = tmp_path / "flights" / "day [2]%.csv"

    def read_flight_numbers_after(watermark):
        flights_df = indexed_files.read_after(spark, watermark).flights
        return sorted(
            row.flight_number for row in flights_df.select("flight_number").collect()
        )

    assert read_flight_numbers_after(date(2015, 1, 10)) == []
    # Change the contents but preserve size and mtime to detect whether the file is re-read.
    original_stat = first_file.stat()
    first_file.write_text(first_file.read_text().replace("2015", "2019"))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_flight_file(second_file, *NEWER_FLIGHTS)
    assert read_flight_numbers_after(date(2015, 1, 10)) == [3, 3, 4]
    assert read_flight_numbers_after(date(2015, 1, 9)) == [1, 2, 3, 3, 4]
    first_file.touch()
    assert read_flight_numbers_after(date(2015, 2, 1)) == [1, 2]
