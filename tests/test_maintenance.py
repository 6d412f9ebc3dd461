from datetime import date

import pytest

from skyledger.operators.curation import curate
from skyledger.plans import loads, maintenance
from tests.builders import list_data_files, flight, sources
from tests.support import assert_same_rows


def test_find_drift_detects_row_count_and_value_mismatches(spark, tmp_path):
    common_rows = [flight("2015-01-01"), flight("2015-01-01", flight_number=2)]
    target_rows = [
        *common_rows,
        flight("2015-01-02"),
        flight("2015-01-03", taxi_out=5, wheels_off=None),
    ]
    target_rows += [flight("2015-01-04", distance=1)] * 2
    source_rows = [
        *reversed(common_rows),
        flight("2015-02-30"),
        flight("2015-01-03", wheels_off=5),
    ]
    source_rows += [flight("2015-01-04", distance=2)] * 2
    target = loads.curated_table(str(tmp_path))
    loads.full_load(sources(spark, *target_rows), target)
    assert_same_rows(
        maintenance.find_drift(sources(spark, *source_rows), target),
        [
            (None, 1, 0, "rows_missing"),
            (date(2015, 1, 2), 0, 1, "rows_surplus"),
            (date(2015, 1, 3), 1, 1, "values_differ"),
            (date(2015, 1, 4), 2, 2, "values_differ"),
        ],
    )


def test_compaction_merges_files_and_keeps_every_row(spark, tmp_path):
    target = loads.curated_table(str(tmp_path))
    duplicate_rows = [flight("2015-01-01"), flight("2015-02-30")]
    unique_row = flight("2015-01-02")
    target.append(curate(*sources(spark, *duplicate_rows, unique_row)))
    target.append(curate(*sources(spark, *duplicate_rows)))
    untouched_files = list_data_files(tmp_path / "event_date=2015-01-02")

    assert maintenance.compact(spark, target, small_file_bytes=1).isEmpty()
    assert_same_rows(
        maintenance.compact(spark, target), [(date(2015, 1, 1), 2, 2), (None, 2, 2)]
    )
    assert len(list_data_files(tmp_path)) == 3
    assert untouched_files < list_data_files(tmp_path)
    assert_same_rows(
        target.read(spark),
        curate(*sources(spark, *duplicate_rows, *duplicate_rows, unique_row)),
    )


def test_compaction_skips_new_table_and_rejects_unpartitioned_table(spark, tmp_path):
    assert (
        maintenance.compact(spark, loads.curated_table(f"{tmp_path}/new")).collect()
        == []
    )
    with pytest.raises(ValueError, match="no partitions"):
        maintenance.compact(spark, loads.curated_table(f"{tmp_path}/flat", ()))
