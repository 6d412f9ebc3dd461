import os
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import INT, TEXT, TIMESTAMP, schema
from skyledger.sources import merges
from skyledger.sources.database import read_database, read_query
from skyledger.sources.table import Table
from tests.builders import list_data_files, make_df
from tests.support import assert_same_rows, derby_url

TABLE_SCHEMA = schema(part=INT, key=TEXT, value=TEXT)
PARTITION_LAYOUTS = [(), ("part",)]


@pytest.fixture
def rows(spark):
    def build_df(*values):
        return make_df(
            spark,
            TABLE_SCHEMA,
            [dict(zip(TABLE_SCHEMA.names, row, strict=True)) for row in values],
        )

    return build_df


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_append_resolves_columns_by_name_and_keeps_duplicates(
    spark, tmp_path, rows, file_format
):
    table = Table(TABLE_SCHEMA, f"{tmp_path}/t", file_format)
    table.append(rows((1, "k", "v")))
    table.append(rows((1, "k", "v")).selectExpr("value", "key AS KEY", "part"))
    assert_same_rows(table.read(spark), [(1, "k", "v")] * 2)


def test_append_rejects_mismatched_columns(tmp_path, rows):
    with pytest.raises(ValueError, match="'other', 'value'"):
        Table(TABLE_SCHEMA, str(tmp_path)).append(
            rows().withColumnRenamed("value", "other")
        )


@pytest.mark.parametrize("layout", PARTITION_LAYOUTS)
def test_table_is_empty_before_first_write_and_after_empty_overwrite(
    spark, tmp_path, rows, layout
):
    table = Table(TABLE_SCHEMA, f"{tmp_path}/t", partition_by=layout)
    assert table.read(spark).isEmpty()
    table.append(rows((1, "k", "v")))
    assert table.overwrite(rows(), observe=F.count("*")) == 0
    assert table.read(spark).isEmpty()
    assert table.read(spark).schema == TABLE_SCHEMA


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path, rows):
    table = Table(TABLE_SCHEMA, str(tmp_path), partition_by=("part",))
    table.append(rows((1, "a", "old"), (2, "b", "old"), (None, "c", "old")))
    unaffected_files = list_data_files(tmp_path / "part=1")
    table.replace_partitions(rows((2, "d", "new"), (None, "e", "new")))
    assert_same_rows(
        table.read(spark), [(1, "a", "old"), (2, "d", "new"), (None, "e", "new")]
    )
    assert list_data_files(tmp_path / "part=1") == unaffected_files


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, rows, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Table(TABLE_SCHEMA, f"{tmp_path}/t", partition_by=("part",))
    table.append(rows((1, "a", "old")))
    table.overwrite(rows((2, "b", "new")))
    assert_same_rows(table.read(spark), [(2, "b", "new")])


@pytest.mark.parametrize("layout", PARTITION_LAYOUTS)
def test_catalog_table_writes_are_visible_in_sql(spark, tmp_path, rows, layout):
    relative_path = os.path.relpath(tmp_path / "it's 100%")
    table = Table(
        TABLE_SCHEMA, relative_path, partition_by=layout, name=f"t_{uuid.uuid4().hex}"
    )
    table.append(rows((1, "a", "x")))
    assert_same_rows(read_query(spark, f"SELECT key FROM {table.name}"), [("a",)])
    table.overwrite(rows((2, "b", "x"), (None, "c", "x")))
    result_df = read_query(spark, f"SELECT part, key FROM {table.name}")
    assert_same_rows(result_df, [(2, "b"), (None, "c")])


def test_table_name_registered_at_another_path_is_rejected_before_write(tmp_path, rows):
    name = f"t_{uuid.uuid4().hex}"
    Table(TABLE_SCHEMA, f"{tmp_path}/first", name=name).append(rows((1, "a", "x")))
    with pytest.raises(ValueError, match="is taken"):
        Table(TABLE_SCHEMA, f"{tmp_path}/second", name=name).append(rows((2, "b", "x")))
    assert not (tmp_path / "second").exists()


def test_upsert_rejects_unpartitioned_table(spark, tmp_path, rows):
    table = Table(TABLE_SCHEMA, str(tmp_path))
    table.append(rows((1, "a", "z")))
    with pytest.raises(ValueError, match="no partitions"):
        merges.upsert(table, rows((1, "a", "new")), ["key"])
    assert_same_rows(table.read(spark), [(1, "a", "z")])


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path, rows):
    table = Table(TABLE_SCHEMA, f"{tmp_path}/t", partition_by=("part",))
    merges.upsert(
        table,
        rows((1, "a", "z"), (1, None, "z"), (1, "b", "z"), (2, "c", "z")),
        ["key"],
    )
    updates = [(1, "a", None), (1, None, "new"), (None, "d", "new")]
    for _ in range(2):
        merges.upsert(table, rows(*updates), ["key"])
    assert_same_rows(table.read(spark), [*updates, (1, "b", "z"), (2, "c", "z")])


def test_merge_reads_only_affected_partitions(spark, tmp_path, rows):
    table = Table(TABLE_SCHEMA, str(tmp_path), partition_by=("part",))
    table.append(rows((1, "a", None), (2, "b", None)))
    # Write a deliberately corrupt file so that reading this partition fails.
    (tmp_path / "part=2" / "broken.parquet").write_text("not parquet")
    merges.append_distinct(table, rows((1, "a", None), (1, "a", ""), (1, "a", "")))
    assert_same_rows(
        table.read(spark).filter("part = 1"), [(1, "a", None), (1, "a", "")]
    )


def test_append_missing_preserves_duplicate_counts(spark, tmp_path, rows):
    table = Table(TABLE_SCHEMA, str(tmp_path))
    table.append(rows((1, "a", None)))
    merges.append_missing(table, rows(*[(1, "a", None)] * 3), table.read(spark))
    assert_same_rows(table.read(spark), [(1, "a", None)] * 3)


def test_append_missing_distinguishes_null_from_empty_and_keeps_extra_rows(
    spark, tmp_path, rows
):
    table = Table(TABLE_SCHEMA, str(tmp_path))
    existing_rows = [(None, None, None), (1, "a", None), (1, "a", None), (2, "b", "c")]
    new_rows = [(None, None, None), (1, None, "a"), (1, "a", "")]
    table.append(rows(*existing_rows))
    for batch in ([], [*existing_rows[:2], *new_rows]):
        merges.append_missing(table, rows(*batch), table.read(spark))
    assert_same_rows(table.read(spark), existing_rows + new_rows)


def test_table_repr_omits_options():
    # This is a dummy password for the test.
    assert "hunter" not in repr(
        Table(TABLE_SCHEMA, format="jdbc", options={"password": "hunter"})
    )


def test_jdbc_round_trip_preserves_values(spark):
    notes_schema = schema(id=INT, note=TEXT, seen=TIMESTAMP)
    seen_at = datetime(2015, 6, 1, 12, 0, 0, 123456, tzinfo=UTC)
    notes = [None, "", " padded ", "é" * 40000]
    records = [{"id": i, "note": note, "seen": seen_at} for i, note in enumerate(notes)]
    input_df = make_df(spark, notes_schema, records)
    url = derby_url()
    Table(
        notes_schema, format="jdbc", options={"url": url, "dbtable": "notes"}
    ).overwrite(input_df)

    read_options = {
        "partitionColumn": "id",
        "lowerBound": 0,
        "upperBound": 4,
        "numPartitions": 2,
    }
    result_df = read_database(spark, url, "SELECT * FROM notes", read_options)
    assert result_df.select(F.spark_partition_id()).distinct().count() == 2
    assert_same_rows(result_df, input_df)
    query = 'SELECT count(*) AS n FROM notes WHERE "id" > 0'
    count_df = read_query(spark, query, "jdbc", {"url": url})
    assert_same_rows(count_df, [(3,)])
