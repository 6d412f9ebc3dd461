import pytest

from skyledger.llm import exact_dedup, queries
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    run_reference_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

LONG = "word " * 300_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a b",
    "a \t\r\n b",
    "a\x0bb",
    " a b",
    "a\u00a0b",
    LONG,
    LONG + "x",
    LONG,
]
ROWS = [*enumerate(TEXTS), (3, "one"), (None, "one"), (None, "alone")]


def test_groups_match_reference_sql_on_sample_and_edge_cases(
    spark, small_dir, tmp_path
):
    for data_dir in (small_dir, write_corpus(spark, tmp_path, documents=ROWS)):
        expected = run_reference_sql(data_dir, "exact_duplicates")
        assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("max_filter_words", [1, 1 << 20])
def test_keeps_one_row_per_text_regardless_of_bloom_filter_saturation(
    spark, max_filter_words
):
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), max_filter_words
    )
    dropped_ids = {1, 8, 10, 11, 16}
    expected = [row for row in enumerate(TEXTS) if row[0] not in dropped_ids] + [
        (None, "alone")
    ]
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected))
    )


def test_duplicate_groups_ignores_conflicting_input_columns(spark):
    groups_df = exact_dedup.duplicate_groups(
        with_conflicting_columns(documents(spark, [(2, "x"), (1, "x")]))
    )
    assert_same_rows(groups_df.drop("text_sha256"), [(1, 1, 2, True), (2, 1, 2, False)])


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.duplicate_groups(documents(spark, [])).collect() == []
