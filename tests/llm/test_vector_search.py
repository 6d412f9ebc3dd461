import math
import random

import pytest

from skyledger.llm import queries, vector_search
from tests.llm.builders import (
    run_reference_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        candidates = [
            (-sum(map(int.__mul__, query, vec)), n) for n, vec in rows if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_search_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(small_dir, "nearest_vectors")
    assert_same_rows(queries.nearest_vectors(spark, small_dir), expected)


@pytest.mark.parametrize("largest", [1, 5000, 2**30])
def test_tiled_top_k_matches_brute_force_with_ties_and_duplicates(spark, largest):
    rng = random.Random(largest)
    values = [0, 1, largest, largest - 1, -largest]
    rows = [(n, rng.choices(values, k=rng.randint(0, 4))) for n in range(-20, 100)]
    rows += rows[:9]
    query_rows = rows[::4]
    actual = vector_search.top_k(
        vectors(spark, query_rows),
        vectors(spark, rows),
        k=4,
        block_components=80,
        fan_in=2,
    )
    assert_same_rows(actual, brute_force_top_k(query_rows, rows, 4))


def test_invalid_vectors_are_excluded(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (2, [math.nan, 1]),
        (3, [1.0, None]),
        (4, None),
    ]
    rows += [(50, [math.inf, 0]), (100, None), (None, [1.0, 1.0]), (5, [-0.001, 0.0])]
    actual = queries.nearest_vectors(
        spark, write_corpus(spark, tmp_path, embeddings=rows)
    )
    assert_same_rows(actual, [(0, 1, 1, 256 * 128 - 128), (0, 2, 5, -256)])


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = vectors(spark, [(1, [2**62]), (2, [-(2**62)])])
    actual = vector_search.top_k(
        vectors_df.filter("vec_id = 1"), vectors_df, exclude_own=False
    )
    assert_same_rows(actual, [(1, 1, 1, 2**63 - 1), (1, 2, 2, 1 - 2**63)])


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for query_df, corpus_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert vector_search.top_k(query_df, corpus_df).collect() == []
