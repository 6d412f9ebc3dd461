import pytest
from pyspark.sql import functions as F

from skyledger.hash_filter import MAX_WORDS, HashFilter


@pytest.mark.parametrize(
    ("max_words", "most_found"), [(1, 5000), (64, 1200), (MAX_WORDS, 505)]
)
def test_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, max_words, most_found
):
    df, key_hash = spark.range(5000), F.xxhash64("id")
    hash_filter = HashFilter.of(df.filter("id < 500"), key_hash, max_words)
    candidate_ids = [row.id for row in hash_filter.candidates(df, key_hash).collect()]
    unmatched_ids = [row.id for row in hash_filter.others(df, key_hash).collect()]
    assert hash_filter.words.count() <= max_words
    assert set(range(500)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_found
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
