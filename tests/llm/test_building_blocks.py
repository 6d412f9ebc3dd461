"""Tests for shared helpers: Bloom filters, sampling, row numbering, salted joins, connected components."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import bloom
from skyledger.llm.components import connected_components
from skyledger.llm.numbering import number_rows
from skyledger.llm.salting import salted_join
from skyledger.llm.sampling import stable_sample
from tests.llm.builders import table
from tests.support import assert_same_rows, to_tuples


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "IF(id < 50, 0, id % 39000) AS key"
    )
    key_hash = F.xxhash64("key")
    candidates_df, unique_df = bloom.filter_of_repeats(df, key_hash).split(df, key_hash)
    assert unique_df.filter("key = 0 OR key BETWEEN 50 AND 999").isEmpty()
    assert 1950 < candidates_df.count() < 2300
    assert candidates_df.count() + unique_df.count() == 40_000


def test_bloom_filter_respects_max_words(spark):
    df = spark.range(5000).selectExpr("id DIV 2 AS key")
    key_hash = F.xxhash64("key")
    for build_filter in (bloom.filter_of, bloom.filter_of_repeats):
        bloom_filter = build_filter(df, key_hash, max_words=20)
        assert bloom_filter.words.count() <= 20
        assert bloom_filter.split(df, key_hash)[1].isEmpty()


@pytest.mark.parametrize("size", [3, 500, 9000])
def test_stable_sample_selects_rows_with_smallest_hashes(spark, size):
    df = spark.range(8000)
    sample_hash = F.xxhash64("id")
    assert_same_rows(
        stable_sample(df, sample_hash, size), df.orderBy(sample_hash).limit(size)
    )


def test_number_rows_distributes_tied_rows_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(9000).selectExpr(
        "IF(id < 8000, NULL, id % 2) AS kind", "id DIV 8000 AS age"
    )
    numbered_df = number_rows(df, F.col("kind"), [F.col("age")], "place")
    group_sizes = {None: 8000, 0: 500, 1: 500}
    expected = [
        (kind, row_number)
        for kind, size in group_sizes.items()
        for row_number in range(size)
    ]
    assert_same_rows(numbered_df.select("kind", "place"), expected)
    part_files = [path for path in numbered_df.inputFiles() if "/ranged-" in path]
    task_counts_df = (
        spark.read.parquet(*part_files).groupBy("_metadata.file_name").count()
    )
    assert max(count for _, count in to_tuples(task_counts_df)) < 2500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_without_aqe_or_broadcast(
    spark, configure, how
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(9000).selectExpr(
        "id", "IF(id < 6000, 0, nullif(id % 500, 7)) AS kind"
    )
    key_counts_df = df.filter("kind < 400").groupBy("kind").count()
    joined_df = salted_join(df, key_counts_df, "kind", "count", F.col("id"), how)
    assert_same_rows(joined_df, df.join(key_counts_df, "kind", how))
    task_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(F.count("count"))
    assert max(count for _, count in to_tuples(task_counts_df)) < 2500


@pytest.mark.parametrize("coalesce", [True, False])
def test_connected_components_of_long_path_and_star_graphs(spark, configure, coalesce):
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    configure("spark.sql.shuffle.partitions", 3)
    path = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(500, 540)),
        (700, 700),
    ]
    random.Random(2).shuffle(edges)
    expected = [(n, 0) for n in range(1, 120)] + [
        (n, 500) for n in (*range(501, 540), 999)
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges * 2)), expected
    )
