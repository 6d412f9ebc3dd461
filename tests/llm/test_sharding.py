import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries, sharding
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS * 8, "long " * 200_000]),
    (3, "one"),
    (None, "x"),
    (None, "y"),
]


@pytest.fixture
def keys(spark):
    return spark.range(30_000).toDF("doc_id")


def test_manifest_covers_all_rows_with_contiguous_slots(spark, tmp_path):
    manifest = queries.shard_manifest(
        spark, write_corpus(spark, tmp_path, documents=ROWS)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    rows = manifest.collect()
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(ROWS))


def test_shard_sizes_are_proportional_to_weights(keys):
    weights = {3: 1, 10: 2, 11: 0.5, 40: 6.5}
    counts = dict(
        to_tuples(
            keys.groupBy(sharding.shard_for_key(F.col("doc_id"), weights)).count()
        )
    )
    assert counts == pytest.approx(
        {shard: 3000 * w for shard, w in weights.items()}, rel=0.08
    )


def test_resharding_moves_rows_only_to_added_or_from_removed_shard(keys):
    [(target_shard, moved_count)] = to_tuples(
        sharding.find_moved_rows(keys, 9, 10).groupBy("shard").count()
    )
    assert (target_shard, moved_count) == (9, pytest.approx(3000, rel=0.08))
    moved_df = sharding.find_moved_rows(keys, 3, {0: 1, 2: 1})
    assert_same_rows(moved_df.select("old_shard").distinct(), [(1,)])


def test_assignments_are_independent_of_partitioning_and_key_type(keys):
    string_keys = keys.repartition(5).select(F.col("doc_id").cast("string"))
    actual = sharding.assign_shards(string_keys, 4).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    assert_same_rows(actual, sharding.assign_shards(keys, 4))


def test_write_shards_preserves_assignments_and_extra_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, ROWS))
    sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    columns = [name for name in docs.columns if name != "slot"]
    assigned_df = sharding.assign_shards(docs, 3).select(columns)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(columns), assigned_df
    )
    assert_same_rows(assigned_df.drop("shard"), docs.drop("shard", "slot"))


def test_empty_input_returns_no_assignments(spark):
    assert sharding.assign_shards(documents(spark, []), 8).collect() == []


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}])
def test_shards_require_positive_weights(spark, shards):
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_for_key(F.lit(1), shards)
