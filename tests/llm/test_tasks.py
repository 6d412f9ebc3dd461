"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from skyledger.llm.tasks import LARGE_SLICE, map_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_batch_sizes(spark, n_texts, text_bytes):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts = spark.range(n_texts, numPartitions=1).selectExpr(
        f"repeat('x', {text_bytes}) AS text"
    )
    return [
        row.size for row in map_batches(texts, measure_batches, "size long").collect()
    ]


@pytest.mark.parametrize(
    ("n_texts", "text_bytes"), [(300, 100_000), (2, 3 * LARGE_SLICE)]
)
def test_batch_size_is_bounded_without_truncating_texts(spark, n_texts, text_bytes):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    sizes = collect_batch_sizes(spark, n_texts, text_bytes)
    assert sum(sizes) == n_texts * text_bytes
    assert max(sizes) <= LARGE_SLICE + text_bytes


def test_respects_session_batch_size_limit(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, 8 * LARGE_SLICE)
    assert collect_batch_sizes(spark, 100, 100_000) == [10_000_000]
