"""Sliced Timeline operations match a single window over each key's full history."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.timelines import SLICE_COLUMN, Timeline
from skyledger.schemas import LONG, TEXT, schema
from tests.builders import make_df
from tests.support import assert_same_rows


def full_history_window():
    return Window.partitionBy("key").orderBy("position", "id")


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        {
            "id": event_id,
            "key": rng.choice(
                ["hot", "hot", "hot", "cold", None, f"rare{rng.randrange(30)}"]
            ),
            "position": rng.choice(
                [rng.randrange(-40, 40), rng.randrange(-5000, 5000)]
            ),
            "value": rng.choice([None, None, rng.randrange(-9, 9)]),
        }
        for event_id in range(400)
    ]
    return make_df(spark, schema(id=LONG, key=TEXT, position=LONG, value=LONG), rows)


@pytest.mark.parametrize("slice_length", [1, 25])
def test_previous_value(events, slice_length):
    timeline = Timeline(["key"], "position", ["id"], slice_length)
    preceding_window = full_history_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = F.last("value", ignorenulls=True).over(preceding_window)
    actual_df = timeline.with_previous(events, F.col("value"), "found").drop(
        SLICE_COLUMN
    )
    assert_same_rows(actual_df, events.withColumn("found", expected))


@pytest.mark.parametrize("slice_length", [1, 25])
def test_next_value(events, slice_length):
    timeline = Timeline(["key"], "position", ["id"], slice_length)
    following_window = full_history_window().rowsBetween(1, Window.unboundedFollowing)
    expected = F.first("value", ignorenulls=True).over(following_window)
    actual_df = timeline.with_next(events, F.col("value"), "found").drop(SLICE_COLUMN)
    assert_same_rows(actual_df, events.withColumn("found", expected))


@pytest.mark.parametrize("slice_length", [1, 25])
def test_running_total_includes_ties(events, slice_length):
    timeline = Timeline(["key"], "position", slice_length=slice_length)
    expected = F.sum("value").over(Window.partitionBy("key").orderBy("position"))
    actual_df = timeline.with_running_total(events, F.col("value"), "found").drop(
        SLICE_COLUMN
    )
    assert_same_rows(actual_df, events.withColumn("found", expected))


def test_skewed_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(20_000).selectExpr("STRING(id DIV 100000) AS key", "id")
    lagged_df = Timeline(["key"], "id", slice_length=50).with_previous(
        df, F.col("id"), "previous"
    )
    counts = (
        lagged_df.filter("previous = id - 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in counts) == 19_999
    assert max(row["count"] for row in counts) < 4_000
