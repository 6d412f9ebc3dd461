"""Distributed row numbering that avoids shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.scratch import materialize

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition id above.
_POSITION_BITS = 33


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a unique ``row_id`` that distinguishes even duplicate rows."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()), label)


def number_rows(
    df: DataFrame, group_by: Column, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Set ``output_col`` to a consecutive, zero-based row number within each group.

    Range partitioning spreads large groups and tied rows over as many tasks as needed. Each task
    numbers its rows locally, and only one count per partition and group is aggregated across tasks.
    """
    keys = F.struct(group_by.alias("value")).alias("group"), F.struct(*order_by).alias(
        "order"
    )
    keyed = materialize_with_row_ids(
        df.select(F.struct("*").alias("row"), *keys), "unnumbered"
    )
    partitioned = materialize(
        keyed.repartitionByRange("group", "order", "row_id")
        .sortWithinPartitions("group", "order", "row_id")
        .select("row", "group", F.monotonically_increasing_id().alias("position")),
        "ranged",
    ).withColumn("part", F.shiftright("position", _POSITION_BITS))
    n_preceding = F.sum("rows").over(
        Window.partitionBy("group").orderBy("part")
    ) - F.col("rows")
    offsets = materialize(
        partitioned.groupBy("group", "part")
        .agg(F.count("*").alias("rows"), F.min("position").alias("first"))
        .select("group", "part", (n_preceding - F.col("first")).alias("shift")),
        "shifts",
    )
    numbered = F.col("row").withField(output_col, F.col("position") + F.col("shift"))
    return (
        partitioned.join(offsets, ["group", "part"])
        .select(numbered.alias("row"))
        .select("row.*")
    )
