"""Joining rows to a table about their groups, when one group may hold much of the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import shuffle_partitions
from skyledger.scratch import materialize

# Several salts per task, so that the tasks get even shares of them.
_SALTS_PER_TASK = 4


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """An inner or left join with a stored table that has a row per ``key``, with the rows' count.

    A group with more than its share of the rows gets salts in proportion to its ``size``, and its
    rows are dealt among those by the hash of ``spread``. The shares add up to 1, so the hot groups
    that are broadcast, and the copies of their rows, are at most a few per shuffle partition.
    """
    all_salts = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    share = F.col(size) / groups.agg(F.sum(size)).scalar()
    hot = groups.select(key, F.ceil(share * all_salts).alias("salts")).filter(
        "salts > 1"
    )
    rows, groups = (side.join(F.broadcast(hot), key, "left") for side in (rows, groups))
    salts = F.coalesce("salts", F.lit(1))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(spread), salts)).drop("salts")
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop(
        "salts"
    )
    # Once stored, few groups are seen to be few, and are broadcast instead of moving the rows.
    return rows.join(materialize(groups, "salted-groups"), [key, "salt"], how).drop(
        "salt"
    )
