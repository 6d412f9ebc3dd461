"""Bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_sample(df: DataFrame, sample_hash: Column, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest 64-bit ``sample_hash`` values.

    A plain sort and limit would send ``size`` rows from every task to a single task. To avoid this,
    prefilter to the low end of the hash range, expected to contain a few times the rows needed.
    """
    fraction = (4 * size + 100) / max(1, df.count())
    candidates = df.filter(sample_hash / F.lit(2.0**64) + 0.5 <= fraction).distinct()
    return candidates.orderBy(sample_hash).limit(size)
