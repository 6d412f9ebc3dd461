"""Pairwise correlation of daily departure delays between airports.

A self-join of the daily values would emit every pair of airports for every day, so the correlation
matrix is computed in tiles instead. Airports are hashed into blocks of a fixed expected size, and
each task correlates the daily series of two blocks with NumPy. Memory per task therefore scales
with two blocks times the number of days, regardless of flight volume or the number of airports.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.curation import drop_undated
from skyledger.schemas import DOUBLE, LONG, TEXT, schema
from skyledger.scratch import materialize_and_observe

CORRELATIONS_SCHEMA = schema(
    airport_a=TEXT, airport_b=TEXT, day_count=LONG, correlation=DOUBLE
)

# Pickle the tile functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def delay_correlation(
    curated: DataFrame, min_days: int = 30, block_size: int = 128
) -> DataFrame:
    """Compute the Pearson correlation of daily mean departure delays for each pair of airports.

    Only days common to both airports are used, and pairs with fewer than ``min_days`` of them are
    excluded. The correlation is null if either airport's value is constant over those days.
    """
    series = _daily_series(curated).where(F.size("days") >= min_days)
    series, airport_count = materialize_and_observe(
        series, "delay-series", F.count("*")
    )
    n_blocks = max(1, math.ceil(airport_count / block_size))
    replicated = series.select(
        "*",
        F.pmod(F.xxhash64("airport"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner"),
    ).selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_days)

    # Tiles are small but CPU-intensive, so set the partition count explicitly.
    tiles = replicated.repartition(
        n_blocks * (n_blocks + 1) // 2, "low", "high"
    ).groupBy("low", "high")
    return tiles.applyInPandas(correlate, CORRELATIONS_SCHEMA)


def _daily_series(curated: DataFrame) -> DataFrame:
    """Return one row per airport, with parallel arrays of days and mean departure delays."""
    return (
        drop_undated(curated)
        .where("departure_delay IS NOT NULL")
        .groupBy(
            F.col("origin_airport").alias("airport"),
            F.unix_date("event_date").alias("day"),
        )
        .agg(F.avg("departure_delay").alias("delay"))
        .groupBy("airport")
        .agg(F.collect_list(F.struct("day", "delay")).alias("series"))
        .selectExpr("airport", "series.day AS days", "series.delay AS delays")
    )


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """Correlate the airports of two different blocks, or those within a single block."""
    tile = tile.sort_values("airport", ignore_index=True)
    all_days = np.unique(np.concatenate(tile["days"]))
    delays = np.full((len(tile), len(all_days)), np.nan)
    for row, (days, values) in enumerate(
        zip(tile["days"], tile["delays"], strict=True)
    ):
        delays[row, np.searchsorted(all_days, days)] = values

    airports, blocks, partners = (
        tile[name].to_numpy() for name in ("airport", "block", "partner")
    )
    results = []
    for row, airport in enumerate(airports):
        other_rows = row + 1 + np.flatnonzero(blocks[row + 1 :] == partners[row])
        stats = _pearson(delays[row], delays[other_rows])
        results.append(
            (np.full(len(other_rows), airport, object), airports[other_rows], *stats)
        )
    columns = map(np.concatenate, zip(*results, strict=True))
    correlations = pd.DataFrame(
        dict(zip(CORRELATIONS_SCHEMA.names, columns, strict=True))
    )
    return correlations[correlations["day_count"] >= min_days]


def _pearson(series: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation of ``series`` with each row of ``others``.

    NaN marks a missing value.
    """
    common_mask = ~np.isnan(series) & ~np.isnan(others)
    day_count = common_mask.sum(axis=1)
    first_idx = common_mask.argmax(axis=1)[:, None]

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract the first common value so that a constant series becomes exactly zero.
        values = np.broadcast_to(values, common_mask.shape)
        shifted = np.where(
            common_mask, values - np.take_along_axis(values, first_idx, axis=1), 0.0
        )
        mean = shifted.sum(axis=1) / np.maximum(day_count, 1)
        return np.where(common_mask, shifted - mean[:, None], 0.0)

    x, y = mean_center(series), mean_center(others)
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    correlation = (x * y).sum(axis=1) / np.where(denominator > 0, denominator, np.nan)
    return day_count, np.clip(correlation, -1.0, 1.0)
