"""Skew-resistant window computations over each key's full history.

A window partitioned by aircraft or airport sends all rows of a hot key to a single task. Here each
history is split into time slices, which are processed independently. The state carried over from
preceding slices is computed from one summary row per slice, and added to each slice as an extra row
that sorts first. The results match those of a plain window. A key's rows within one slice are still
sorted by a single task, so ``with_fitted_slices`` uses finer slices for skewed keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import MINUTES_PER_DAY, period_index
from skyledger.scratch import materialize

SLICE_COLUMN = "time_slice"

_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """A time ordering of each key's rows. Results include the slice index in ``SLICE_COLUMN``.

    Attributes:
        key: The columns that identify a history.
        position: A non-null integer column that orders rows in time.
        ties: Tie-breaker columns for rows at the same position.
        slice_length: The length of a slice, in the unit of ``position``.
    """

    key: Sequence[str]
    position: str
    ties: Sequence[str] = ()
    slice_length: int = MINUTES_PER_DAY

    def with_fitted_slices(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Materialize and slice ``df``; keys with a slice over ``max_rows`` get one per position."""
        df = materialize(df, "timeline")
        default_slice = period_index(self.position, self.slice_length)
        slice_sizes = df.groupBy(
            F.xxhash64(*self.key).alias("crowded"), default_slice
        ).count()
        skewed_keys = (
            slice_sizes.filter(F.col("count") > max_rows).select("crowded").distinct()
        )
        join_condition = F.xxhash64(*self.key) == F.col("crowded")
        return (
            df.join(materialize(skewed_keys, "crowded-keys"), join_condition, "left")
            .withColumn(
                SLICE_COLUMN,
                F.when(F.isnull("crowded"), default_slice).otherwise(
                    F.col(self.position)
                ),
            )
            .drop("crowded")
        )

    def with_previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the last non-null ``value`` in the key's preceding rows."""
        latest = F.max_by(name, self._order_where_known(name))
        return self._scan(
            df.withColumn(name, value), name, latest, _last_non_null, upto=-1
        )

    def with_next(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the first non-null ``value`` in the key's following rows."""
        earliest = F.min_by(name, self._order_where_known(name))
        with_value = df.withColumn(name, value)
        return self._scan(
            with_value, name, earliest, _last_non_null, upto=-1, backwards=True
        )

    def with_running_total(self, df: DataFrame, amount: Column, name: str) -> DataFrame:
        """Add column ``name`` with the key's running sum of ``amount``, including tied rows."""
        return self._scan(
            df.withColumn(name, amount), name, F.sum(name), F.sum, upto=None
        )

    def within_slice(self, backwards: bool = False) -> WindowSpec:
        """Return the per-slice window. Using it on this class's results needs no extra shuffle."""
        direction = F.desc_nulls_first if backwards else F.asc_nulls_first
        order_columns = [direction(column) for column in (self.position, *self.ties)]
        return Window.partitionBy(*self.key, SLICE_COLUMN).orderBy(*order_columns)

    def _order_where_known(self, column: str) -> Column:
        return F.when(F.isnotnull(column), F.struct(self.position, *self.ties))

    def _scan(
        self,
        df: DataFrame,
        column: str,
        slice_summary: Column,
        agg_func: Callable[[str], Column],
        upto: int | None,
        backwards: bool = False,
    ) -> DataFrame:
        """Replace ``column`` with ``agg_func`` over the key's history up to row offset ``upto``.

        If ``upto`` is None, the frame includes the current row and all rows tied with it.
        """
        default_slice = period_index(self.position, self.slice_length)
        sliced = (
            df
            if SLICE_COLUMN in df.columns
            else df.withColumn(SLICE_COLUMN, default_slice)
        )
        preceding_slices_window = (
            Window.partitionBy(*self.key)
            .orderBy(F.desc(SLICE_COLUMN) if backwards else SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_rows = (
            sliced.groupBy(*self.key, SLICE_COLUMN)
            .agg(slice_summary.alias(column))
            .withColumn(column, agg_func(column).over(preceding_slices_window))
        )
        slice_window = self.within_slice(backwards)
        if upto is not None:
            slice_window = slice_window.rowsBetween(Window.unboundedPreceding, upto)
        return (
            sliced.unionByName(carryover_rows, allowMissingColumns=True)
            .withColumn(column, agg_func(column).over(slice_window))
            .filter(F.isnotnull(self.position))
        )
