"""Window operations for groups that may be too large for one task.

A standard window sends all rows of a key to the same task. Here the rows are range-partitioned by
key and sort order into evenly sized slices, so a large group spans many. Windows run within each
slice, and values cross slice boundaries through a table with one row per slice. There are never
more slices than shuffle partitions, which bounds that table and makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnlake.operators.lookup import null_safe_join
from churnlake.operators.winners import first_per_key, last_per_key
from churnlake.session import get_shuffle_partitions
from churnlake.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_task_per_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        # Spark resamples range boundaries on each execution, so materialize the slices once.
        return cls(materialize(sliced_df), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def with_next(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the next row's `columns`, null on the last row of a group."""
        values = F.struct(*columns)
        first_rows_df = first_per_key(
            self.sliced.select(
                _SLICE_COLUMN, *self.keys, *self.order, values.alias(_CARRY_COLUMN)
            ),
            [_SLICE_COLUMN],
            [*self.keys, *self.order],
        )
        windowed_df = self._by_slice().withColumn(
            name, F.lead(values).over(self._within_slice)
        )
        # A later step reads the result twice, so materialize the first rows to avoid rescanning.
        return self._carry(
            windowed_df,
            materialize(first_rows_df),
            -1,
            {name: F.coalesce(name, _CARRY_COLUMN)},
        )

    def with_total_before(self, name: str, amount: Column) -> OrderedGroups:
        """Add a per-group running total of a non-null integer, excluding the current row."""
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed_df = self._by_slice().withColumn(
            name, F.sum(amount).over(running_window) - amount
        )
        subtotals_df = self.sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            F.sum(amount).alias(_CARRY_COLUMN)
        )
        # Only the last group of a slice can continue into the next slice.
        boundary_df = last_per_key(subtotals_df, [_SLICE_COLUMN], self.keys).withColumn(
            _CARRY_COLUMN,
            F.sum(_CARRY_COLUMN).over(
                Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
            ),
        )
        return self._carry(
            windowed_df,
            boundary_df,
            1,
            {name: F.col(name) + F.coalesce(_CARRY_COLUMN, F.lit(0))},
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)

    def _by_slice(self) -> DataFrame:
        """Return the rows with one slice per partition; hash partitioning would combine slices."""
        if self.has_task_per_slice:
            return self.sliced
        return self.sliced.repartitionById(
            get_shuffle_partitions(self.sliced.sparkSession), _SLICE_COLUMN
        )

    def _carry(
        self,
        df: DataFrame,
        boundary_df: DataFrame,
        offset: int,
        output_columns: Mapping[str, Column],
    ) -> OrderedGroups:
        """Propagate each slice's boundary value to the same group in the slice `offset` away."""
        # Range boundaries are sampled from the data, so no intermediate slice is empty.
        shifted_df = boundary_df.select(
            (F.col(_SLICE_COLUMN) + offset).alias(_SLICE_COLUMN),
            *self.keys,
            _CARRY_COLUMN,
        )
        joined_df = null_safe_join(
            df, F.broadcast(shifted_df), [_SLICE_COLUMN, *self.keys], "left"
        )
        result_df = joined_df.withColumns(dict(output_columns)).drop(_CARRY_COLUMN)
        return replace(self, sliced=result_df, has_task_per_slice=True)
