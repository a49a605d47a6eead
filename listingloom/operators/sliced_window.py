"""Window functions for skewed keys that have too many rows for one task.

A standard window sorts all rows of a key in one task. Here the sort order is split into contiguous slices.
Each slice is computed independently, and only boundary rows are combined to propagate results across slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_list,
    count_if,
    first,
    from_json,
    get,
    last,
    lead,
    lit,
    row_number,
    size,
    spark_partition_id,
    unix_micros,
    when,
)

from listingloom.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``key`` with a total ``order``. Each ``slice`` must be contiguous in that order."""

    key: Sequence[str]
    order: Sequence[Column | str]
    slice: Column

    def lag(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, or null for the first row of each key."""
        return self._lag_across(
            self._lag_inside(df, output_col, value), output_col, value
        ).select(*df.columns, output_col)

    def number_runs(
        self, df: DataFrame, output_col: str, value: Column, lag_col: str
    ) -> DataFrame:
        """Number each key's runs of equal, non-null ``value`` from 1, and add the previous value as ``lag_col``.

        Combines a lag with a running sum of the changes, using only the three shuffles that the sum already needs.
        """
        changed = ~F.col(lag_col).eqNullSafe(value)
        local_changes = count_if(changed & ~F.col("_first")).over(
            _cumulative_frame(self._inside())
        )
        local_df = self._lag_inside(df, lag_col, value).withColumn(
            output_col, local_changes
        )

        # A slice's first row contributes any change at the boundary; its last row contributes all changes within it.
        slice_changes = when(F.col("_last"), F.col(output_col)).otherwise(0)
        cumulative_changes = F.sum(
            (changed & F.col("_first")).cast("int") + slice_changes
        ).over(_cumulative_frame(self._across_ends()))
        return (
            self._lag_across(local_df, lag_col, value)
            .withColumn(
                "_earlier", when(F.col("_first"), cumulative_changes - slice_changes)
            )
            .select(
                *df.columns,
                lag_col,
                (F.col(output_col) + self._from_edge("_earlier")).alias(output_col),
            )
        )

    def around(
        self, df: DataFrame, output_col: str, value: Column, radius: int
    ) -> DataFrame:
        """Add an array of the distinct values from the current row and the ``radius`` rows on either side.

        Near a slice boundary, the array may contain up to ``2 * radius`` extra values from the same key.
        """
        neighbors = collect_list(value)
        slice_window = self._inside().rowsBetween(-radius, radius)
        local_df = df.withColumn("_slice", self.slice).withColumn(
            output_col, neighbors.over(slice_window)
        )
        boundary_window = self._across(size(output_col) <= 2 * radius).rowsBetween(
            -radius, radius
        )
        return local_df.withColumn(
            output_col, array_union(output_col, neighbors.over(boundary_window))
        ).drop("_slice")

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        return self._running(
            df,
            output_col,
            value,
            F.sum,
            lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        )

    def last_known(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Forward-fill ``value``: add the last non-null value up to and including the current row."""
        return self._running(
            df, output_col, value, lambda col: last(col, ignorenulls=True), coalesce
        )

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding_slices = self._across(F.col("_last")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            df.withColumn("_slice", self.slice)
            .withColumns(
                {
                    output_col: aggregate(value).over(
                        _cumulative_frame(self._inside())
                    ),
                    "_last": self._is_last(),
                }
            )
            .withColumn(
                "_earlier",
                when(
                    F.col("_last"), aggregate(F.col(output_col)).over(preceding_slices)
                ),
            )
            .select(
                *df.columns,
                combine(F.col(output_col), self._from_edge("_earlier")).alias(
                    output_col
                ),
            )
        )

    def _lag_inside(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        slice_window = self._inside()
        return df.withColumn("_slice", self.slice).withColumns(
            {
                output_col: F.lag(value).over(slice_window),
                "_first": row_number().over(slice_window) == 1,
                "_last": self._is_last(),
            }
        )

    def _lag_across(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        boundary_lag = F.lag(value).over(self._across_ends())
        return df.withColumn(
            output_col, when(F.col("_first"), boundary_lag).otherwise(F.col(output_col))
        )

    def _from_edge(self, col_name: str) -> Column:
        """Propagate a boundary row's value to every row in its slice."""
        return first(col_name, ignorenulls=True).over(
            Window.partitionBy(*self.key, "_slice")
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_slice").orderBy(*self.order)

    def _across(self, is_boundary: Column) -> WindowSpec:
        """Return a window with each key's boundary rows in one partition and the other rows partitioned by slice."""
        return Window.partitionBy(
            *self.key, when(~is_boundary, F.col("_slice"))
        ).orderBy(*self.order)

    def _across_ends(self) -> WindowSpec:
        return self._across(F.col("_first") | F.col("_last"))

    def _is_last(self) -> Column:
        return lead(lit(True)).over(self._inside()).isNull()


def balanced_time_slices(
    df: DataFrame, timestamp_col: str, *tie_breakers: str
) -> Column:
    """Return a slice id that splits ``df`` by time into small slices, even if many rows share a timestamp."""
    return range_slices(df, unix_micros(timestamp_col), *tie_breakers)


def range_slices(df: DataFrame, *order_by: Column | str) -> Column:
    """Return an ascending slice id that splits ``df`` into small slices by the integer ``order_by`` columns.

    As in range partitioning, the boundaries are the sort keys of a few sampled rows per shuffle partition.
    They only affect how work is distributed, never the result. Nulls sort first.
    """
    sort_key = array(*order_by)
    fraction = (
        _SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        / max(df.count(), 1)
    )
    sampled_keys = [
        row[0]
        for row in df.select(sort_key).sample(min(fraction, 1.0), seed=0).collect()
    ]
    sampled_keys.sort(key=lambda parts: [(part is not None, part) for part in parts])
    boundaries = from_json(lit(json.dumps(sampled_keys)), "array<array<bigint>>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = [2**power for power in range(len(sampled_keys).bit_length(), -1, -1)]
    return F.aggregate(lit(step_sizes), lit(0), binary_search_step)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows in the table, using range partitions as slices."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_part", spark_partition_id()
    )
    summed = SlicedWindow([], order_by, F.col("_part")).running_sum(
        partitioned, output_col, value
    )
    return summed.withColumn(output_col, F.col(output_col) - value).drop("_part")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
