"""Skew-safe window functions over ordered groups that may be too large for one task.

A standard window sends an entire group to one task. Here, each hot key is split into contiguous chunks and
the window is evaluated per chunk. Cross-chunk state is computed from one summary row per chunk and
joined back. If there are no hot keys, the plan is a single standard window.
"""

import copy
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from forecourt.operators.skew import CHUNK, HotKeys
from forecourt.workspace import materialize

_SLOT = "_slot"


class ChunkedWindowFunction(NamedTuple):
    """A window function decomposed into steps so that it can be evaluated per chunk."""

    within_chunk: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    from_other_chunks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> ChunkedWindowFunction:
    """Compute the cumulative sum of a non-null `value`, including the current row."""
    return ChunkedWindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _preceding_frame(summary_window)
        ),
        lambda chunk_sum, preceding_sum: chunk_sum + coalesce(preceding_sum, lit(0)),
    )


def row_number() -> ChunkedWindowFunction:
    """Compute the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> ChunkedWindowFunction:
    """Compute the sum of `value` over the entire group."""
    return ChunkedWindowFunction(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _unbounded_frame(summary_window)
        ),
        lambda chunk_sum, group_total: coalesce(group_total, chunk_sum),
    )


def _preceding_extremum(
    value: Column, agg_func: Callable, combine_func: Callable
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        lambda window: agg_func(value).over(_preceding_frame(window)),
        lambda sort_key: agg_func(value),
        lambda summary, summary_window: agg_func(summary).over(
            _preceding_frame(summary_window)
        ),
        combine_func,
    )


def preceding_max(value: Column) -> ChunkedWindowFunction:
    """Compute the maximum `value` over the preceding rows, or null if there are none."""
    return _preceding_extremum(value, F.max, greatest)


def preceding_min(value: Column) -> ChunkedWindowFunction:
    """Compute the minimum `value` over the preceding rows, or null if there are none."""
    return _preceding_extremum(value, F.min, least)


def lag_non_null(value: Column) -> ChunkedWindowFunction:
    """Get the last non-null `value` from the preceding rows."""
    return ChunkedWindowFunction(
        lambda window: last(value, ignorenulls=True).over(_preceding_frame(window)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, summary_window: last(summary, ignorenulls=True).over(
            _preceding_frame(summary_window)
        ),
        coalesce,
    )


def lead_value(value: Column) -> ChunkedWindowFunction:
    """Get `value` from the next row, or null for the last row. `value` must never be null."""
    return ChunkedWindowFunction(
        lambda window: lead(value).over(window),
        lambda sort_key: min_by(value, sort_key),
        lambda summary, summary_window: lead(summary).over(summary_window),
        coalesce,
    )


class OrderedGroups:
    """A DataFrame grouped by `keys` and sorted by `order_by`, which must be unique within each group.

    Set `distinct` to drop exact duplicates. `sample_from` is a cheaper DataFrame with roughly the same keys
    and ordering, used to detect hot keys. Hot keys are read again to compute chunk summaries, so set
    `materialize_if_skewed` if `df` is expensive to recompute. Chained operations share one shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        distinct: bool = False,
        sample_from: DataFrame | list[DataFrame] | None = None,
        materialize_if_skewed: bool = False,
    ):
        self._keys, self._order = keys, order_by
        self._hot = hot_keys = HotKeys.find(
            df if sample_from is None else sample_from, keys, order_by
        )
        if distinct and hot_keys and hot_keys.has_hot_copies:
            df, distinct = df.distinct(), False
        if materialize_if_skewed and hot_keys:
            df = materialize(df)
        df, partition_cols = (
            (hot_keys.cut(df), [*keys, CHUNK]) if hot_keys else (df, keys)
        )
        if isinstance(df.schema[keys[0]].dataType, StringType):
            # Links share a long prefix. Prepend their hash so the sort compares numbers instead of strings.
            df = df.withColumn(_SLOT, xxhash64(*partition_cols))
            partition_cols = [_SLOT, *partition_cols]
        self._rows = df
        self._window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        if distinct:
            # No row is heavily duplicated, so deduplication can reuse the window's shuffle.
            is_duplicate = (
                lag(struct(*order_by)).over(self._window).eqNullSafe(struct(*order_by))
            )
            self._rows = (
                self._rows.withColumn("_copy", is_duplicate)
                .where("NOT _copy")
                .drop("_copy")
            )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal partitioning columns."""
        return self._rows.drop(_SLOT, CHUNK)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by `condition`. Subsequent window functions see only the matching rows."""
        return self._holding(self._rows.where(condition))

    def measure(self, **window_funcs: ChunkedWindowFunction) -> "OrderedGroups":
        """Add one column per window function, named after its keyword."""
        df = self._rows.withColumns(
            {name: fn.within_chunk(self._window) for name, fn in window_funcs.items()}
        )
        if not self._hot:
            return self._holding(df)
        combined = {
            name: fn.combine(col(name), col(f"_other.{name}"))
            for name, fn in window_funcs.items()
        }
        cross_chunk_df = self._hot.joinable(self._from_other_chunks(window_funcs))
        join_condition = [
            col(key).eqNullSafe(col("_of")[key]) for key in (*self._keys, CHUNK)
        ]
        return self._holding(
            df.join(cross_chunk_df, join_condition, "left")
            .withColumns(combined)
            .drop("_of", "_other")
        )

    def neighbours(self, value: Column, radius: int, output_col: str) -> DataFrame:
        """Add an array of `value` from the `radius` rows on either side, padded with nulls at group boundaries."""

        def collect_neighbours(window: WindowSpec) -> Column:
            return array(
                *(
                    lag(value, offset).over(window)
                    for offset in range(-radius, radius + 1)
                    if offset
                )
            )

        df = self._rows.withColumn(output_col, collect_neighbours(self._window))
        if self._hot:
            # Recompute rows near a chunk boundary in a second window that contains only boundary rows.
            row_num = F.row_number().over(self._window)
            chunk_size = count("*").over(_unbounded_frame(self._window))
            boundary_distance = when(
                col(CHUNK).isNotNull(), least(row_num, chunk_size - row_num + 1)
            )
            df = df.withColumn("_depth", boundary_distance)
            boundary_df = df.where(self._hot.may_be_hot()).where(
                f"_depth <= {2 * radius}"
            )
            boundary_df = boundary_df.withColumn(
                output_col,
                collect_neighbours(
                    Window.partitionBy(*self._keys).orderBy(*self._order)
                ),
            )
            interior_df = df.where(f"_depth IS NULL OR _depth > {radius}")
            df = interior_df.unionByName(boundary_df.where(f"_depth <= {radius}")).drop(
                "_depth"
            )
        return self._holding(df).rows

    def _from_other_chunks(
        self, window_funcs: dict[str, ChunkedWindowFunction]
    ) -> DataFrame:
        """Compute the cross-chunk state, with one row per chunk of each hot key."""
        summary_df = (
            self._rows.where(self._hot.may_be_hot() & col(CHUNK).isNotNull())
            .groupBy(*self._keys, CHUNK)
            .agg(
                *(
                    fn.summary(struct(*self._order)).alias(name)
                    for name, fn in window_funcs.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy(CHUNK)
        state_cols = (
            fn.from_other_chunks(col(name), summary_window).alias(name)
            for name, fn in window_funcs.items()
        )
        return summary_df.select(
            struct(*self._keys, CHUNK).alias("_of"), struct(*state_cols).alias("_other")
        )

    def _holding(self, df: DataFrame) -> "OrderedGroups":
        groups = copy.copy(self)
        groups._rows = df
        return groups
