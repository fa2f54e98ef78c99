"""Lower medians of integers: the value at rank ceil(n/2), without interpolation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
)

from forecourt.operators.ordered import OrderedGroups, group_sum, running_sum
from forecourt.operators.sizing import is_small
from forecourt.operators.skew import CHUNK, HotKeys, skew_safe_join
from forecourt.workspace import materialize, materialize_if_large

# Exact for groups smaller than half this size; otherwise the rank error is about group size / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_CONTAINS_MEDIAN_SQL = "2 * (reached - count) < size AND size <= 2 * reached"


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, *, exact: bool = True
) -> DataFrame:
    """Return the `size` and `median` of each group. With `exact=False`, use a mergeable sketch to save a shuffle."""
    if exact:
        return compute_medians_from_counts(
            df.groupBy(*keys, value_col).count(), keys, value_col
        )
    approx_median = percentile_approx(value_col, 0.5, SKETCH_ACCURACY)
    return df.groupBy(*keys).agg(
        count("*").alias("size"), approx_median.alias("median")
    )


def compute_medians_from_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `size` and `median` from a frequency table with one `count` per group and distinct value."""
    return _select_median_rows(counts, keys, value_col).select(
        *keys, "size", col(value_col).alias("median")
    )


def value_band(value_col: str) -> Column:
    """Return a value's log-scale `band`. Bands increase with the value, and all but the first are about 3% wide."""
    return floor(log(greatest(value_col, lit(1))) * 32).alias("band")


def compute_medians_by_bands(
    band_counts: DataFrame, counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `size` and `median` for a few groups with many distinct values, shuffling few of the values.

    `band_counts` covers the same rows as `counts`, grouped by `value_band`; in both, a `count` may be
    split over several rows. The band counts locate the median, so only the values in its band are sorted.
    """
    total_count = F.sum("count").alias("count")
    if is_small(counts):
        return compute_medians_from_counts(
            counts.groupBy(*keys, value_col).agg(total_count), keys, value_col
        )
    # Nulls inside a struct compare equal, which makes the join on the group keys null-safe.
    group_key = struct(*keys).alias("group")
    median_bands = _select_median_rows(
        band_counts.groupBy(*keys, "band").agg(total_count), keys, "band"
    )
    median_bands = materialize(
        median_bands.select(group_key, "band", "size", expr("reached - count AS below"))
    )
    candidates = skew_safe_join(
        counts.select("*", group_key, value_band(value_col)),
        median_bands,
        ["band", "group"],
        "inner",
    )
    candidate_counts = materialize_if_large(
        candidates.groupBy(*keys, "size", "below", value_col).agg(total_count)
    )
    return (
        OrderedGroups(candidate_counts, keys, [value_col])
        .measure(in_band=running_sum(col("count")))
        .rows.withColumn("reached", col("below") + col("in_band"))
        .where(_CONTAINS_MEDIAN_SQL)
        .select(*keys, "size", col(value_col).alias("median"))
    )


def _select_median_rows(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    groups = OrderedGroups(materialize_if_large(counts), keys, [order_col])
    with_totals = groups.measure(
        reached=running_sum(col("count")), size=group_sum(col("count"))
    )
    return with_totals.rows.where(_CONTAINS_MEDIAN_SQL)


def compute_running_medians(
    changes: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Compute the exact `size` and `median` of each group after every `step` that changes it.

    `changes` has one row per group, integer `step` and `value`, with the `delta` that the step
    applies to that value's count. It is read several times. The `sum_cols` columns are summed per step.

    A task replays the changes in order, so groups are not duplicated per step. A hot group is first replayed
    by chunks of values to find which chunk holds the median at each step, and then only within those chunks.
    """
    queries = (
        changes.groupBy(*keys, "step")
        .agg(*(F.sum(column).alias(column) for column in ("delta", *sum_cols)))
        .withColumn(
            "size", F.sum("delta").over(Window.partitionBy(*keys).orderBy("step"))
        )
        .where("size > 0")
        .selectExpr(*keys, "step", "(size + 1) DIV 2 AS place", "size", *sum_cols)
    )
    group_keys = list(keys)
    if hot_keys := HotKeys.find(changes, keys, ["value"]):
        changes = hot_keys.cut(changes).fillna(0, subset=[CHUNK])
        chunk_changes = changes.groupBy(*keys, "step", col(CHUNK).alias("value")).agg(
            F.sum("delta").alias("delta")
        )
        hot_queries, regular_queries = hot_keys.separate(queries)
        chunk_queries = _find_values_at_ranks(
            chunk_changes.where(hot_keys.may_be_hot()), hot_queries, group_keys
        ).withColumnRenamed("value", CHUNK)
        queries = regular_queries.withColumn(CHUNK, lit(0)).unionByName(chunk_queries)
        group_keys.append(CHUNK)
    return _find_values_at_ranks(changes, queries, group_keys).selectExpr(
        *keys, "step", "size", "value AS median", *sum_cols
    )


def _find_values_at_ranks(
    changes: DataFrame, asked: DataFrame, keys: list[str]
) -> DataFrame:
    """For each (step, place) query in `asked`, return the `value` at that rank and its rank among ties as `place`."""

    def collect_sorted(df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            sort_array(collect_list(struct("step", *columns))).alias(output_col)
        )

    passthrough_cols = [
        column for column in asked.columns if column not in (*keys, "step", "place")
    ]
    replay_udf = arrow_udf(
        _replay_groups, "array<struct<value: bigint, place: bigint>>"
    ).asNondeterministic()
    return (
        collect_sorted(changes, "changes", "value", "delta")
        .join(collect_sorted(asked, "asked", "place", *passthrough_cols), keys)
        .withColumn("answer", replay_udf("changes", "asked"))
        .select(*keys, inline(arrays_zip("asked", "answer")))
        .select(
            *keys,
            "answer.*",
            *(f"asked.{column}" for column in ("step", *passthrough_cols)),
        )
    )


def _replay_groups(changes: pa.Array, asked: pa.Array) -> pa.Array:
    results = map(
        _replay_changes,
        *_split_by_group(changes, "step", "value", "delta"),
        *_split_by_group(asked, "step", "place"),
    )
    return pa.array(
        list(results), pa.list_(pa.struct({"value": pa.int64(), "place": pa.int64()}))
    )


def _split_by_group(lists: pa.ListArray, *fields: str) -> list[list[np.ndarray]]:
    end_offsets = np.cumsum(lists.value_lengths().to_numpy())
    return [
        np.split(lists.flatten().field(field).to_numpy(), end_offsets)[:-1]
        for field in fields
    ]


def _replay_changes(
    steps: np.ndarray,
    values: np.ndarray,
    deltas: np.ndarray,
    asked_steps: np.ndarray,
    places: np.ndarray,
) -> list[tuple[int, int]]:
    distinct_values, value_indices = np.unique(values, return_inverse=True)
    counts = np.zeros(len(distinct_values), np.int64)
    results, start = [], 0
    for end, rank in zip(steps.searchsorted(asked_steps, side="right"), places):
        np.add.at(counts, value_indices[start:end], deltas[start:end])
        start = end
        cumulative_counts = counts.cumsum()
        index = cumulative_counts.searchsorted(rank)
        results.append(
            (distinct_values[index], rank - cumulative_counts[index] + counts[index])
        )
    return results
