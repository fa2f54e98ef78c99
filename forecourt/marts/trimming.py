"""Iterative outlier removal (sigma clipping) to exclude deposits and typos from market prices.

A market's remaining prices always form a single interval, and the next bounds are derived from the count,
sum and sum of squares within it. These are integers, so comparisons at the bounds are exact.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from forecourt.marts.markets import SMALLEST_MARKET
from forecourt.operators.medians import compute_medians_from_counts
from forecourt.operators.skew import HotKeys, skew_safe_join
from forecourt.schemas import INT, LONG, MARKET_KEYS, build_schema
from forecourt.workspace import materialize, materialize_if_large

MAX_STDDEVS = 3

_TRIM_RESULT_SCHEMA = build_schema(
    rounds=INT,
    kept=LONG,
    removed=LONG,
    min_price=LONG,
    median_price=LONG,
    max_price=LONG,
)


def trim_market_outliers(
    cars: DataFrame, min_listings: int = SMALLEST_MARKET
) -> DataFrame:
    """Iteratively drop prices beyond three standard deviations; return the round count and statistics per market.

    A market whose distinct prices fit in one task is trimmed entirely within that task. Larger markets stay
    distributed and need one aggregation per round.
    """
    counts = materialize_if_large(cars.groupBy(*MARKET_KEYS, "price").count())
    if hot_keys := HotKeys.find(counts, MARKET_KEYS):
        hot_counts, regular_counts = hot_keys.separate(counts)
        trimmed = _trim_in_tasks(regular_counts).unionByName(
            _trim_distributed(materialize(hot_counts))
        )
    else:
        trimmed = _trim_in_tasks(counts)
    return trimmed.where(col("kept") + col("removed") >= min_listings)


def _compute_outlier_bounds(count: int, total: int, squares: int) -> tuple[int, int]:
    """Return the smallest and largest integers within MAX_STDDEVS sample standard deviations of the mean."""
    scaled_margin = isqrt(
        MAX_STDDEVS**2 * count * (count * squares - total**2) // max(count - 1, 1)
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _trim(prices: list[int], counts: list[int]) -> tuple[int, ...]:
    prefix_sums = [
        [0, *accumulate(n * price**power for price, n in zip(prices, counts))]
        for power in range(3)
    ]
    start, end, rounds = 0, len(prices), 0
    while True:
        low, high = _compute_outlier_bounds(
            *(sums[end] - sums[start] for sums in prefix_sums)
        )
        if low <= prices[start] and prices[end - 1] <= high:
            break
        start, end = bisect_left(prices, low, start, end), bisect_right(
            prices, high, start, end
        )
        rounds += 1
    cumulative_counts = prefix_sums[0]
    n_inliers = cumulative_counts[end] - cumulative_counts[start]
    median = prices[
        bisect_left(cumulative_counts, cumulative_counts[start] + (n_inliers + 1) // 2)
        - 1
    ]
    return (
        rounds,
        n_inliers,
        cumulative_counts[-1] - n_inliers,
        prices[start],
        median,
        prices[end - 1],
    )


def _trim_in_tasks(counts: DataFrame) -> DataFrame:
    result_type = to_arrow_type(_TRIM_RESULT_SCHEMA)

    @arrow_udf(_TRIM_RESULT_SCHEMA)
    def trim(prices: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_trim, prices.to_pylist(), counts.to_pylist())), result_type
        )

    return (
        counts.groupBy(*MARKET_KEYS)
        .agg(sort_array(collect_list(struct("price", "count"))).alias("tally"))
        .withColumn("outcome", trim.asNondeterministic()("tally.price", "tally.count"))
        .select(*MARKET_KEYS, "outcome.*")
    )


def _trim_distributed(counts: DataFrame) -> DataFrame:
    """Trim hot-key markets. Each pass materializes one row of aggregates per market that has not yet converged."""

    @arrow_udf("array<bigint>")
    def compute_bounds(count: pa.Array, total: pa.Array, squares: pa.Array) -> pa.Array:
        moments = (map(int, moment.to_pylist()) for moment in (count, total, squares))
        return pa.array(
            list(map(_compute_outlier_bounds, *moments)), pa.list_(pa.int64())
        )

    def filter_to_bounds(bounds: DataFrame) -> DataFrame:
        return skew_safe_join(counts, bounds, MARKET_KEYS, "inner").where(
            "price BETWEEN fences[0] AND fences[1]"
        )

    weighted_price = col("price").cast("decimal(38, 0)") * col("count")
    agg_exprs = (
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        coalesce(F.max("listings"), F.sum("count")).alias("listings"),
        compute_bounds(
            F.sum("count"), F.sum(weighted_price), F.sum(weighted_price * col("price"))
        ).alias("fences"),
    )
    has_converged = expr("fences[0] <= min_price AND max_price <= fences[1]")
    passes = []
    remaining = counts.withColumn("listings", lit(None).cast("bigint"))
    while True:
        passes.append(
            materialize(
                remaining.groupBy(*MARKET_KEYS)
                .agg(*agg_exprs)
                .withColumn("rounds", lit(len(passes)))
            )
        )
        if (unconverged := passes[-1].where(~has_converged)).isEmpty():
            break
        remaining = filter_to_bounds(unconverged)

    converged = materialize(reduce(DataFrame.union, passes).where(has_converged))
    return (
        compute_medians_from_counts(
            filter_to_bounds(converged).select(counts.columns), MARKET_KEYS, "price"
        )
        .join(converged, list(MARKET_KEYS))
        .selectExpr(
            "*", "size AS kept", "listings - size AS removed", "median AS median_price"
        )
        .select(*MARKET_KEYS, *_TRIM_RESULT_SCHEMA.names)
    )
