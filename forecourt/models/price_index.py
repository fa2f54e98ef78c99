"""Repeat-listing price index. Each car is compared only with itself, so changes in listing mix don't affect it."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag, struct

from forecourt.history.prices import get_weekly_prices
from forecourt.sources.literals import create_literal_df

BASE_LEVEL = 100


def compute_repeat_listing_index(raw: DataFrame) -> DataFrame:
    """Return each week's least-squares `price_index` and the number of price `pairs` that start or end in it.

    The index is null for weeks not connected to the first by a chain of pairs. Spark aggregates to one row
    per pair of weeks, so the size of the system collected to the driver depends only on the number of weeks.
    """
    previous = lag(struct("week_start", "price")).over(
        Window.partitionBy("link").orderBy("week_start")
    )
    week_pairs = (
        get_weekly_prices(raw)
        .withColumn("earlier", previous)
        .groupBy(
            col("earlier.week_start").alias("start"), col("week_start").alias("end")
        )
        .agg(
            count("*").alias("pairs"), expr("sum(ln(price / earlier.price)) AS growth")
        )
        .collect()
    )
    week_indices = {
        week: index
        for index, week in enumerate(
            sorted({week_pair.end for week_pair in week_pairs})
        )
    }
    pair_counts = np.zeros((len(week_indices), len(week_indices)), np.int64)
    log_growth = np.zeros(len(week_indices))
    for week_pair in week_pairs:
        if week_pair.start:
            start = week_indices[week_pair.start]
            end = week_indices[week_pair.end]
            pair_counts[start, end] = pair_counts[end, start] = week_pair.pairs
            log_growth[[start, end]] += -week_pair.growth, week_pair.growth
    log_levels = _solve_log_levels(pair_counts, log_growth)
    rows = (
        (
            week,
            pair_counts[index].sum(),
            BASE_LEVEL * np.exp(log_levels[index]) if index in log_levels else None,
        )
        for week, index in week_indices.items()
    )
    return create_literal_df(
        raw.sparkSession, rows, "week_start date, pairs bigint, price_index double"
    )


def _solve_log_levels(
    pair_counts: np.ndarray, log_growth: np.ndarray
) -> dict[int, float]:
    """Solve the normal equations for the weeks connected to week 0, whose log level is fixed at 0."""
    connected = np.arange(len(log_growth)) == 0
    while (
        reachable := connected | pair_counts[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(pair_counts.sum(axis=1)) - pair_counts
    return {
        0: 0.0,
        **dict(
            zip(
                free_idx,
                np.linalg.solve(
                    laplacian[np.ix_(free_idx, free_idx)], log_growth[free_idx]
                ),
            )
        ),
    }
