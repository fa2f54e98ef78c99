"""Per-group row selection and deduplication. Each task reduces its rows before the shuffle to limit skew."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, rank, row_number, struct

from forecourt.operators.sizing import is_small
from forecourt.operators.skew import skew_safe_join
from forecourt.workspace import materialize


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    row_struct = struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(row_struct, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to `order_by`, with all columns."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to `order_by`, with all columns."""
    return _select_row_per_key(df, keys, order_by, max_by)


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Cheaper than `distinct` on wide rows."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", row_num).where("_copy = 1").drop("_copy")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct dates in ascending order. Dates have low cardinality, so collecting is safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def top_with_ties(
    df: DataFrame, keys: Sequence[str], score_col: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Return each group's rows up to `max_rank`, ranked by a low-cardinality `score_col` in descending order.

    Ties share a rank and leave gaps. Any number of rows may tie, so large inputs rank the distinct scores instead.
    """
    score_window = Window.partitionBy(*keys).orderBy(desc(score_col))
    if is_small(df):
        return df.withColumn(rank_col, rank().over(score_window)).where(
            col(rank_col) <= max_rank
        )
    df = materialize(df)
    ranks_df = (
        df.groupBy(*keys, score_col)
        .count()
        .withColumn(rank_col, F.sum("count").over(score_window) - col("count") + 1)
        .where(col(rank_col) <= max_rank)
        .select(*keys, score_col, col(rank_col).cast("int"))
    )
    return skew_safe_join(df, materialize(ranks_df), [*keys, score_col], "inner")
