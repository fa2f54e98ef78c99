"""As-of (point-in-time) join: match each row to the latest fact for its key at that time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from forecourt.operators.ordered import OrderedGroups, lag_non_null


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fact_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` to each distinct row: its key's latest fact at or before `time_col`, or null.

    `fact_order` is the facts' time column followed by tie-breakers; facts with a null time sort first.
    Both sides are unioned into one timeline per key, which avoids a many-to-many join.
    """
    fact_columns = [
        *fact_order,
        *(c for c in facts.columns if c not in (*keys, *fact_order)),
    ]
    row_columns = [c for c in df.columns if c not in keys]
    left = df.select(
        *keys, col(time_col).alias("_time"), struct(*row_columns).alias("_row")
    )
    right = facts.select(
        *keys, col(fact_order[0]).alias("_time"), struct(*fact_columns).alias("_fact")
    )
    sides = [left.withColumn("_fact", lit(None)), right.withColumn("_row", lit(None))]
    # Nulls sort first, so facts precede left-side rows with the same timestamp.
    order_cols = ["_time", "_row", "_fact"]
    groups = OrderedGroups(
        sides[0].unionByName(sides[1]),
        keys,
        order_cols,
        distinct=True,
        sample_from=sides,
    )
    with_latest_fact = groups.measure(**{output_col: lag_non_null(col("_fact"))}).rows
    return with_latest_fact.where("_row IS NOT NULL").select(
        *keys, "_row.*", output_col
    )
