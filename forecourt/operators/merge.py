"""Upsert rows into a table: update selected columns for matched keys, insert unmatched rows, never delete.

Both sides must have one row per key. `when_matched` is the SET clause of a SQL MERGE: it maps each updated column
to a SQL expression over the target row (`stored`) and the source row (`offered`), such as "offered.price".
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct, when

from forecourt.operators.skew import prefilter_for_join


class DuplicateKeyError(ValueError):
    """The merge source contains duplicate keys, so the result would be nondeterministic."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError if any key occurs more than once."""
    duplicate = df.groupBy(*keys).count().where("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"A merge takes one row per key, but got {duplicate.asDict()}."
        )


def build_update_assignments(*columns: str, condition: str = "true") -> dict[str, str]:
    """Build a `when_matched` mapping that copies `columns` from the source, including nulls, where `condition` holds."""
    return {
        column: f"IF({condition}, offered.{column}, stored.{column})"
        for column in columns
    }


def merged(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when_matched: Mapping[str, str],
) -> DataFrame:
    """Return all rows of `target` after upserting `source`."""
    return (
        _join_with_merge_outcome(target, source, keys, when_matched, "full")
        .select(*keys, "outcome.*")
        .select(target.columns)
    )


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when_matched: Mapping[str, str],
) -> DataFrame:
    """Return only the rows inserted or changed by upserting `source`. `source` is read more than once.

    `target` is prefiltered to the source keys, without a shuffle if it is bucketed or there are few source keys.
    """
    target = prefilter_for_join(target, source, keys)
    changed = _join_with_merge_outcome(
        target, source, keys, when_matched, "left"
    ).where("outcome IS DISTINCT FROM stored")
    return changed.select(*keys, "outcome.*").select(target.columns)


def _join_with_merge_outcome(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    when_matched: Mapping[str, str],
    how: str,
) -> DataFrame:
    value_cols = [column for column in target.columns if column not in keys]
    row_struct = struct(*value_cols)
    updated = struct(
        *(
            expr(when_matched.get(column, f"stored.{column}")).alias(column)
            for column in value_cols
        )
    )
    outcome = when(
        expr("stored IS NULL OR offered IS NULL"), coalesce("stored", "offered")
    ).otherwise(updated)
    joined = source.select(*keys, row_struct.alias("offered")).join(
        target.select(*keys, row_struct.alias("stored")), list(keys), how
    )
    return joined.withColumn("outcome", outcome)
