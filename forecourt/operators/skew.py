"""Data skew handling: detect hot keys that are too large for one task and split their rows into chunks.

As in Spark's range partitioning, a small sample determines only how rows are distributed across tasks.
Every row is always processed, and results do not depend on the sample. Large tables are sampled at a fixed
fraction, so neither the chunk size nor the size of an unsplit key grows with the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from forecourt.functions.records import expand_struct
from forecourt.operators.sizing import input_bytes, is_small
from forecourt.workspace import materialize

CHUNK = "_chunk"

# One in every `chunkRows` rows is sampled, and each sampled row of a hot key becomes a split point.
CHUNK_ROWS_SETTING = "spark.forecourt.chunkRows"
# By default, the chunk size scales with the input, capped at a size that fits comfortably in one task.
_INPUT_BYTES_PER_CHUNK_ROW = 2_000
_FEWEST_CHUNK_ROWS = 2_000
_MOST_CHUNK_ROWS = 100_000
_HOT_KEY_SAMPLE_ROWS = 8
# Caps the hot key metadata that is collected or broadcast. Additional split points are materialized and joined.
BROADCAST_CUTS_SETTING = "spark.forecourt.broadcastCuts"
_BROADCAST_CUTS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and their split points, expressed as values of the `order` columns.

    `cuts` holds the split points to broadcast. If there are too many, it holds every `stride`-th point, and
    `finer_cuts` holds all of them in segments of `stride` points. `hashes` is None if there are too many hot keys to
    collect. `has_hot_copies` means a single row has too many duplicates for one task, which splitting cannot fix.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hashes: Sequence[int] | None
    has_hot_copies: bool
    cuts: DataFrame
    most_cuts: int
    finer_cuts: DataFrame | None = None
    stride: int = 1

    @classmethod
    def find(
        cls,
        source: DataFrame | list[DataFrame],
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        fewest_chunk_rows: int = _FEWEST_CHUNK_ROWS,
    ) -> Self | None:
        """Detect hot keys in one pass over the key and sort columns. Return None if there are none.

        Prefer passing a union as a list of its inputs, since Spark would compute all its rows before sampling.
        """
        dfs = source if isinstance(source, list) else [source]
        if all(map(is_small, dfs)):
            return None
        points_df = _sample_split_points(dfs, keys, order_by, fewest_chunk_rows)
        max_points = _get_max_broadcast_cuts(dfs[0])
        # Collect or materialize the split points once, so every stage and retry splits rows the same way.
        collected = points_df.limit(max_points + 1).toArrow()
        if not collected.num_rows:
            return None
        if collected.num_rows > max_points:
            return cls._stored(points_df, keys, order_by, max_points)
        hashes, counts = collected["_key"].value_counts().flatten()
        has_duplicate_skew = (
            pc.max(collected["_copies"]).as_py() >= _HOT_KEY_SAMPLE_ROWS
        )
        splits_df = _aggregate_split_points(
            points_df.sparkSession.createDataFrame(
                collected, points_df.schema
            ).coalesce(1),
            order_by,
            "_key",
        )
        return cls(
            keys,
            order_by,
            hashes.to_pylist(),
            has_duplicate_skew,
            splits_df,
            pc.max(counts).as_py(),
        )

    @classmethod
    def _stored(
        cls,
        points_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_points: int,
    ) -> Self:
        rank = row_number().over(Window.partitionBy("_key").orderBy("_key", *order_by))
        points_df = materialize(points_df.withColumn("_rank", rank))
        num_points, max_rank, max_duplicates = points_df.agg(
            count("*"), F.max("_rank"), F.max("_copies")
        ).first()
        stride = -(-num_points // max_points)
        max_keys = max_points // _HOT_KEY_SAMPLE_ROWS
        hashes = (
            points_df.where("_rank = 1")
            .limit(max_keys + 1)
            .select("_key")
            .toArrow()["_key"]
            .to_pylist()
        )
        return cls(
            keys,
            order_by,
            hashes=hashes if len(hashes) <= max_keys else None,
            has_hot_copies=max_duplicates >= _HOT_KEY_SAMPLE_ROWS,
            cuts=_aggregate_split_points(
                points_df.where(col("_rank") % stride == 0), order_by, "_key"
            ),
            most_cuts=max_rank // stride,
            finer_cuts=materialize(
                _aggregate_split_points(
                    points_df,
                    order_by,
                    "_key",
                    expr(f"int((_rank - 1) DIV {stride}) AS _piece"),
                )
            ),
            stride=stride,
        )

    def may_be_hot(self) -> Column:
        """Return a predicate matching all hot key rows, and possibly others. Spark pushes it down to the scan."""
        return (
            lit(True) if self.hashes is None else _key_hash_in(self.keys, self.hashes)
        )

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot key rows and all remaining rows."""
        if self.hashes is not None:
            return df.where(self.may_be_hot()), df.where(~self.may_be_hot())
        hashed_df = df.withColumn("_key", expr(_key_hash(self.keys)))
        hot_keys_df = self.finer_cuts.select("_key")
        return hashed_df.join(hot_keys_df, "_key", "left_semi").drop(
            "_key"
        ), hashed_df.join(hot_keys_df, "_key", "left_anti").drop("_key")

    def joinable(self, per_chunk_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with one row per chunk, if the chunk count is small enough."""
        return broadcast(per_chunk_df) if self.finer_cuts is None else per_chunk_df

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the CHUNK index, which increases with the sort columns within a hot key and is null for other keys."""
        joined_df = df.withColumn("_key", expr(_key_hash(self.keys))).join(
            broadcast(self.cuts), "_key", "left"
        )
        indexed_df = self._searched(joined_df, self.most_cuts)
        chunk_index = col("_passed")
        if self.finer_cuts is not None:
            segmented_df = indexed_df.select(
                *df.columns,
                "_key",
                expand_struct(expr("struct(coalesce(_passed, 0) AS _piece)")),
            )
            indexed_df = self._searched(
                segmented_df.join(self.finer_cuts, ["_key", "_piece"], "left"),
                self.stride,
            )
            # If a key's split points exactly fill its last segment, rows beyond them have no segment to join to.
            chunk_index = (
                coalesce(chunk_index, when(col("_piece") > 0, 0))
                + col("_piece") * self.stride
            )
        return indexed_df.select(
            *df.columns, expand_struct(struct(chunk_index.alias(CHUNK)))
        )

    def _searched(self, df: DataFrame, max_points: int) -> DataFrame:
        """Add `_passed`, the number of split points in `_cuts` at or before each row's sort key.

        This is a binary search with one projection per step. Projections run in the join's generated code,
        whereas a higher-order function would not, and would copy the whole split point array for every row.
        """
        is_hot = col("_cuts").isNotNull()
        index = col("_passed")
        search_df = df.withColumns(
            {"_passed": when(is_hot, 0), "_place": when(is_hot, struct(*self.order))}
        )
        for bit in reversed(range(max_points.bit_length())):
            probe_index = index + (1 << bit)
            should_advance = try_element_at("_cuts", probe_index) <= col("_place")
            search_df = search_df.withColumn(
                "_passed", when(should_advance, probe_index).otherwise(index)
            )
        return search_df


def _key_hash(keys: Sequence[str]) -> str:
    """Build a null-aware SQL hash of `keys`. Spark's hash skips nulls, so (x, null) and (null, x) would collide."""
    return f"xxhash64({', '.join(f'{key}, isnull({key})' for key in keys)})"


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return expr(
        f"{_key_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )


def _get_max_broadcast_cuts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_CUTS_SETTING, str(_BROADCAST_CUTS)))


def _sample_split_points(
    dfs: list[DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    fewest_chunk_rows: int = _FEWEST_CHUNK_ROWS,
) -> DataFrame:
    """Return the distinct sampled `order_by` values for each hot `_key`, with their sample counts in `_copies`."""
    scaled_chunk_rows = min(
        sum(map(input_bytes, dfs)) // _INPUT_BYTES_PER_CHUNK_ROW, _MOST_CHUNK_ROWS
    )
    chunk_rows = int(
        dfs[0].sparkSession.conf.get(
            CHUNK_ROWS_SETTING, str(max(scaled_chunk_rows, fewest_chunk_rows))
        )
    )
    sample_df = reduce(
        DataFrame.union,
        (df.select(*keys, *order_by).sample(1 / chunk_rows, seed=1) for df in dfs),
    )
    points_df = sample_df.groupBy(expr(_key_hash(keys)).alias("_key"), *order_by).agg(
        count("*").alias("_copies")
    )
    samples_per_key = (
        F.sum("_copies").over(Window.partitionBy("_key"))
        if order_by
        else col("_copies")
    )
    return (
        points_df.withColumn("_is_hot", samples_per_key >= _HOT_KEY_SAMPLE_ROWS)
        .where("_is_hot")
        .drop("_is_hot")
    )


def _aggregate_split_points(
    points_df: DataFrame, order_by: Sequence[str], *group_by: str | Column
) -> DataFrame:
    return points_df.groupBy(*group_by).agg(
        sort_array(collect_list(struct(*order_by or ["_copies"]))).alias("_cuts")
    )


def prefilter_for_join(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `lookup_df` to the join keys in `df`. If `df` is small, `lookup_df` is not shuffled."""
    if is_small(lookup_df):
        return lookup_df
    join_keys_df = df.select(*keys).distinct()
    return lookup_df.join(
        broadcast(join_keys_df) if is_small(df) else join_keys_df,
        list(keys),
        "left_semi",
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to `lookup_df`, which must have one row per join key.

    `how` is "left", "inner", "left_semi" or "left_anti". If either side is small, the other is not shuffled.
    Otherwise the hottest keys avoid the shuffle through a broadcast join with their matching `lookup_df` rows.
    Each remaining key accounts for a tiny fraction of the rows and streams through a regular join.
    """
    if is_small(df):
        return df.join(prefilter_for_join(lookup_df, df, keys), list(keys), how)
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    hot_keys_df = _sample_split_points([df], keys).orderBy(desc("_copies"))
    hashes = (
        hot_keys_df.limit(_get_max_broadcast_cuts(df) // _HOT_KEY_SAMPLE_ROWS)
        .toArrow()["_key"]
        .to_pylist()
    )
    if not hashes:
        return df.join(lookup_df, list(keys), how)
    # Hot keys are matched by hash, which depends on the data type, so both sides need the same key types.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    is_hot = _key_hash_in(keys, hashes)
    hot_joined_df = df.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), list(keys), how
    )
    return df.where(~is_hot).join(lookup_df, list(keys), how).union(hot_joined_df)
