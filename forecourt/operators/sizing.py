"""Size estimates that let small inputs skip optimizations that only benefit large ones."""

from pyspark.sql import DataFrame

_MEGABYTE = 1 << 20
_SMALL_INPUT_MAX_BYTES = 32 * _MEGABYTE
_MIN_BYTES_PER_CORE = 4 * _MEGABYTE


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the sources of `rows`. Sources of unknown size count as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).computeStats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return True if the input of `rows` is within the (capped) broadcast threshold, so it can't overload a task."""
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return input_bytes(rows) <= max(0, min(broadcast_threshold, _SMALL_INPUT_MAX_BYTES))


def repartition_across_cores(
    rows: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that has fewer file splits than cores, before expensive per-row or per-key work.

    Streaming DataFrames have no size estimate, so pass a comparable batch DataFrame as `sized_like`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows if sized_like is None else sized_like)
    return (
        rows.repartition(num_cores, *keys)
        if size_bytes < num_cores * _MIN_BYTES_PER_CORE
        else rows
    )
