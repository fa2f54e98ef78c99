"""Utilities for running Python code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.memory import release_freed_memory, use_small_batches

# Intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000


class WorkerSingleton:
    """Lazily builds one instance per Python worker from broadcast arguments and caches it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "object" not in cache:
            cache["object"] = self._build(*cache["arguments"])
            release_freed_memory()
        return cache["object"]


def map_texts(
    map_fn: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Map non-null `texts` to one value each. `map_fn` receives up to SLICE_BYTES at a time, or one longer text."""

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [map_fn(batch[row_slice]) for row_slice in _iter_slices(batch)]
        )

    return arrow_udf(apply_in_slices, return_type)(texts)


def explode_texts(
    texts: DataFrame, explode_fn: Callable[[pa.Array], tuple], output_ddl: str
) -> DataFrame:
    """Explode each text (the last column) into rows of the other input columns followed by those in `output_ddl`.

    `explode_fn` receives a slice of texts and returns each output row's text index, followed by the new columns.
    """
    use_small_batches(texts.sparkSession)
    added_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*texts.schema.fields[:-1], *added_schema.fields])
    arrow_types = to_arrow_schema(added_schema).types
    names = schema.names

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *extra_cols, contents in (batch.columns for batch in batches):
            for row_slice in _iter_slices(contents):
                text_ids, *new_cols = explode_fn(contents[row_slice])
                repeated_cols = [
                    column[row_slice].take(text_ids) for column in extra_cols
                ]
                yield pa.record_batch(
                    [*repeated_cols, *map(pa.array, new_cols, arrow_types)], names
                )

    return texts.mapInArrow(explode_batches, schema)


def scan_groups(
    df: DataFrame,
    scan_fn: Callable[[Iterator[Iterator[tuple]]], Iterable[tuple]],
    output_ddl: str,
    *sort_cols: str,
) -> DataFrame:
    """Group `df` by its first column and stream each partition's groups through `scan_fn`. Nulls are not supported.

    Each group is an iterator of tuples sorted by `sort_cols`, so it is only held in memory if `scan_fn` buffers it.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))
    key = df.columns[0]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        for results in chunks(
            scan_fn(group for _, group in groupby(rows, itemgetter(0))), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(map(list, zip(*results))), schema=schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(scan_partition, output_ddl)
    )


def as_list(values: pa.Array) -> list:
    """Convert an Arrow array with no nulls to a Python list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive lists of up to `size` items."""
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], target_weight: int
) -> Iterator[list]:
    """Yield consecutive batches of items, ending each once its total weight reaches or exceeds `target_weight`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item)
        if total >= target_weight:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    offsets = np.cumsum(np.append(0, pc.binary_length(texts).to_numpy() + 1))
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + SLICE_BYTES, side="right")) - 1,
        )
        yield slice(start, end)
        release_freed_memory()
        start = end
