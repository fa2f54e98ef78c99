"""Parquet folders bucketed by key, so that a join on that key shuffles only the other side.

Spark tracks bucketing metadata only in its catalog. Each read or write therefore creates a temporary
external table and drops it afterwards, which leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def bucket_writer(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrameWriter:
    """Return a writer that produces one file per bucket, for use with `save_bucketed`."""
    return (
        df.repartition(num_buckets, *keys)
        .write.format("parquet")
        .bucketBy(num_buckets, *keys)
    )


def save_bucketed(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write bucketed data to a new folder at `path`."""
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed folder. `keys` and `num_buckets` must match the values used to write it."""
    with _temp_table_name(spark) as table_name:
        storage_clause = (
            f"USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause} LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"forecourt_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
