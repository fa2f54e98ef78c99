"""Helpers for creating small DataFrames whose size is known to Spark's optimizer."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).where("false").selectExpr(*null_exprs)


def add_missing_columns(schema: StructType, df: DataFrame) -> DataFrame:
    """Add a null column for each field in `schema` that is missing from `df`."""
    return no_rows(df.sparkSession, schema).unionByName(df, allowMissingColumns=True)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local Python rows, such as job results or fitted model terms."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return no_rows(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
