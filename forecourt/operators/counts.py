"""Count and compare rows by serial number, ignoring duplicate deliveries.

Serial numbers are packed into 64-bit bitmaps, so up to 64 consecutive rows are shuffled as one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_xor, expr, xxhash64


def count_distinct_by_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return the exact `count` of distinct `id_cols` values per group. The last ID column must be a serial number."""
    *prefix_cols, serial_col = id_cols
    return (
        _words(df, [*keys, *prefix_cols], serial_col)
        .groupBy(*keys)
        .agg(F.sum(bit_count("_bits")).alias("count"))
    )


def hash_distinct_serials(
    df: DataFrame, keys: Sequence[str], serial_col: str
) -> DataFrame:
    """Return a `rows_hash` per group that changes when a new row is added but is unaffected by duplicates."""
    return (
        _words(df, keys, serial_col)
        .groupBy(*keys)
        .agg(bit_xor(xxhash64("_word", "_bits")).alias("rows_hash"))
    )


def _words(df: DataFrame, keys: Sequence[str], serial_col: str) -> DataFrame:
    bitmap = expr(f"bit_or(1L << int({serial_col} & 63)) AS _bits")
    return df.groupBy(*keys, expr(f"{serial_col} >> 6").alias("_word")).agg(bitmap)
