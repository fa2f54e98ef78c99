"""Multi-column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct, xxhash64


def expand_struct(record: Column) -> Column:
    """Expand a struct into columns that are computed once per row.

    Spark inlines a projected expression into every downstream filter that references it, which multiplies
    the cost of a parser followed by a dozen rules. Using a generator blocks this predicate pushdown.
    """
    return inline(array(record))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash for wide columns that only need to be compared for equality."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )
