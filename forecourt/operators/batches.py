"""Limit the byte size of Arrow batches sent to Python workers, since one row may hold a whole page or document."""

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about BATCH_BYTES for the rest of the session, unless a limit is already configured.

    Text batches are buffered several times in transit, and neither the JVM nor Python releases those buffers.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
