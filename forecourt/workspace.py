"""Temporary storage in the cluster's shared folder for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.sizing import is_small
from forecourt.sources import storage

# Each run creates its own subfolder and never deletes anything else in the shared folder.
_APP_FOLDER_NAME = f"forecourt-{uuid.uuid4().hex}"
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    fs, app_folder = storage.get_filesystem_and_path(
        spark, f"{get_shared_folder(spark)}/{_APP_FOLDER_NAME}"
    )
    fs.mkdirs(app_folder)
    fs.deleteOnExit(app_folder)
    return f"{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet to a path from `new_temp_path` and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    temp_path = new_temp_path(spark, "stage")
    if cleanup_stack := _cleanup.get():
        fs, hadoop_path = storage.get_filesystem_and_path(spark, temp_path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    df.write.partitionBy(*partition_by).parquet(temp_path)
    return spark.read.schema(df.schema).parquet(temp_path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is read more than once, unless its input is too small to justify the write."""
    return df if is_small(df) else materialize(df)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the block. Required for jobs that run indefinitely."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield
