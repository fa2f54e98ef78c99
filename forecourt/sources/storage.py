"""Path and listing utilities for any file system that Spark supports."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`. The catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at `path`."""
    return bool(glob_paths(spark, path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of everything under a folder."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
