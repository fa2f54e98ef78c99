"""Materialize intermediate results to shared storage, so disk usage scales with one step rather than the whole job."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame

from forecourt.workspace import materialize, short_lived_stages

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark clean up the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    if conf.get(_DROP_SHUFFLE_FILES, None) is not None:
        return materialize(rows)
    conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(_DROP_SHUFFLE_FILES)


def stage_and_cleanup(step: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `step`, then drop the intermediate tables it staged."""
    outer_context = copy_context()
    with short_lived_stages():
        return outer_context.run(stage, step())
