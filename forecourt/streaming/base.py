"""Base class and shared helpers for streaming jobs.

Crawled rows can arrive days late and none may be dropped, so no watermark could safely evict anything from
Spark's state store, and a promoted link would be a hot key in one of its partitions. Jobs therefore keep their
state in Parquet tables, which are cheap to append to, are partitioned by date, and let each micro-batch use the
same skew-safe operators as the batch jobs.

Each write is labeled with its micro-batch ID, so a batch that is replayed after a crash skips the writes that
were already committed.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forecourt.operators.picks import collect_distinct_dates
from forecourt.operators.sizing import is_small
from forecourt.operators.skew import prefilter_for_join
from forecourt.sources.tables import KeyedTable, AppendOnlyTable
from forecourt.workspace import short_lived_stages


class StreamJob(ABC):
    """A job that stores its checkpoint and tables under `folder`. A new instance on the same folder resumes it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations and select only the columns that `absorb` needs."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Update the job's tables with the prepared micro-batch identified by `label`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes". Without one, process available data and stop."""
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self._absorb_slice).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _absorb_slice(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            self.absorb(batch_df, f"slice-{batch_id}")

    def _log_table(
        self, name: str, schema: StructType, date_column: str | None = None
    ) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema, date_column)

    def _keyed_table(
        self,
        name: str,
        schema: StructType,
        *keys: str,
        initial: DataFrame | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, initial)


def parse_batch_number(label: str) -> int:
    """Extract the micro-batch sequence number from a commit label."""
    return int(label.rpartition("-")[2])


def append_unseen(
    table: AppendOnlyTable,
    df: DataFrame,
    dedup_keys: Sequence[str],
    label: str,
    *,
    ids_only: bool = False,
) -> DataFrame:
    """Append the distinct rows of `df` that are not already in `table`, and return them.

    Rows with equal `dedup_keys` are duplicates and share a date, so only matching date partitions need to be read.
    With `ids_only`, the table is used only for existence checks, so duplicates within `df` are kept to avoid a shuffle.
    """
    if not table.has(label):
        source_df = df.select(table.schema.names)
        new_df = source_df if ids_only else source_df.distinct()
        if table.exists():
            pruned_df = table.read(
                collect_distinct_dates(df, table.day) if table.day else None
            )
            existing_df = (
                prefilter_for_join(pruned_df, df, dedup_keys)
                if is_small(df)
                else pruned_df
            )
            # Hint a sort-merge join: ID-only rows are so small on disk that Spark would broadcast millions of them.
            new_df = new_df.join(
                existing_df.hint("merge") if ids_only else existing_df,
                list(dedup_keys),
                "left_anti",
            )
        table.append(new_df, label)
    return table.written(label)
