"""Parquet tables that support atomic appends and merges, so readers never see a partial write.

Plain Parquet has no MERGE and can't be overwritten while it is read, so every write commits a new directory:
either a full snapshot of the table or an incremental change set.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from forecourt.operators.merge import merge_changes, merged, build_update_assignments
from forecourt.operators.picks import last_per_key
from forecourt.operators.sizing import input_bytes, is_small, repartition_across_cores
from forecourt.sources import storage
from forecourt.sources.buckets import bucket_writer, read_bucketed
from forecourt.sources.commits import Commit, CommitFolder
from forecourt.sources.literals import no_rows
from forecourt.workspace import materialize_if_large

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# If set, the bucket count for new snapshots of keyed tables. Bucketing lets merges avoid shuffling the stored rows.
BUCKETS_SETTING = "spark.forecourt.buckets"

# Compact into a new snapshot when the change sets would exceed this count or this fraction of the snapshot size.
_MAX_CHANGE_SETS = 8
_MAX_CHANGED_FRACTION = 0.5


class _Table:
    """A table stored as a snapshot plus subsequent change sets. Labeled writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = CommitFolder(spark, path)

    def exists(self) -> bool:
        """Return True if the table has at least one commit."""
        return bool(self._live())

    def has(self, label: str) -> bool:
        """Return True if a write with `label` has been committed."""
        return self._folder.find(label) is not None

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df` without affecting readers of earlier versions."""
        self._write(df, _SNAPSHOT, label)

    def superseded(self) -> list[str]:
        """Return the paths of commits older than the latest snapshot, for cleanup by a retention policy."""
        commits = self._folder.commits()
        return [commit.path for commit in commits[: _last_snapshot_index(commits)]]

    def _live(self) -> list[Commit]:
        commits = self._folder.commits()
        return commits[_last_snapshot_index(commits) :]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return no_rows(self.spark, self.schema)
        # Without this option Spark rejects partition directories under multiple root paths.
        reader = self.spark.read.schema(self.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        self._folder.write(self._typed(df).write.format("parquet"), kind, label)


def _last_snapshot_index(commits: Sequence[Commit]) -> int:
    return max(
        (index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
        default=0,
    )


class AppendOnlyTable(_Table):
    """An append-only table, optionally partitioned by the date column named by `day`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str | None = None
    ):
        super().__init__(spark, path, schema)
        self.day = day

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those for `days` using partition pruning."""
        df = self._scan(self._live())
        return df if days is None else df.where(col(self.day).isin(list(days)))

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` to the table."""
        self._write(df, _CHANGES, label)

    def labels(self) -> list[str]:
        """Return the non-empty commit labels, oldest first."""
        return [commit.label for commit in self._folder.commits() if commit.label]

    def written(self, label: str) -> DataFrame:
        """Return the rows committed with `label`, or an empty DataFrame if there is no such commit."""
        commit = self._folder.find(label)
        return self._scan([commit] if commit else [])

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        df = super()._scan(commits)
        return df.select(self.schema.names) if self.day else df

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if not self.day:
            super()._write(df, kind, label)
            return
        # Rebalancing keeps the file count per day low while splitting skewed days that are too large for one task.
        partitioned_df = (
            repartition_across_cores(df, self.day)
            if is_small(df)
            else df.hint("rebalance", self.day)
        )
        self._folder.write(
            self._typed(partitioned_df).write.format("parquet").partitionBy(self.day),
            kind,
            label,
        )


class KeyedTable(_Table):
    """A merge-on-read table with one row per non-null key. Small updates write only the changed rows.

    If `initial` is given, reads return its rows until the first write copies them into the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._initial = initial

    def is_readable(self) -> bool:
        """Return True if the stored schema matches the declared one or, before any commit, if `initial` was given."""
        active_commits = self._live()
        return (
            self.spark.read.parquet(active_commits[0].path).schema == self.schema
            if active_commits
            else self._initial is not None
        )

    def reshape(self, df: DataFrame, schema: StructType) -> None:
        """Overwrite the table with `df` and change its schema to `schema`."""
        KeyedTable(self.spark, self.path, schema, self.keys).replace(df)
        self.schema = schema

    def has_changes(self) -> bool:
        """Return True if there are uncompacted change sets, so reads require a join as well as a scan."""
        return len(self._live()) > 1

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._current(self._live())

    def merge(
        self, source_df: DataFrame, when_matched: Mapping[str, str], label: str = ""
    ) -> None:
        """Merge `source_df` (one row per key), inserting new keys and updating matches using `when_matched`."""
        if self.has(label):
            return
        active_commits = self._live()
        source_df = self._typed(source_df)
        if active_commits:
            # The merge strategy depends on the source's actual size, which may be far smaller than its input size.
            source_df = materialize_if_large(source_df)
        kind, merge_fn = (
            (_SNAPSHOT, merged)
            if self._is_due_a_snapshot(active_commits, source_df)
            else (_CHANGES, merge_changes)
        )
        self._write(
            merge_fn(self._current(active_commits), source_df, self.keys, when_matched),
            kind,
            label,
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, replacing rows with matching keys. Small updates do not read the table."""
        if self._is_due_a_snapshot(self._live(), df):
            self.merge(df, build_update_assignments(*self.schema.names), label)
        else:
            self._write(df, _CHANGES, label)

    def _current(self, active_commits: Sequence[Commit]) -> DataFrame:
        num_buckets = active_commits[0].buckets if active_commits else 0
        change_commits = active_commits[1:]
        if num_buckets:
            snapshot_df = read_bucketed(
                self.spark, active_commits[0].path, self.schema, self.keys, num_buckets
            )
        else:
            snapshot_df = self._scan(active_commits[:1])
        if not active_commits and self._initial is not None:
            return self._typed(
                snapshot_df.unionByName(self._initial, allowMissingColumns=True)
            )
        if not change_commits:
            return snapshot_df
        if len(change_commits) == 1:
            latest_df = self._scan(change_commits)
        else:
            change_dfs = (
                self._scan([commit]).withColumn("_commit", lit(commit.number))
                for commit in change_commits
            )
            latest_df = last_per_key(
                reduce(DataFrame.union, change_dfs), self.keys, ["_commit"]
            ).drop("_commit")
        unchanged_df = snapshot_df.join(
            self._scan(change_commits), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df).select(self.schema.names)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, "0"))
        if num_buckets and kind == _SNAPSHOT:
            self._folder.write(
                bucket_writer(self._typed(df), self.keys, num_buckets),
                kind,
                label,
                num_buckets,
            )
        else:
            super()._write(df, kind, label)

    def _is_due_a_snapshot(
        self, active_commits: Sequence[Commit], source_df: DataFrame
    ) -> bool:
        if not active_commits or len(active_commits) > _MAX_CHANGE_SETS:
            return True
        snapshot_size, *change_sizes = (
            storage.get_size_bytes(self.spark, commit.path) for commit in active_commits
        )
        return (
            sum(change_sizes) + input_bytes(source_df)
            > _MAX_CHANGED_FRACTION * snapshot_size
        )
