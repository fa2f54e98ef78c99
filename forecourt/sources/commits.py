"""Atomic, idempotent writes that rely only on Spark's _SUCCESS marker.

Each write goes to a new numbered subfolder and is committed only once the marker exists. Partial output from
failed writes is never read, and nothing is overwritten. Each folder supports only one writer at a time.
"""

import re
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from forecourt.sources import storage
from forecourt.sources.buckets import save_bucketed

_LABEL_PATTERN = r"[\w.+-]*"
_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(.*/(\d+)_([a-z]+)(\d*)_({_LABEL_PATTERN})_[0-9a-f]{{8}})/_SUCCESS"
)


class Commit(NamedTuple):
    """A committed write. Its `label` identifies the run or micro-batch that produced it, and may be empty."""

    number: int
    kind: str
    buckets: int
    label: str
    path: str


@dataclass(frozen=True)
class CommitFolder:
    """A folder of committed writes."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        matches = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            storage.glob_paths(self.spark, f"{self.path}/*/_SUCCESS"),
        )
        return sorted(
            Commit(int(m[2]), m[3], int(m[4] or 0), m[5], m[1]) for m in matches if m
        )

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with `label`, or None if there is none."""
        return next(
            (commit for commit in self.commits() if label and commit.label == label),
            None,
        )

    def write(
        self, writer: DataFrameWriter, kind: str, label: str = "", num_buckets: int = 0
    ) -> None:
        """Save the output of `writer` as the next commit, unless a commit with this label already exists."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits and '_.+-', not {label!r}."
            )
        commits = self.commits()
        if label and any(commit.label == label for commit in commits):
            return
        commit_number = commits[-1].number + 1 if commits else 1
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        path = f"{self.path}/{commit_number:08d}_{kind}{num_buckets or ''}_{label}_{uuid.uuid4().hex[:8]}"
        if num_buckets:
            save_bucketed(self.spark, writer, storage.qualify_path(self.spark, path))
        else:
            writer.save(path)
