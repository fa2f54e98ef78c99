"""Streaming jobs that compare ads from in-progress scans with a static crawl `state`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, to_date, window

from forecourt.crawl.changes import NEW, UNCHANGED, UPDATE, classify
from forecourt.schemas import (
    AD_KEYS,
    DATE,
    LONG,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from forecourt.sources.inputs import SCHEMAS
from forecourt.streaming.base import StreamJob, append_unseen
from forecourt.workspace import materialize_if_large

ACTIVITY_WINDOW = "10 minutes"
ACTIVITY_SLIDE = "5 minutes"

_LINKLESS = "LINKLESS"
_CHANGE_TYPE_BY_COUNTER = {
    "new_ads": NEW,
    "updated_ads": UPDATE,
    "unchanged_ads": UNCHANGED,
    "linkless_ads": _LINKLESS,
}


class DailyWorklistJob(StreamJob):
    """Appends each new or repriced link to `queue` once per day on which it is seen."""

    def __init__(self, spark: SparkSession, folder: str, state: DataFrame):
        super().__init__(spark, folder)
        self.state = materialize_if_large(state)
        self.queue = self._log_table(
            "queue",
            build_schema(seen_date=DATE, link=TEXT, change_type=TEXT),
            "seen_date",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            to_date("seen_at").alias("seen_date"), "link", "price_raw"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        changes_df = (
            classify(batch_df, self.state)
            .where(col("change_type") != UNCHANGED)
            .select(self.queue.schema.names)
        )
        # If the queue exists, the changes are read twice: once to collect their dates and once to append them.
        changes_df = (
            materialize_if_large(changes_df) if self.queue.exists() else changes_df
        )
        append_unseen(self.queue, changes_df, ["seen_date", "link"], label)

    def result(self) -> DataFrame:
        """Return the queue of links to fetch."""
        return self.queue.read()


class ScanActivityJob(StreamJob):
    """Counts new, repriced, unchanged and linkless ads in sliding windows. Late-arriving ads update past windows."""

    def __init__(self, spark: SparkSession, folder: str, state: DataFrame):
        super().__init__(spark, folder)
        self.state = materialize_if_large(state)
        self.sightings = self._log_table(
            "sightings", extend_schema(SCHEMAS["scanned_ads"], day=DATE), "day"
        )
        counts_schema = build_schema(
            window_start=TIME, **dict.fromkeys(_CHANGE_TYPE_BY_COUNTER, LONG)
        )
        self.windows = self._keyed_table("windows", counts_schema, "window_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("day", to_date("seen_at"))

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        new_df = append_unseen(self.sightings, batch_df, AD_KEYS, label)
        linkless_df = new_df.where("link IS NULL").select("seen_at", lit(_LINKLESS))
        batch_counts_df = (
            classify(new_df, self.state)
            .select("seen_at", "change_type")
            .union(linkless_df)
            .groupBy(
                window("seen_at", ACTIVITY_WINDOW, ACTIVITY_SLIDE)["start"].alias(
                    "window_start"
                )
            )
            .agg(
                *(
                    count_if(col("change_type") == change_type).alias(name)
                    for name, change_type in _CHANGE_TYPE_BY_COUNTER.items()
                )
            )
        )
        self.windows.merge(
            batch_counts_df,
            {
                name: f"stored.{name} + offered.{name}"
                for name in _CHANGE_TYPE_BY_COUNTER
            },
            label,
        )

    def result(self) -> DataFrame:
        """Return the counts for every window that contains at least one ad."""
        return self.windows.read()
