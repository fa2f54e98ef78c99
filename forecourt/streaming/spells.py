"""Streaming sessionization of listings: track the periods during which each one is active on the site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    dense_rank,
    first,
    floor,
    inline,
    lead,
    pmod,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from forecourt.functions.dates import days
from forecourt.operators.skew import HotKeys
from forecourt.schemas import AD_KEYS, DATE, LONG, TEXT, TIME, build_schema
from forecourt.streaming.base import StreamJob, append_unseen
from forecourt.workspace import materialize

SESSION_GAP_DAYS = 10

_ORDER_COLUMNS = ["seen_at", *AD_KEYS]
_SESSION_SCHEMA = build_schema(first_seen_at=TIME, last_seen_at=TIME, sightings=LONG)


class ListingSpells(StreamJob):
    """Maintain the sessions of each link in the `spells` table.

    A gap longer than `SESSION_GAP_DAYS` starts a new session, and a late-arriving sighting may merge two sessions.
    The `sightings` table is used to skip ads that have already been counted, so it stores only their IDs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sightings = self._log_table(
            "sightings", build_schema(scan_id=LONG, pos=LONG, day=DATE), "day"
        )
        self.spells = self._keyed_table(
            "spells", build_schema(link=TEXT, spells=ArrayType(_SESSION_SCHEMA)), "link"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where("link IS NOT NULL")
            .withColumn("day", to_date("seen_at"))
            .drop("price_raw")
        )

    def absorb(self, df: DataFrame, batch_label: str) -> None:
        if self.spells.has(batch_label):
            return
        # Splitting a hot key is cheap here, so no minimum chunk size is needed.
        hot_keys = HotKeys.find(df, ["link"], _ORDER_COLUMNS, fewest_chunk_rows=1)
        if hot_keys and hot_keys.has_hot_copies:
            df = materialize(df.distinct())
        new_ids = append_unseen(self.sightings, df, AD_KEYS, batch_label, ids_only=True)
        if not self.spells.exists():
            # Initial load: nothing has been counted yet, so every row is new.
            self.spells.replace(
                _merge_sessions(_build_partial_sessions(df, hot_keys)), batch_label
            )
            return
        # Force a sort-merge join: there are far more IDs than their size on disk suggests, so broadcasting is unsafe.
        new_rows = df.join(
            new_ids.hint("merge"),
            [df[key].eqNullSafe(new_ids[key]) for key in AD_KEYS],
            "left_semi",
        )
        sessions = materialize(_build_partial_sessions(new_rows, hot_keys))
        affected_links = self.spells.read().join(
            materialize(sessions.select("link").distinct()), "link", "left_semi"
        )
        sessions = sessions.unionByName(affected_links.select("link", inline("spells")))
        self.spells.upsert(materialize(_merge_sessions(sessions)), batch_label)

    def result(self) -> DataFrame:
        """Return one row per link and session, including open sessions."""
        return self.spells.read().select("link", inline("spells"))


def _build_partial_sessions(
    sightings: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Aggregate sightings into one partial session per link and date bucket, or several for a hot link.

    Buckets are too short to contain a gap that would end a session.
    """
    # Links share a long prefix. Sorting by their hash first compares numbers instead of strings.
    partition_key = xxhash64("link")
    if hot_keys:
        # Salt hot links by ad key so that duplicates stay in the same partition.
        salt = pmod(xxhash64(*AD_KEYS), (hot_keys.most_cuts + 1) * hot_keys.stride)
        partition_key = xxhash64("link", when(hot_keys.may_be_hot(), salt))
    date_bucket = floor(unix_date(to_date("seen_at")) / SESSION_GAP_DAYS)
    # Add these columns after repartitioning to keep them out of the shuffle.
    partitioned_df = sightings.repartition(partition_key).withColumns(
        {"slot": partition_key, "stretch": date_bucket}
    )
    window = Window.partitionBy("slot", "link", "stretch").orderBy(*_ORDER_COLUMNS)
    cumulative_df = partitioned_df.select(
        "link",
        first("seen_at")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("first_seen_at"),
        col("seen_at").alias("last_seen_at"),
        # Duplicates share a dense rank, so they are counted once.
        dense_rank().over(window).alias("sightings"),
        lead("link").over(window).alias("next"),
    )
    return cumulative_df.where("next IS NULL").drop("next")


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions at most `SESSION_GAP_DAYS` apart and return one row per link with its `spells` array."""
    window = Window.partitionBy("link").orderBy("first_seen_at")
    max_previous_end = F.max("last_seen_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "returns", col("first_seen_at") > max_previous_end + days(SESSION_GAP_DAYS)
        )
        .withColumn("spell", count_if("returns").over(window))
        .groupBy("link", "spell")
        .agg(
            struct(
                F.min("first_seen_at"), F.max("last_seen_at"), F.sum("sightings")
            ).alias("period")
        )
        .groupBy("link")
        .agg(sort_array(collect_list("period")).alias("spells"))
    )
