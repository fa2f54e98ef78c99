"""Detection of price change events in the stream of scanned ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, struct, to_date
from pyspark.sql.types import ArrayType

from forecourt.functions.numbers import price_amount
from forecourt.functions.records import expand_struct
from forecourt.operators.ordered import OrderedGroups, lag_non_null
from forecourt.operators.picks import collect_distinct_dates, last_per_key
from forecourt.operators.skew import skew_safe_join, prefilter_for_join
from forecourt.schemas import (
    AD_KEYS,
    DATE,
    LONG,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from forecourt.streaming.base import StreamJob, append_unseen, parse_batch_number
from forecourt.workspace import materialize, materialize_if_large

_ORDER_COLUMNS = ["seen_at", *AD_KEYS]
# Field order matters: it makes observation structs sort by event time.
_OBSERVATION_SCHEMA = build_schema(
    seen_at=TIME, scan_id=LONG, pos=LONG, day=DATE, new_price=LONG
)
_OBSERVATION_WITH_LINK_SCHEMA = extend_schema(_OBSERVATION_SCHEMA, link=TEXT)
_LINK_UPDATE_ASSIGNMENTS = {
    "newest": "greatest(stored.newest, offered.newest)",
    "days": "array_union(stored.days, offered.days)",
}


class PriceChangesJob(StreamJob):
    """Records ads whose price differs from the link's previous price, with initial prices from the crawl `state`.

    `links` stores each link's latest observation, which is all that in-order ads need. A late ad is placed in
    event-time order and can update or retract the next ad's event. This reads `sightings` only for the ad's date and
    the link's nearest observed dates before and after it. `events` is append-only: each ad's latest revision applies.
    """

    def __init__(self, spark: SparkSession, folder: str, state: DataFrame):
        super().__init__(spark, folder)
        self.saved_prices = materialize_if_large(
            state.select("link", price_amount("price_raw").alias("new_price"))
        )
        self.sightings = self._log_table(
            "sightings", _OBSERVATION_WITH_LINK_SCHEMA, "day"
        )
        self.events = self._log_table(
            "events",
            extend_schema(_OBSERVATION_WITH_LINK_SCHEMA, old_price=LONG, revision=LONG),
        )
        self.links = self._keyed_table(
            "links",
            build_schema(link=TEXT, newest=_OBSERVATION_SCHEMA, days=ArrayType(DATE)),
            "link",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_fields = struct(
            price_amount("price_raw").alias("new_price"),
            to_date("seen_at").alias("day"),
        )
        valid_df = stream_df.select("*", expand_struct(parsed_fields)).where(
            "link IS NOT NULL AND new_price IS NOT NULL"
        )
        return valid_df.select(_OBSERVATION_WITH_LINK_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if self.links.has(label):
            return
        new_df = append_unseen(self.sightings, batch_df, AD_KEYS, label)
        observation = struct(*_OBSERVATION_SCHEMA.names)
        agg_exprs = (
            F.min(observation).alias("oldest"),
            F.max(observation).alias("newest"),
            collect_set("day").alias("days"),
        )
        link_updates_df = new_df.groupBy("link").agg(*agg_exprs)
        timeline_df = new_df.withColumn("is_fresh", lit(True))
        initial_prices_df = self.saved_prices
        if self.links.exists():
            link_updates_df = materialize(link_updates_df)
            combined_df = timeline_df.unionByName(
                self._neighbours(link_updates_df), allowMissingColumns=True
            )
            timeline_df = materialize(
                combined_df.groupBy(_OBSERVATION_WITH_LINK_SCHEMA.names).agg(
                    F.max("is_fresh").alias("is_fresh")
                )
            )
            initial_prices_df = prefilter_for_join(
                initial_prices_df, link_updates_df, ["link"]
            )
        self.events.append(
            _detect_price_changes(timeline_df, initial_prices_df).withColumn(
                "revision", lit(parse_batch_number(label))
            ),
            label,
        )
        self.links.merge(link_updates_df, _LINK_UPDATE_ASSIGNMENTS, label)

    def result(self) -> DataFrame:
        """Return one row per ad with a price change."""
        changes_df = last_per_key(self.events.read(), AD_KEYS, ["revision"]).where(
            "old_price != new_price"
        )
        return changes_df.select(*AD_KEYS, "link", "seen_at", "old_price", "new_price")

    def _neighbours(self, link_updates_df: DataFrame) -> DataFrame:
        """Return stored observations, including at least those immediately before and after each new observation."""
        stored_links_df = prefilter_for_join(
            self.links.read(), link_updates_df, ["link"]
        )
        matched_df = materialize(
            stored_links_df.join(
                link_updates_df.selectExpr("link", "oldest", "days AS fresh_days"),
                "link",
            )
        )
        late_df = matched_df.where("oldest < newest").select(
            "link", "days", explode("fresh_days").alias("late")
        )
        adjacent_dates_sql = "late, array_max(filter(days, seen -> seen < late)), array_min(filter(days, seen -> seen > late))"
        lookup_keys_df = late_df.selectExpr(
            "link", f"explode(array_compact(array({adjacent_dates_sql}))) AS day"
        ).distinct()
        adjacent_df = skew_safe_join(
            self.sightings.read(collect_distinct_dates(lookup_keys_df, "day")),
            lookup_keys_df,
            ["link", "day"],
            "left_semi",
        )
        return matched_df.select("link", "newest.*").unionByName(adjacent_df)


def _detect_price_changes(
    observations_df: DataFrame, initial_prices_df: DataFrame
) -> DataFrame:
    """Return new observations that change the price, plus existing ones that now directly follow a new one.

    Initial prices have a null timestamp, so they sort first.
    """
    timeline_df = observations_df.unionByName(
        initial_prices_df, allowMissingColumns=True
    )
    groups = OrderedGroups(
        timeline_df, ["link"], _ORDER_COLUMNS, sample_from=observations_df
    )
    with_prior_df = groups.measure(
        prior=lag_non_null(struct("new_price", "is_fresh"))
    ).rows
    should_emit = "IF(is_fresh, prior.new_price != new_price, prior.is_fresh)"
    return with_prior_df.where(should_emit).withColumn(
        "old_price", col("prior.new_price")
    )
