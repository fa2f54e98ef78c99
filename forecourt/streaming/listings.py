"""Streaming jobs that process raw crawled listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from forecourt.cleaning.listings import (
    get_valid_listings_with_raw_titles,
    get_valid_listings,
    normalize_titles,
)
from forecourt.marts.deals import GREAT_DEAL_SHARE
from forecourt.marts.markets import baseline, market_prices
from forecourt.operators.merge import build_update_assignments
from forecourt.operators.picks import first_per_key
from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import (
    ATTRIBUTE_COLUMNS,
    CAR_SCHEMA,
    CAR_COLUMNS,
    CRAWL_ORDER,
    LONG,
    MARKET_KEYS,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from forecourt.streaming.base import StreamJob

_CRAWL_ORDER_SCHEMA = build_schema(crawled_at=TIME, row_id=LONG)
_CAR_WITH_LINEAGE_SCHEMA = extend_schema(
    CAR_SCHEMA, described_by=_CRAWL_ORDER_SCHEMA, priced_by=_CRAWL_ORDER_SCHEMA
)
_ALERT_SCHEMA = build_schema(
    link=TEXT,
    price=LONG,
    raised_by=_CRAWL_ORDER_SCHEMA,
    location=TEXT,
    median_price=LONG,
)


class ContinuousMergeJob(StreamJob):
    """Merges listings into a copy of `cars` in crawl order, so a late-arriving row never overwrites a newer price.

    Each stored row tracks which crawl supplied its price and, for rows inserted by the stream, its attributes.
    """

    def __init__(self, spark: SparkSession, folder: str, cars: DataFrame):
        super().__init__(spark, folder)
        self.cars = self._keyed_table(
            "cars", _CAR_WITH_LINEAGE_SCHEMA, "link", initial=cars
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_listings_with_raw_titles(stream_df).select(
            *CAR_COLUMNS, struct(*CRAWL_ORDER).alias("crawl")
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        source_df = batch_df.groupBy("link").agg(
            min_by(struct(*ATTRIBUTE_COLUMNS), "crawl").alias("first"),
            F.min("crawl").alias("described_by"),
            max_by("price", "crawl").alias("price"),
            F.max("crawl").alias("priced_by"),
        )
        is_earlier = "offered.described_by < stored.described_by"
        is_later = "stored.priced_by IS NULL OR offered.priced_by > stored.priced_by"
        when_matched = {
            **build_update_assignments(
                *ATTRIBUTE_COLUMNS, "described_by", condition=is_earlier
            ),
            **build_update_assignments("price", "priced_by", condition=is_later),
        }
        self.cars.merge(
            normalize_titles(source_df.select("*", "first.*")), when_matched, label
        )

    def result(self) -> DataFrame:
        """Return the silver table without its lineage columns."""
        return self.cars.read().select(*CAR_COLUMNS)


class DealAlertsJob(StreamJob):
    """Maintains one alert per link and price that qualifies as a great deal against the median prices in `cars`.

    The medians are persisted on the first run, so the baseline stays the same across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str, cars: DataFrame):
        super().__init__(spark, folder)
        self.alerts = self._keyed_table("alerts", _ALERT_SCHEMA, "link", "price")
        self.medians = self._log_table(
            "medians",
            extend_schema(cars.select(*MARKET_KEYS).schema, median_price=LONG),
        )
        if not self.medians.exists():
            self.medians.replace(baseline(market_prices(cars)))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        crawl_order = struct(*CRAWL_ORDER).alias("raised_by")
        return get_valid_listings(stream_df).select(
            "link", "price", "location", *MARKET_KEYS, crawl_order
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        with_medians_df = skew_safe_join(
            batch_df, self.medians.read(), MARKET_KEYS, "inner"
        )
        deals_df = with_medians_df.where(
            col("price") <= col("median_price") * GREAT_DEAL_SHARE
        ).select(_ALERT_SCHEMA.names)
        when_matched = build_update_assignments(
            *_ALERT_SCHEMA.names, condition="offered.raised_by < stored.raised_by"
        )
        self.alerts.merge(
            first_per_key(deals_df, self.alerts.keys, ["raised_by"]),
            when_matched,
            label,
        )

    def result(self) -> DataFrame:
        """Return each alert with the timestamp, province and median price of the earliest crawl that found the deal."""
        return self.alerts.read().select(
            "link", "price", "raised_by.crawled_at", "location", "median_price"
        )
