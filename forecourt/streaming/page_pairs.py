"""Matching of detail page fetches to the ads that triggered them, to check that both show the same price."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from forecourt.crawl.pages import detail_fields, page_ads
from forecourt.functions.dates import hours
from forecourt.operators.as_of import as_of_join
from forecourt.operators.picks import collect_distinct_dates
from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import DATE, INT, LONG, TEXT, TIME, extend_schema, build_schema
from forecourt.streaming.base import StreamJob
from forecourt.workspace import materialize, materialize_if_large

# Must be under a day, so that an ad and its fetch fall on the same or consecutive dates.
MAX_FETCH_DELAY_HOURS = 12

_PAGE_PRICE_SCHEMA = build_schema(link=TEXT, fetched_at=TIME, day=DATE, price_raw=TEXT)
_AD_ORDER = ["fetched_at", "scan_id", "page_num", "ad_num"]


def extract_page_prices(
    listing_pages_df: DataFrame, detail_pages_df: DataFrame
) -> DataFrame:
    """Union listing and detail page prices into one stream so they share a checkpoint. Ads have a null `fetch_id`."""
    fetches_df = detail_fields(
        detail_pages_df.where("html IS NOT NULL"), ("price_raw",)
    )
    prices_df = page_ads(listing_pages_df).unionByName(
        fetches_df, allowMissingColumns=True
    )
    return prices_df.withColumn("day", to_date("fetched_at"))


class AdDetailMatchJob(StreamJob):
    """Matches each fetch from `extract_page_prices` to the latest preceding ad within `MAX_FETCH_DELAY_HOURS`.

    Either side may arrive arbitrarily late: each micro-batch recomputes matches for the affected links and dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        price_schema = extend_schema(
            _PAGE_PRICE_SCHEMA, fetch_id=LONG, scan_id=LONG, page_num=INT, ad_num=INT
        )
        pair_schema = build_schema(
            fetch_id=LONG,
            link=TEXT,
            scan_id=LONG,
            ad_price_raw=TEXT,
            detail_price_raw=TEXT,
        )
        self.shown = self._log_table("shown", price_schema, "day")
        self.pairs = self._keyed_table("pairs", pair_schema, "fetch_id")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.shown.append(batch_df, label)
        if not self.pairs.exists():
            self.pairs.replace(
                _join_fetches_to_ads(self.shown.read(), self.shown.read()), label
            )
        elif not self.pairs.has(label):
            self.pairs.upsert(
                materialize(self._revisions(self.shown.written(label))), label
            )

    def result(self) -> DataFrame:
        """Return the matched pairs with a flag indicating whether their raw price strings are equal."""
        return self.pairs.read().selectExpr(
            "*", "(ad_price_raw = detail_price_raw) IS TRUE AS same_text"
        )

    def _revisions(self, batch_df: DataFrame) -> DataFrame:
        """Recompute the pairs for all fetches whose matching ad may have changed because of `batch_df`."""
        links_df = materialize(batch_df.select("link").distinct())
        batch_dates = collect_distinct_dates(batch_df, "day")

        def shift_dates(*offsets: int) -> set[date]:
            return {
                batch_date + timedelta(days=offset)
                for batch_date in batch_dates
                for offset in offsets
            }

        affected_df = materialize_if_large(
            skew_safe_join(
                self.shown.read(shift_dates(-1, 0, 1)), links_df, ["link"], "left_semi"
            )
        )
        return _join_fetches_to_ads(
            affected_df.where(col("day").isin(shift_dates(0, 1))), affected_df
        )


def _join_fetches_to_ads(
    fetch_source_df: DataFrame, ad_source_df: DataFrame
) -> DataFrame:
    fetches_df = fetch_source_df.where("fetch_id IS NOT NULL").select(
        "link", "fetch_id", "fetched_at", "price_raw"
    )
    ads_df = ad_source_df.where("fetch_id IS NULL").select(
        "link", *_AD_ORDER, "price_raw"
    )
    return (
        as_of_join(fetches_df, ads_df, ["link"], "fetched_at", _AD_ORDER, "ad")
        .where(col("ad.fetched_at") >= col("fetched_at") - hours(MAX_FETCH_DELAY_HOURS))
        .selectExpr(
            "fetch_id",
            "link",
            "ad.scan_id",
            "ad.price_raw AS ad_price_raw",
            "price_raw AS detail_price_raw",
        )
    )
