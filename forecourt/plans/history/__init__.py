"""Queries on how listings change across batches and over time."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cleaning.listings import get_valid_listings
from forecourt.history import prices, sightings
from forecourt.sources.inputs import Inputs


def _load_valid_listings(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_listings(Inputs(spark, folder).read("bronze_listings"))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each listing's price history as versions with validity intervals (SCD Type 2)."""
    return prices.build_price_versions(Inputs(spark, folder).read("bronze_listings"))


def price_cuts_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the frequency and size of price cuts for each model."""
    return prices.summarize_price_cuts_by_model(
        Inputs(spark, folder).read("bronze_listings")
    )


def ad_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each ad to the price known at scan time, to show how stale the data is."""
    inputs = Inputs(spark, folder)
    return prices.join_prices_as_of(
        inputs.read("scanned_ads"),
        inputs.read("bronze_listings"),
        inputs.read("silver_cars"),
    )


def weekly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly median asking price and its change for each model and year."""
    return prices.compute_weekly_trend(Inputs(spark, folder).read("bronze_listings"))


def rolling_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate 28-day rolling median price for each model."""
    return prices.compute_rolling_medians(Inputs(spark, folder).read("bronze_listings"))


def active_listings_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of active listings."""
    return sightings.estimate_active_listings(Inputs(spark, folder).read("scanned_ads"))


def promoted_ads_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find ads that make up at least 1% of a day's search results and therefore distort scan counts."""
    return sightings.find_promoted_ads(Inputs(spark, folder).read("scanned_ads"))
