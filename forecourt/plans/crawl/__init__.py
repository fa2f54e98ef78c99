"""Queries on landed pages, scanned ads and the crawl state."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.crawl import fetches, state
from forecourt.operators.picks import deduplicate
from forecourt.sources.inputs import Inputs


def _load_ads_and_state(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return Inputs(spark, folder).read("scanned_ads"), state_load(spark, folder)


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily fill rate of each detail page field. A sudden drop indicates a page layout change."""
    return fetches.compute_field_fill_rates(Inputs(spark, folder).read("detail_pages"))


def state_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved crawl state as the last known raw price per link."""
    return state.load_state(Inputs(spark, folder).read("listing_state"))


def state_silver_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find links where the crawl state and the silver table differ."""
    return state.find_state_drift(
        state_load(spark, folder), Inputs(spark, folder).read("silver_cars")
    )
