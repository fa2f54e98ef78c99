"""Factories that pair each streaming job with its input stream. `folder` holds the job's checkpoint and tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.crawl.state import load_state
from forecourt.operators.sizing import repartition_across_cores
from forecourt.sources.inputs import Inputs
from forecourt.streaming.base import StreamJob
from forecourt.streaming.files import FileIngestionJob
from forecourt.streaming.listings import ContinuousMergeJob, DealAlertsJob
from forecourt.streaming.page_pairs import AdDetailMatchJob, extract_page_prices
from forecourt.streaming.price_changes import PriceChangesJob
from forecourt.streaming.scans import DailyWorklistJob, ScanActivityJob
from forecourt.streaming.spells import ListingSpells

JobWithStream = tuple[StreamJob, DataFrame]
Feed = Callable[[Inputs, str], JobWithStream]


def _read_crawl_state(inputs: Inputs) -> DataFrame:
    return load_state(inputs.read("listing_state"))


def file_intake(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that ingests landed CSV files into the raw history table."""
    return FileIngestionJob(inputs.spark, folder), inputs.stream("bronze_files")


def silver_merge(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that merges crawled listings into a copy of the silver table."""
    return ContinuousMergeJob(
        inputs.spark, folder, inputs.read("silver_cars")
    ), inputs.stream("bronze_listings")


def deal_alerts(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that compares crawled listings with the silver table's median market prices."""
    return DealAlertsJob(
        inputs.spark, folder, inputs.read("silver_cars")
    ), inputs.stream("bronze_listings")


def daily_worklist(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that queues links from scanned ads for fetching."""
    return DailyWorklistJob(
        inputs.spark, folder, _read_crawl_state(inputs)
    ), inputs.stream("scanned_ads")


def scan_activity(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that counts scanned ads per time window."""
    return ScanActivityJob(
        inputs.spark, folder, _read_crawl_state(inputs)
    ), inputs.stream("scanned_ads")


def price_changes(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that derives price change events from scanned ads."""
    return PriceChangesJob(
        inputs.spark, folder, _read_crawl_state(inputs)
    ), inputs.stream("scanned_ads")


def listing_spells(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that sessionizes scanned ads into each listing's active periods on the site."""
    return ListingSpells(inputs.spark, folder), inputs.stream("scanned_ads")


def ad_detail_match(inputs: Inputs, folder: str) -> JobWithStream:
    """Build the feed that matches ads on listing pages to detail page fetches."""
    tables = ("listing_pages", "detail_pages")
    page_streams = (
        repartition_across_cores(inputs.stream(table), sized_like=inputs.read(table))
        for table in tables
    )
    return AdDetailMatchJob(inputs.spark, folder), extract_page_prices(*page_streams)


FEEDS: dict[str, Feed] = {
    feed.__name__: feed
    for feed in (
        file_intake,
        silver_merge,
        deal_alerts,
        daily_worklist,
        scan_activity,
        price_changes,
        listing_spells,
        ad_detail_match,
    )
}
