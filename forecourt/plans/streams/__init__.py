"""Streaming jobs exposed as queries. Each processes the available input in a new folder and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.inputs import Inputs
from forecourt.streaming import feeds
from forecourt.workspace import new_temp_path


def _run_stream_job(feed: feeds.Feed, spark: SparkSession, folder: str) -> DataFrame:
    job, stream = feed(Inputs(spark, folder), new_temp_path(spark, "stream"))
    return job.catch_up(stream)


def stream_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each landed CSV file into the bronze table exactly once and return the table's size per day."""
    return _run_stream_job(feeds.file_intake, spark, folder)


def stream_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and merge crawled rows as they arrive and return the silver table."""
    return _run_stream_job(feeds.silver_merge, spark, folder)


def stream_deal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per link and price when a crawled car is at least 15% below its market price."""
    return _run_stream_job(feeds.deal_alerts, spark, folder)


def stream_daily_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue each new or repriced link once per day, deduplicating across scans."""
    return _run_stream_job(feeds.daily_worklist, spark, folder)


def stream_scan_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, repriced, unchanged and linkless ads in sliding ten-minute windows."""
    return _run_stream_job(feeds.scan_activity, spark, folder)


def stream_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an event for each ad whose price has changed since its link was last seen."""
    return _run_stream_job(feeds.price_changes, spark, folder)


def stream_listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the intervals during which each listing is active on the site."""
    return _run_stream_job(feeds.listing_spells, spark, folder)


def stream_ad_detail_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each detail fetch to the ad that triggered it and flag whether their prices match."""
    return _run_stream_job(feeds.ad_detail_match, spark, folder)
