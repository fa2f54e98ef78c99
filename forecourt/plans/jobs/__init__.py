"""Batch jobs exposed as queries. Each runs in a new lake on copies of the stored tables and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.crawl.state import load_state
from forecourt.jobs import backfill, handover, upkeep
from forecourt.jobs.lake import Lake
from forecourt.sources.database import Database
from forecourt.sources.inputs import Inputs
from forecourt.sources.literals import create_literal_df
from forecourt.workspace import new_temp_path

_RUN_ID = "trial"


def _create_lake(
    inputs: Inputs, *, with_state: bool = False, with_cars: bool = False
) -> Lake:
    state_df = load_state(inputs.read("listing_state")) if with_state else None
    cars_df = inputs.read("silver_cars") if with_cars else None
    return Lake(
        inputs.spark, new_temp_path(inputs.spark, "lake"), cars=cars_df, state=state_df
    )


def _get_database(spark: SparkSession) -> Database:
    return Database.from_session(spark) or Database.embedded(
        spark, new_temp_path(spark, "database")
    )


def _read_pages(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read("listing_pages"), inputs.read("detail_pages")


def links_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue and return the links whose detail pages need to be fetched."""
    inputs = Inputs(spark, folder)
    return handover.enqueue_links(
        _create_lake(inputs, with_state=True), inputs.read("listing_pages")
    )


def silver_attribute_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill origin, condition, body type and seats from bronze and return the updated silver table."""
    inputs = Inputs(spark, folder)
    return backfill.backfill(
        _create_lake(inputs, with_cars=True), inputs.read("bronze_listings")
    )


def bronze_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw listings as CSV files partitioned by day, then read them back."""
    inputs = Inputs(spark, folder)
    return upkeep.export_batches(_create_lake(inputs), inputs.read("bronze_listings"))


def state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the crawled batches into the crawl state and return it with each link's outcome."""
    inputs = Inputs(spark, folder)
    return upkeep.update_crawl_state(
        _create_lake(inputs, with_state=True), inputs.read("bronze_listings"), _RUN_ID
    )


def state_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the updated crawl state in the crawler's CSV format, then read it back."""
    inputs = Inputs(spark, folder)
    lake = _create_lake(inputs, with_state=True)
    upkeep.update_crawl_state(lake, inputs.read("bronze_listings"), _RUN_ID)
    return handover.export_state(lake)


def detail_fetch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable detail fetches and return them with failure reasons and whether a retry succeeded."""
    inputs = Inputs(spark, folder)
    return upkeep.quarantine_fetches(_create_lake(inputs), inputs.read("detail_pages"))


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw rows into accepted and quarantined sets and return the quarantined rows with all failed rules."""
    inputs = Inputs(spark, folder)
    rejected_df = upkeep.quarantine_rejects(
        _create_lake(inputs), inputs.read("bronze_listings")
    )
    diagnostic_cols = ("link", "price_raw", "mileage", "model_year", "address")
    return rejected_df.select("row_id", "batch_date", *diagnostic_cols, "failed_rules")


def listing_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return each stored listing's availability: active, gone or never seen in the crawl sweeps."""
    inputs = Inputs(spark, folder)
    status_df = upkeep.record_availability(
        _create_lake(inputs), inputs.read("silver_cars"), inputs.read("scanned_ads")
    )
    return status_df.select("link", "availability", "last_seen_at", "scans")


def market_baseline_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the market medians for the batch backlog and return the markets affected by each batch."""
    inputs = Inputs(spark, folder)
    return upkeep.refresh_baseline(
        _create_lake(inputs), inputs.read("silver_cars"), inputs.read("bronze_listings")
    )
