"""Queries that parse, validate and audit raw listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cleaning import audits, listings, repairs, reposts
from forecourt.operators.picks import deduplicate
from forecourt.schemas import CAR_COLUMNS, RAW_FIELDS
from forecourt.sources.inputs import Inputs


def bronze_file_guards(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landed file is merged or skipped, and why."""
    return audits.audit_landed_files(Inputs(spark, folder).read("bronze_files"))


def parse_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw rows into the ten typed columns and deduplicate them, keeping invalid rows."""
    bronze_df = (
        Inputs(spark, folder).read("bronze_listings").select("row_id", *RAW_FIELDS)
    )
    # Parse before deduplicating: typed rows are narrower than raw ones and cheaper to shuffle.
    return deduplicate(listings.typed_listings(bronze_df), ["row_id"])


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw batch, drop invalid rows and deduplicate by link."""
    return listings.clean_batches(Inputs(spark, folder).read("bronze_listings"))


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows per batch and validation rule."""
    return audits.build_rejection_report(Inputs(spark, folder).read("bronze_listings"))


def batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find links duplicated within a batch and report whether their rows conflict."""
    return audits.find_key_conflicts(Inputs(spark, folder).read("bronze_listings"))


def recover_misread_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices and mileages lost or misparsed because of separators, units or non-breaking spaces."""
    return repairs.find_misparsed_numbers(Inputs(spark, folder).read("bronze_listings"))


def rescued_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Recover rejected rows that become valid when numeric parsing allows separators and units."""
    recovered_df = repairs.recover_rejected_rows(
        Inputs(spark, folder).read("bronze_listings")
    )
    return recovered_df.select("row_id", "failed_rules", *CAR_COLUMNS)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find brand, model and province spelling variants that split a market, with their canonical spelling."""
    return repairs.find_spelling_variants(Inputs(spark, folder).read("silver_cars"))


def repost_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listings of the same car posted under different links."""
    return reposts.cluster_reposts(Inputs(spark, folder).read("silver_cars"))
