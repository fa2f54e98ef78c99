"""Price analytics over the silver table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cleaning.repairs import normalize_spellings
from forecourt.cleaning.reposts import drop_reposts
from forecourt.marts import overview, trimming
from forecourt.schemas import MODEL_KEYS
from forecourt.sources.inputs import Inputs


def _read_cars(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("silver_cars")


def trimmed_market_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market prices after iteratively removing outliers such as deposits and typos."""
    return trimming.trim_market_outliers(_read_cars(spark, folder))


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard totals for every combination of province, brand and fuel, with all subtotals."""
    return overview.build_market_overview(_read_cars(spark, folder))


def price_bands_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price bands per model, per brand and overall."""
    return overview.compute_price_bands(_read_cars(spark, folder))
