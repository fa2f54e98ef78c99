"""Queries that fit and apply statistical or machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cleaning.listings import get_valid_listings
from forecourt.models import (
    depreciation,
    location_levels,
    price_cuts,
    price_index,
    segments,
    titles,
    valuation,
)
from forecourt.sources.inputs import Inputs


def _read_bronze_and_silver(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.read("bronze_listings"), inputs.read("silver_cars")


def depreciation_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the separate effects of age and mileage on each car model's price."""
    return depreciation.fit_depreciation(Inputs(spark, folder).read("silver_cars"))


def location_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each province's price level for comparable cars."""
    return location_levels.fit_location_levels(
        Inputs(spark, folder).read("silver_cars")
    )


def repeat_listing_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a weekly asking price index on listings that were crawled more than once."""
    return price_index.compute_repeat_listing_index(
        Inputs(spark, folder).read("bronze_listings")
    )


def learned_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cars into four buyer segments by price, age and mileage."""
    return segments.assign_segments(Inputs(spark, folder).read("silver_cars"))


def fair_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a fair price for each newly listed car using a model trained on the silver table."""
    bronze_df, cars_df = _read_bronze_and_silver(spark, folder)
    return valuation.estimate_fair_prices(get_valid_listings(bronze_df), cars_df)


def mileage_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each crawled car's typical mileage, to recover listings rejected for missing mileage."""
    return valuation.estimate_mileages(*_read_bronze_and_silver(spark, folder))


def model_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Predict brand and model from each title, to recover listings rejected for missing those fields."""
    return titles.predict_models_from_titles(*_read_bronze_and_silver(spark, folder))


def price_cut_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a price cut within two weeks for cars first listed in the last four weeks."""
    bronze_df, cars_df = _read_bronze_and_silver(spark, folder)
    return price_cuts.forecast_price_cuts(
        get_valid_listings(bronze_df), cars_df, price_cuts.holdout_cutoff(bronze_df)
    )
