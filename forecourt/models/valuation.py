"""Fair price and mileage models trained on the clean table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    rint,
    trim,
    when,
)

from forecourt.cleaning.listings import get_valid_listings
from forecourt.marts.budgets import CURRENT_YEAR
from forecourt.models.log_linear import LogLinearModel
from forecourt.models.plausible import MIN_YEAR, has_plausible_km, has_plausible_year
from forecourt.operators.picks import first_per_key
from forecourt.schemas import CRAWL_ORDER, MARKET_KEYS

# Fallback predictions, used only when the clean table has no training data.
_DEFAULT_PRICE = 500_000_000
_DEFAULT_KM = 60_000
# Used to impute an implausible year or mileage.
_TYPICAL_AGE = 5
_TYPICAL_KM_PER_YEAR = 12_000
# Age is capped because older cars are too rare to model separately.
_MAX_AGE = 22
# Deviation from typical mileage is bucketed at this width, up to this many buckets in either direction.
_MILEAGE_BUCKET_KM = 15_000
_MAX_MILEAGE_BUCKET = 10


def _normalized_name(*columns: str) -> Column:
    return concat_ws("|", *(lower(trim(column)) for column in columns))


def _age() -> Column:
    age = lit(CURRENT_YEAR) - least("year", lit(CURRENT_YEAR))
    return when(col("year") >= MIN_YEAR, least(age, lit(_MAX_AGE))).otherwise(
        _TYPICAL_AGE
    )


def _excess_mileage_bucket() -> Column:
    bucket = rint(
        (col("km_driven") - (_age() + 1) * _TYPICAL_KM_PER_YEAR) / _MILEAGE_BUCKET_KM
    ).cast("int")
    return when(
        has_plausible_km(),
        greatest(least(bucket, lit(_MAX_MILEAGE_BUCKET)), lit(-_MAX_MILEAGE_BUCKET)),
    ).otherwise(0)


def _shared_features() -> dict[str, Column]:
    passthrough = {
        column: col(column) for column in ("location", "transmission", "fuel_type")
    }
    return {
        "brand": _normalized_name("brand"),
        "model": _normalized_name("brand", "model"),
        "age": _age(),
        **passthrough,
    }


def fit_price_model(cars: DataFrame) -> LogLinearModel:
    """Fit a model that predicts price from all other car attributes except the title."""
    features = {**_shared_features(), "extra_use": _excess_mileage_bucket()}
    return LogLinearModel.fit(
        cars.where(has_plausible_year()), features, "price", _DEFAULT_PRICE
    )


def fit_mileage_model(cars: DataFrame) -> LogLinearModel:
    """Fit a model that predicts mileage from age, brand, model, transmission, fuel type and province."""
    examples = cars.where(has_plausible_year() & has_plausible_km())
    return LogLinearModel.fit(examples, _shared_features(), "km_driven", _DEFAULT_KM)


def get_new_listings(listings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the first valid row for each link that is not in the clean table, without the title column."""
    projected = listings.select(
        "link", *CRAWL_ORDER, "price", "km_driven", "location", *MARKET_KEYS
    )
    return first_per_key(projected, ["link"], CRAWL_ORDER).join(
        cars, "link", "left_anti"
    )


def estimate_fair_prices(listings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the asking `price` and `fair_price` of each new listing, even if its market is too sparse for a median."""
    return (
        fit_price_model(cars)
        .predict(get_new_listings(listings, cars), "fair_price")
        .select("link", "price", "fair_price")
    )


def estimate_mileages(raw: DataFrame, cars: DataFrame) -> DataFrame:
    """Return `stated_km` (nullable) and `estimated_km` for each raw row that passes all non-mileage validation."""
    listings = get_valid_listings(raw, waived={"km_not_positive"})
    deduplicated = listings.select(
        "row_id", "km_driven", "location", *MARKET_KEYS
    ).distinct()
    predictions = fit_mileage_model(cars).predict(deduplicated, "estimated_km")
    return predictions.selectExpr(
        "row_id", "IF(km_driven > 0, km_driven, NULL) AS stated_km", "estimated_km"
    )
