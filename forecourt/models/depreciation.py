"""Depreciation per car model, estimated by least-squares regression of log price on age and mileage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.marts.budgets import CURRENT_YEAR
from forecourt.models.plausible import MAX_KM, has_plausible_year
from forecourt.schemas import MODEL_KEYS

MIN_SAMPLE_SIZE = 30
# Age and mileage are treated as collinear if their squared correlation is 1 to within rounding error.
_ROUNDING_TOLERANCE = 1e-15


def fit_depreciation(cars: DataFrame, min_listings: int = MIN_SAMPLE_SIZE) -> DataFrame:
    """Estimate each model's price when new and its value retention per year and per 10,000 km.

    A single aggregation computes the moments, and both coefficients are solved in closed form. The moments
    of age and mileage are exact, so singular fits are detected and yield null estimates.
    """

    def covariance_sql(a: str, b: str) -> str:
        sum_ab, sum_a, sum_b = (
            f"sum(CAST({term} AS DECIMAL(28, 0)))" for term in (f"{a} * {b}", a, b)
        )
        return f"double(count(*) * {sum_ab} - {sum_a} * {sum_b}) / count(*) / count(*)"

    moments = {
        "listings": "count(*)",
        "age_age": covariance_sql("age", "age"),
        "km_km": covariance_sql("km", "km"),
        "age_km": covariance_sql("age", "km"),
        "age_price": "covar_pop(age, log_price)",
        "km_price": "covar_pop(km, log_price)",
        "mean_age": "avg(age)",
        "mean_km": "avg(km)",
        "mean_price": "avg(log_price)",
    }
    determinant = "(age_age * km_km - age_km * age_km)"
    return (
        cars.where(has_plausible_year() & (col("km_driven") <= MAX_KM))
        .selectExpr(
            *MODEL_KEYS,
            f"{CURRENT_YEAR} - year AS age",
            "km_driven AS km",
            "ln(price) AS log_price",
        )
        .groupBy(*MODEL_KEYS)
        .agg(*(expr(moment).alias(name) for name, moment in moments.items()))
        .where(col("listings") >= min_listings)
        .selectExpr(
            "*",
            f"IF({determinant} > {_ROUNDING_TOLERANCE} * age_age * km_km, {determinant}, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(km_km * age_price - age_km * km_price) / determinant AS per_year",
            "(age_age * km_price - age_km * age_price) / determinant AS per_km",
        )
        .selectExpr(
            *MODEL_KEYS,
            "listings",
            "exp(mean_price - per_year * mean_age - per_km * mean_km) AS new_price",
            "exp(per_year) AS retention_per_year",
            "exp(per_km * 10000) AS retention_per_10000_km",
        )
    )
