"""Plausible year and mileage ranges. Outliers are treated as typos: kept in the marts but excluded from training."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from forecourt.marts.budgets import CURRENT_YEAR

MIN_YEAR = 1980
MIN_KM = 1_000
MAX_KM = 1_000_000


def has_plausible_year() -> Column:
    """True if the model year is between MIN_YEAR and CURRENT_YEAR, inclusive."""
    return col("year").between(MIN_YEAR, CURRENT_YEAR)


def has_plausible_km() -> Column:
    """True if the mileage is between MIN_KM and MAX_KM, inclusive."""
    return col("km_driven").between(MIN_KM, MAX_KM)
