"""Parse raw text listings into typed columns and validate them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from forecourt.functions.numbers import price_amount, whole_number
from forecourt.functions.records import expand_struct
from forecourt.functions.text import plain_words, province
from forecourt.operators.picks import last_per_key
from forecourt.schemas import CAR_COLUMNS, RAW_FIELDS

# Valid price range in VND. Prices outside it are deposits or typos.
MIN_PRICE = 50_000_000
MAX_PRICE = 5_000_000_000

# Failure condition of each validation rule for typed rows. Reports list failures in this order.
RULES = {
    "location_null": "location IS NULL",
    "location_empty": "location = ''",
    "link_scheme": "link IS NULL OR NOT (startswith(link, 'http://') OR startswith(link, 'https://'))",
    "price_null": "price IS NULL",
    "price_range": f"price < {MIN_PRICE} OR price > {MAX_PRICE}",
    "brand_null": "brand IS NULL",
    "model_null": "model IS NULL",
    "year_null": "year IS NULL",
    "km_not_positive": "km_driven <= 0",
    "transmission_null": "transmission IS NULL",
    "fuel_type_null": "fuel_type IS NULL",
}


def fails_rule(rule: str) -> Column:
    """Return true if a typed row fails `rule`. The result is never null."""
    return expr(f"({RULES[rule]}) IS TRUE")


def is_valid(waived: Collection[str] = ()) -> Column:
    """Return true if a typed row passes every rule not listed in `waived`."""
    return expr(
        " AND ".join(
            f"({condition}) IS NOT TRUE"
            for rule, condition in RULES.items()
            if rule not in waived
        )
    )


def km_driven(mileage: Column | str) -> Column:
    """Parse mileage as an integer, defaulting to 0 if it is missing or unparseable."""
    return coalesce(whole_number(mileage), lit(0))


def typed_listings(raw: DataFrame) -> DataFrame:
    """Replace the 14 raw fields with the ten typed columns, preserving all rows and any other columns."""
    return normalize_titles(_parse_with_raw_titles(raw))


def get_valid_listings(raw: DataFrame, waived: Collection[str] = ()) -> DataFrame:
    """Return the typed rows that pass validation. This does not shuffle, so duplicates are preserved."""
    return normalize_titles(get_valid_listings_with_raw_titles(raw, waived))


def get_valid_listings_with_raw_titles(
    raw: DataFrame, waived: Collection[str] = ()
) -> DataFrame:
    """Return the same rows as `get_valid_listings`, without normalizing titles.

    Titles cost more to clean than all other fields combined. When deduplicating by link, deduplicate
    these rows first and then apply `normalize_titles` to the result.
    """
    return _parse_with_raw_titles(raw).where(is_valid(waived))


def normalize_titles(listings: DataFrame) -> DataFrame:
    """Strip symbols from titles and normalize their whitespace."""
    return listings.withColumn("title", plain_words("title"))


def clean_batches(raw: DataFrame) -> DataFrame:
    """Return one valid row per `batch_date` and link, keeping the last one saved so reruns are deterministic."""
    listings = get_valid_listings_with_raw_titles(raw).select(
        "batch_date", "row_id", *CAR_COLUMNS
    )
    return normalize_titles(
        last_per_key(listings, ["batch_date", "link"], ["row_id"]).drop("row_id")
    )


def _parse_with_raw_titles(raw: DataFrame) -> DataFrame:
    passthrough_columns = [column for column in raw.columns if column not in RAW_FIELDS]
    parsed = struct(
        price_amount("price_raw").alias("price"),
        km_driven("mileage").alias("km_driven"),
        whole_number("model_year", "int").alias("year"),
        province("address").alias("location"),
    )
    renamed = raw.withColumnsRenamed({"gearbox": "transmission", "fuel": "fuel_type"})
    return renamed.select("*", expand_struct(parsed)).select(
        *passthrough_columns, *CAR_COLUMNS
    )
