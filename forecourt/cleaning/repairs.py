"""Detect and repair misparsed numbers and spelling variants that standard cleaning does not handle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    first,
    inline,
    lit,
    struct,
)

from forecourt.cleaning.audits import get_rejected_rows
from forecourt.cleaning.listings import km_driven, get_valid_listings
from forecourt.functions.numbers import price_amount, tolerant_number
from forecourt.functions.text import folded
from forecourt.operators.skew import skew_safe_join
from forecourt.workspace import materialize

# Maps each raw numeric field to its strict parser and the unit suffix that sellers use.
_NUMERIC_FIELDS = {"price_raw": (price_amount, "đ"), "mileage": (km_driven, "km")}
_NAME_FIELDS = ("brand", "model", "location")


def find_misparsed_numbers(raw: DataFrame) -> DataFrame:
    """Find prices and mileages where lenient and strict parsing disagree, such as "45.000" km."""
    parse_results = (
        struct(
            lit(field).alias("field"),
            col(field).alias("raw_text"),
            strict_parser(field).alias("strict_value"),
            tolerant_number(field, unit).alias("tolerant_value"),
        )
        for field, (strict_parser, unit) in _NUMERIC_FIELDS.items()
    )
    return (
        raw.select("row_id", inline(array(*parse_results)))
        .where(
            "tolerant_value IS NOT NULL AND tolerant_value IS DISTINCT FROM strict_value"
        )
        .distinct()
    )


def normalize_numbers(raw: DataFrame) -> DataFrame:
    """Rewrite prices and mileages as plain digits where lenient parsing succeeds, so cleaning preserves them."""
    parsed_values = {
        field: tolerant_number(field, unit)
        for field, (_, unit) in _NUMERIC_FIELDS.items()
    }
    return raw.withColumns(
        {
            field: coalesce(number.cast("string"), field)
            for field, number in parsed_values.items()
        }
    )


def recover_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return distinct rejected rows that `normalize_numbers` makes valid, typed and with their original `failed_rules`."""
    return get_valid_listings(normalize_numbers(get_rejected_rows(raw)))


def find_spelling_variants(
    cars: DataFrame, fields: Sequence[str] = _NAME_FIELDS
) -> DataFrame:
    """Map names that differ only in case, whitespace or Unicode form to their most frequent spelling."""
    spelling_counts = (
        cars.unpivot([], list(fields), "field", "spelling")
        .groupBy("field", "spelling")
        .agg(count("*").alias("listings"))
        .withColumn("name", folded("spelling"))
    )
    name_window = (
        Window.partitionBy("field", "name")
        .orderBy(desc("listings"), "spelling")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spelling_counts.withColumns(
            {
                "preferred": first("spelling").over(name_window),
                "ways": count("*").over(name_window),
            }
        )
        .where("ways > 1")
        .select("field", "spelling", "listings", "preferred")
    )


def normalize_spellings(
    df: DataFrame, cars: DataFrame, fields: Sequence[str] = _NAME_FIELDS
) -> DataFrame:
    """Replace the names in the `fields` of `df` with their most frequent spelling in `cars`."""
    variants = materialize(
        find_spelling_variants(cars, fields).where("spelling != preferred")
    )
    for field in fields:
        lookup = variants.where(col("field") == field).select(
            col("spelling").alias(field), "preferred"
        )
        df = (
            skew_safe_join(df, lookup, [field])
            .withColumn(field, coalesce("preferred", field))
            .select(df.columns)
        )
    return df
