"""Parse numbers from scraped text. Unparseable text yields null regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

from forecourt.functions.text import BLANK

# The site's price format, e.g. "450.000.000 đ".
THOUSANDS_SEPARATOR = "."
CURRENCY_SUFFIX = " đ"

_NUMBER = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
_GROUPED_DIGITS = r"[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]{1,3}(?:,[0-9]{3})++"


def whole_number(text: Column | str, kind: str = "bigint") -> Column:
    """Parse an optionally signed integer. Any fractional part is truncated, so "45.000" parses as 45."""
    # A failing try_cast throws and catches an exception in the JVM, so check the format before casting.
    return when(
        regexp_like(text, lit(_NUMBER)), substring_index(text, ".", 1).try_cast(kind)
    )


def price_amount(text: Column | str, currency_suffix: str = CURRENCY_SUFFIX) -> Column:
    """Parse a price in the site's format as an integer."""
    return whole_number(
        replace(replace(text, lit(THOUSANDS_SEPARATOR)), lit(currency_suffix))
    )


def tolerant_number(text: Column | str, unit: str) -> Column:
    """Parse an unsigned integer, allowing dot or comma thousands separators and an optional `unit` suffix."""
    pattern = rf"\A{BLANK}*+({_GROUPED_DIGITS}){BLANK}*+(?:\Q{unit}\E)?{BLANK}*+\z"
    digits = translate(regexp_extract(text, pattern, 1), ".,", "")
    return nullif(digits, lit("")).try_cast("bigint")


def extract_digits(text: Column | str) -> Column:
    """Extract the ASCII digits, or null if there are none, so amounts can be compared across formats."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))
