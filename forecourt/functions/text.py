"""Text expressions for titles, addresses and names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring_index,
    trim,
)

# ASCII whitespace and the non-breaking space.
BLANK = r"[\s\u00a0]"

_SYMBOL = r"[^\p{L}\p{N}\s]"
# Matches any whitespace run except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_SPACING = r"\s(?:\s+|(?<! ))"


def plain_words(text: Column | str) -> Column:
    """Keep only letters and numbers, with single spaces between words.

    Combining marks and non-breaking spaces are also removed, so decomposed text loses its accents.
    """
    return trim(
        regexp_replace(regexp_replace(text, _SYMBOL, ""), _IRREGULAR_SPACING, " ")
    )


def province(address: Column | str) -> Column:
    """Extract the last comma-separated part of an address."""
    return trim(substring_index(address, ",", -1))


def has_text(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty."""
    return coalesce(octet_length(text) > 0, lit(False))


def _composed(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
        pa.string(),
    )


def folded(text: Column | str) -> Column:
    """Normalize case, whitespace and Unicode composition (NFC) so that spelling variants compare equal.

    Spark has no built-in Unicode normalization, so this uses a Python UDF. Apply it to distinct values.
    """
    nfc_text = arrow_udf(_composed, "string")(text)
    return trim(regexp_replace(lower(nfc_text), f"{BLANK}+", " "))
