"""Prefilter wide rows before a join's shuffle, using a broadcast Bloom filter of the other side's join keys.

All bits of a key lie in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007), and
the words are broadcast in pages, so testing a row takes one lookup. The filter uses two bytes per key, up to 32 MB.
The false positive rate is about 1 in 200 up to that cap and rises beyond it. There are no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from forecourt.functions.records import expand_struct

_PAGE_WORDS = 16
_KEYS_PER_PAGE = 64
_MOST_PAGES = 1 << 18
# The lowest 24 bits of a hash select four bits within a word, the next four select the word, and the rest the page.
_BIT_MASK_SQL = " | ".join(
    f"(1L << int((_hash >> {shift}) & 63))" for shift in range(0, 24, 6)
)
_WORD_INDEX_SQL = f"int((_hash >> 24) & {_PAGE_WORDS - 1})"


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`."""
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, most_pages: int = _MOST_PAGES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys_df` and definite non-matches, using the same filter for both.

    `key` must have the same type on both sides. As in a join, null keys in `keys_df` are ignored. `keys_df` is read
    twice, so it should be materialized.
    """
    page_idx = pmod(
        shiftright("_hash", 28), min(keys_df.count() // _KEYS_PER_PAGE + 1, most_pages)
    )
    hashes = _with_key_hash(keys_df.select(key).dropna(), key)
    bit_masks = hashes.withColumns(
        {
            "_page": page_idx,
            "_word": expr(_WORD_INDEX_SQL),
            "_mask": expr(_BIT_MASK_SQL),
        }
    )
    words_sql = ", ".join(
        f"bit_or(IF(_word = {word_idx}, _mask, 0L))" for word_idx in range(_PAGE_WORDS)
    )
    pages = broadcast(
        bit_masks.groupBy("_page").agg(expr(f"array({words_sql}) AS _words"))
    )
    might_contain = (page_idx == col("_page")) & expr(
        f"(({_BIT_MASK_SQL}) & ~_words[{_WORD_INDEX_SQL}]) = 0"
    )
    return tuple(
        _with_key_hash(df, key).join(pages, might_contain, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def _with_key_hash(df: DataFrame, key: str) -> DataFrame:
    return df.select("*", expand_struct(struct(xxhash64(key).alias("_hash"))))
