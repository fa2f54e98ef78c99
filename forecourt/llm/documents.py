"""Helpers for reading document columns, building document keys and applying per-document decisions to a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from forecourt.llm.staging import stage
from forecourt.operators.bloom import split_by_bloom_filter
from forecourt.operators.sizing import is_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text().cast("binary")


def document_key(*extra_columns: str) -> Column:
    """Build a non-null join key from the document id and a hash of the text and `extra_columns`."""
    return struct(doc_id(), xxhash64(text(), *extra_columns).alias("content")).alias(
        "document"
    )


def id_sort_fields(doc_id_column: str) -> list[Column]:
    """Return struct fields that sort by id ascending, nulls last."""
    return [isnull(doc_id_column).alias("no_id"), col(doc_id_column).alias("doc_id")]


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match the materialized `lookup_df` on `document` and rows that cannot.

    A small lookup table is broadcast, so all rows can be joined without a shuffle. Otherwise a Bloom filter keeps
    most texts out of the shuffle, at the cost of a second scan. The filter becomes less selective as `lookup_df`
    grows beyond 100 million rows.
    """
    return (
        (df, df.limit(0))
        if is_small(lookup_df)
        else split_by_bloom_filter(df, lookup_df, "document")
    )


def apply_copy_counts(
    docs: DataFrame, copy_counts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Drop, keep or replicate each row of `docs` according to its copy count.

    `copy_counts` has one row per row of `docs`, with its `document_key(*extra_columns)` and number of `copies`.
    Only counts that change the output are joined, and only to rows that may match them.
    """
    totals = copy_counts.groupBy("document").agg(
        count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    changes = stage(totals.where("rows != copies"))
    candidates, unchanged = split_join_candidates(
        docs.select(document_key(*extra_columns), struct("*").alias("row")), changes
    )
    joined = candidates.join(changes, "document", "left")
    selected = joined.where("rows IS NULL OR rows = 1")
    is_retained_duplicate = "rows > 1 AND copies > 0"
    if not changes.where(is_retained_duplicate).isEmpty():
        selected = selected.unionByName(
            joined.where(is_retained_duplicate).dropDuplicates(["document"])
        )
    replicated = selected.selectExpr(
        "row", "explode(array_repeat(0, int(coalesce(copies, 1))))"
    )
    return replicated.select("row").union(unchanged.select("row")).select("row.*")
