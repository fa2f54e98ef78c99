"""Exact deduplication that resolves frequent texts with a broadcast join and the rest with a shuffle join.

Uses only built-in DataFrame functions, so no Python runs on the executors. Texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from forecourt.llm.documents import (
    WHITE_SPACE,
    apply_copy_counts,
    id_sort_fields,
    document_key,
    text,
)
from forecourt.llm.staging import stage

_SUMMARIES_PER_MERGE = 16


def find_exact_duplicates(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts form
    one group. `text_sha256` is the digest of that normalized text. The row with the most code points is kept, with
    ties broken by smallest id. Exactly one row per group is `kept`, even if rows are identical. At most `counters`
    canonical rows are broadcast.
    """
    columns = ("document.doc_id", "keep_id", "group_size", "kept")
    return _compute_dedup_decisions(docs, counters).select(
        *columns, lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept."""
    return apply_copy_counts(
        docs,
        _compute_dedup_decisions(docs, counters).selectExpr(
            "document", "int(kept) AS copies"
        ),
    )


def misra_gries(
    df: DataFrame, item_column: str, row_hash: Column, counters: int
) -> DataFrame:
    """Return up to `counters` heavy-hitter candidates, each with an approximate `count`.

    Counts are underestimated by at most `1 / (counters + 1)` of the total row count, so every item above that
    frequency is included. Rows are assigned to bounded blocks by `row_hash`, which must vary from row to row.
    Each block is summarized and the summaries are tree-merged using the same step: sum the counters, then subtract
    the (`counters` + 1)-th largest from all of them (Agarwal et al., "Mergeable Summaries").
    """
    n_blocks = df.count() // (counters * _SUMMARIES_PER_MERGE) + 1
    summary = df.select(
        pmod(row_hash, n_blocks).alias("block"), item_column, lit(1).alias("count")
    )
    count_window = Window.partitionBy("block").orderBy(desc("count"))
    block_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("count", counters + 1).over(block_window), lit(0))
    while True:
        totals = (
            summary.repartition("block")
            .groupBy("block", item_column)
            .agg(F.sum("count").alias("count"))
        )
        summary = totals.withColumn("count", col("count") - decrement).where(
            "count > 0"
        )
        if n_blocks == 1:
            return summary.drop("block")
        summary = summary.withColumn("block", expr(f"block DIV {_SUMMARIES_PER_MERGE}"))
        n_blocks = -(-n_blocks // _SUMMARIES_PER_MERGE)


def _compute_dedup_decisions(docs: DataFrame, counters: int) -> DataFrame:
    normalized_text = text()
    for character in WHITE_SPACE:
        normalized_text = replace(normalized_text, lit(character))
    # Row ids distinguish identical rows. They are stable once the table is staged.
    row_metadata = length(text()).alias("n_chars"), monotonically_increasing_id().alias(
        "row"
    )
    digests = stage(
        docs.select(
            unhex(sha2(normalized_text, 256)).alias("digest"),
            document_key(),
            *row_metadata,
        )
    )

    candidates = misra_gries(digests, "digest", xxhash64("row"), counters)
    verified = _select_canonical_documents(
        digests.join(broadcast(candidates), "digest", "left_semi")
    ).where("group_size > 1")
    heavy_hitters = broadcast(stage(verified))
    remaining = digests.join(heavy_hitters, "digest", "left_anti")
    # Staging the canonical rows makes them a plain join input, so Spark can split the join's skewed partitions.
    resolved = remaining.join(
        stage(_select_canonical_documents(remaining).where("group_size > 1")),
        "digest",
        "left",
    )
    return resolved.unionByName(digests.join(heavy_hitters, "digest")).selectExpr(
        "document",
        "digest",
        "IF(winner IS NULL, document.doc_id, winner.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(winner.row = row, true) AS kept",
    )


def _select_canonical_documents(digests: DataFrame) -> DataFrame:
    sort_key = struct(
        (-col("n_chars")).alias("shortness"), *id_sort_fields("document.doc_id"), "row"
    )
    return digests.groupBy("digest").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("winner")
    )
