"""Tests for exact deduplication against the reference SQL, and for the Misra-Gries size and error bounds."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from forecourt.llm import queries
from forecourt.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from forecourt.llm.staging import stage
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import (
    assert_rows_equal,
    parametrize_sizes,
    get_physical_plan,
    get_shuffle_row_counts,
    collect_tuples,
)

pytestmark = pytest.mark.concurrent


def run_reference_sql(docs: DataFrame) -> list[dict]:
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        result = conn.sql(queries.load_sql("exact_duplicate_groups"))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def test_sample_matches_reference_sql(spark, sample_folder):
    duplicate_groups = queries.exact_duplicate_groups(spark, sample_folder)
    assert "Python" not in get_physical_plan(duplicate_groups)
    assert_rows_equal(
        duplicate_groups, run_reference_sql(queries.read_table(spark, sample_folder))
    )


@parametrize_sizes
@pytest.mark.parametrize("counters", [2, 4096])
def test_edge_cases_match_reference_sql_regardless_of_heavy_hitters(
    sessions, size, counters
):
    docs = documents(
        sessions[size],
        make_edge_case_rows()
        + [(100 + n, f"t{n % 2 * n % 7}" + " " * (n % 3)) for n in range(90)],
    )
    assert_rows_equal(find_exact_duplicates(docs, counters), run_reference_sql(docs))


def test_keeps_longest_text_then_lowest_id_and_deduplicates_identical_rows(spark):
    rows = [
        (3, "a b"),
        (2, "a\tb"),
        (1, "ab"),
        (None, "a\nb"),
        (4, "é"),
        (4, "é"),
        (5, None),
        (6, " "),
        (6, "a b"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (2, "a\tb"),
        (4, "é"),
        (6, " "),
        (6, "a b"),
    ]


def test_heavy_hitter_duplicates_are_not_shuffled(sessions):
    docs = documents(
        sessions["as_large"], [(n, "hot" if n % 3 else f"{n // 6}") for n in range(900)]
    )
    assert max(get_shuffle_row_counts(find_exact_duplicates(docs, counters=4))) <= 300


def test_retained_documents_are_not_shuffled(sessions):
    staged_df = stage(
        documents(sessions["as_large"], [(n, f"text {n % 880}") for n in range(900)])
    )
    deduplicated_df = drop_exact_duplicates(staged_df)
    assert max(get_shuffle_row_counts(deduplicated_df)) <= 25
    assert collect_tuples(deduplicated_df, "doc_id") == [(n,) for n in range(880)]


def test_misra_gries_respects_size_and_error_bounds(spark):
    df = spark.range(6_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, IF(id % 4 = 0, -2, id)) AS item"
    )
    summary = dict(collect_tuples(misra_gries(df, "item", xxhash64("id"), 7)))
    exact_counts = Counter(dict(collect_tuples(df)).values())
    assert len(summary) <= 7
    assert all(
        count - 6_000 / 8 <= summary.get(item, 0) <= count
        for item, count in exact_counts.items()
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(find_exact_duplicates(documents(spark, []))) == []
