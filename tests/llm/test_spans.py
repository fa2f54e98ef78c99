"""Test byte-range extraction and removal against hand-computed results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, spark_partition_id

from forecourt.llm.spans import remove_spans, extract_excerpts
from tests.support import collect_dicts, collect_tuples

pytestmark = pytest.mark.concurrent


def make_digits_df(spark, n_texts: int, partitions: int = 2) -> DataFrame:
    return spark.range(n_texts, numPartitions=partitions).selectExpr(
        "id AS document", "binary('0123456789') AS bytes"
    )


def make_spans_df(spark, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(
        rows, "document bigint, spans array<struct<start: int, end: int>>, note string"
    )


def test_merges_overlapping_or_adjacent_spans_and_applies_them_to_duplicate_rows(spark):
    spans_df = make_spans_df(
        spark,
        (0, [(5, 7), (1, 3), (2, 4), (7, 8)], "some"),
        (1, [(0, 10)], "all"),
        (2, [], "none"),
    )
    results = collect_dicts(
        remove_spans(
            make_digits_df(spark, 4).union(make_digits_df(spark, 1)), spans_df
        ).orderBy("document")
    )
    assert [
        (row["kept"], row["note"], [tuple(span.values()) for span in row["removed"]])
        for row in results
    ] == [
        (b"0489", "some", [(1, 4), (5, 8)]),
        (b"0489", "some", [(1, 4), (5, 8)]),
        (b"", "all", [(0, 10)]),
        (b"0123456789", "none", []),
        (b"0123456789", None, []),
    ]
    assert {row["n_bytes"] for row in results} == {10}


def test_documents_without_spans_are_not_shuffled(spark):
    result_df = remove_spans(
        make_digits_df(spark, 300, partitions=3),
        make_spans_df(spark, (7, [(0, 1)], "cut")),
    )
    assignments = collect_tuples(
        result_df.select(spark_partition_id(), expr("document DIV 100"), isnull("note"))
    )
    assert len(assignments) == 300
    assert (
        len(
            {
                (partition, input_partition)
                for partition, input_partition, is_unchanged in assignments
                if is_unchanged
            }
        )
        == 3
    )


def test_extracts_each_excerpt_once_despite_duplicate_documents(spark):
    rows = [(0, 0, 2, "first"), (0, 1, 10, "second"), (2, 4, 4, "empty")]
    ranges_df = spark.createDataFrame(
        rows, "document bigint, start int, end int, name string"
    )
    excerpts_df = extract_excerpts(
        make_digits_df(spark, 3).union(make_digits_df(spark, 3)), ranges_df
    )
    assert collect_tuples(excerpts_df) == [
        ("empty", b""),
        ("first", b"01"),
        ("second", b"123456789"),
    ]
