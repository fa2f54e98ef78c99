"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import sample_tables, collect_tuples

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, rows):
    docs_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, sample_tables("sf0.001")
    )
    if name == corpus_pipeline.STAGES[-1][0]:
        assert Counter(
            collect_tuples(result_df.where("piece = 0"), "doc_id")
        ) == Counter(row[:1] for row in rows)
    else:
        output_rows = collect_tuples(result_df)
        assert (
            result_df.columns == docs_df.columns
            and set(output_rows) <= set(collect_tuples(docs_df))
            and bool(output_rows) == bool(rows)
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [(n, generate_prose(n, 100), "ab"[n % 2]) for n in range(40)]
    low_quality = [
        (100, "too short", "a"),
        (101, " | ".join(split_words(generate_prose(101, 100))), "a"),
    ]
    duplicates = [(102, clean[0][1], "a"), (103, clean[1][1].replace("a", "A", 1), "b")]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in clean + low_quality + duplicates],
        SCHEMA,
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [2, 3, 101], "quality": [1, 1, 0]}),
        tmp_path / "labels.parquet",
    )
    packed_counts = Counter(
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    )
    assert packed_counts == {(n,): 2 if source == "a" else 1 for n, _, source in clean}
