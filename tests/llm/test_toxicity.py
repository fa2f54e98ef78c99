"""Test the toxicity factorization machine on held-out rows. The insults and group names are fictional."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.toxicity import TrainingConfig, fit_toxicity_model
from forecourt.llm.training import sample_labelled_documents
from forecourt.sources.literals import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.support import collect_dicts, read_table, sample_tables, collect_tuples

pytestmark = pytest.mark.concurrent

LABELS_SCHEMA = "doc_id bigint, toxic int"
EDGE_CASE_LABELS = [(1, 1), (6, 1), (6, 0), (9, 0), (None, 1), (4, None), (5, 7)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_learns_word_pairs_that_are_not_linearly_separable(spark):
    """Each adjective is toxic when paired with one group and non-toxic with the other."""
    rng = Random(1)
    toxic_pairs = {("grubby", "gnomes"), ("lanky", "elves")}
    pairs = [
        (word, group) for word in ("grubby", "lanky") for group in ("gnomes", "elves")
    ]
    mentions = [rng.choice([*pairs, *[()] * 4]) for _ in range(900)]
    docs_df = documents(
        spark,
        [
            (n, " ".join([generate_prose(n, 12), *mention]).title())
            for n, mention in enumerate(mentions)
        ],
    )
    labels_df = create_literal_df(
        spark,
        [(n, int(mention in toxic_pairs)) for n, mention in enumerate(mentions[:700])],
        LABELS_SCHEMA,
    )
    scores = dict(collect_tuples(fit_toxicity_model(docs_df, labels_df).score(docs_df)))
    assert all(
        (scores[n] >= 0.7) == (mentions[n] in toxic_pairs) for n in range(700, 900)
    )


def test_learns_word_pairs_when_word_frequencies_match_across_classes(spark):
    pairs = ["grubby elves", "grubby gnomes", "lanky gnomes", "lanky elves"]
    docs_df = documents(
        spark, [(n, f"{generate_prose(n, 12)} {pairs[n % 4]}") for n in range(1400)]
    )
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(1200)], LABELS_SCHEMA
    )
    scores = dict(collect_tuples(fit_toxicity_model(docs_df, labels_df).score(docs_df)))
    assert all((scores[n] >= 0.7) == n % 2 for n in range(1200, 1400))


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = sample_tables("sf0.1")
    rows = collect_dicts(queries.toxicity_scores(spark, data_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table(data_dir, "labels")
        if is_held_out(row["doc_id"])
    }
    clean_scores, toxic_scores = (
        np.array([row["score"] for row in rows if labels.get(row["doc_id"]) == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.75 and (clean_scores >= 0.7).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    labels = read_table(sample_folder, "labels")
    flipped_labels = [
        {**row, "toxic": int(not row["toxic"])} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_folder}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert collect_tuples(queries.toxicity_scores(spark, tmp_path)) == collect_tuples(
        queries.toxicity_scores(spark, sample_folder)
    )


@pytest.mark.parametrize("labels", [[], [(6, 0), (7, 0)], EDGE_CASE_LABELS])
def test_scores_every_edge_case_row_regardless_of_labels(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    model = fit_toxicity_model(
        docs_df,
        create_literal_df(spark, labels, LABELS_SCHEMA),
        training=TrainingConfig(least_evidence=1),
    )
    scores = collect_tuples(model.score(docs_df))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[1]
        == dict(scores)[2]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert collect_tuples(model.score(documents(spark, []))) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}") for n in range(500)]
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA
    )
    first_sample, second_sample = (
        collect_tuples(
            sample_labelled_documents(
                documents(spark, rows, n_partitions), labels_df, "toxic", 40
            )
        )
        for n_partitions in (1, 5)
    )
    assert len(first_sample) == 40 and first_sample == second_sample
