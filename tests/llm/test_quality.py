"""Test quality metrics against plain Python, the CRF against brute force, and predictions against held-out labels."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.line_crf import LineCrf
from forecourt.llm.quality import (
    DEFAULT_LINE_MODEL,
    assess_quality,
    fit_line_model,
    drop_low_quality,
)
from forecourt.sources.literals import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, split_words
from tests.support import collect_dicts, read_table, collect_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_nav_bar(seed: int, n_words: int) -> str:
    """Generate a synthetic navigation bar of pipe-separated words."""
    return " | ".join(split_words(generate_prose(seed, n_words)))


def score_label_sequences(model: LineCrf, features: np.ndarray) -> dict[tuple, float]:
    return {
        labels: features @ model.weights @ labels
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    chain_scores = [
        score_label_sequences(model, features[start:end])
        for start, end in pairwise([0, 1, 5, 12])
    ]
    best_labels = [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]
    assert model.decode(features, np.array([0, 1, 1, 5, 12])).tolist() == best_labels
    path_weights = np.exp(list(chain_scores[2].values()))
    content_probs, transition_counts = model.marginals(features[5:, None])
    assert content_probs[:, 0] == pytest.approx(
        np.average(list(chain_scores[2]), 0, path_weights)
    )
    assert transition_counts[0, 1] == pytest.approx(
        np.average(
            [[*pairwise(path)].count((0, 1)) for path in chain_scores[2]],
            0,
            path_weights,
        )
    )


@pytest.mark.concurrent
def test_counts_match_reference_on_edge_cases(spark):
    repetition_cases = [
        "a b\na b\n a b\na b\r\n\n\n \n \na b",
        "x y z x y z q",
        "x y",
        "z x y z",
        "seventeen-letters " * 3,
    ]
    boundary_cases = [
        generate_prose(1, 49),
        generate_prose(1, 50),
        f"{generate_prose(2, 30)} {'r ' * 30}",
        f"{generate_prose(2, 30)} {'r ' * 31}",
    ]
    rows = make_edge_case_rows() + list(
        enumerate(repetition_cases + boundary_cases, 100)
    )
    quality_df = assess_quality(documents(spark, rows), DEFAULT_LINE_MODEL)
    assert Counter(collect_tuples(quality_df, *COUNT_COLUMNS)) == Counter(
        expected_counts(*row[:2]) for row in rows
    )
    assert (
        collect_tuples(quality_df.where("base_failed AND kept"))
        == collect_tuples(assess_quality(documents(spark, []), DEFAULT_LINE_MODEL))
        == []
    )


@pytest.mark.concurrent
def test_counts_match_reference_on_sample_data(spark, sample_folder):
    expected = sorted(
        expected_counts(row["doc_id"], row["text"])
        for row in read_table(sample_folder, "documents")
    )
    assert (
        collect_tuples(queries.quality_verdicts(spark, sample_folder), *COUNT_COLUMNS)
        == expected
    )


@pytest.mark.concurrent
def test_predicts_held_out_labels_and_filters_by_content_ratio(spark, sample_folder):
    docs_df, labels_df = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    predictions = collect_dicts(
        assess_quality(docs_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    assert np.mean([row["kept"] == (row["quality"] == 1) for row in predictions]) > 0.98

    pages_df = documents(
        spark,
        [
            (
                n,
                f"{generate_nav_bar(1, n)}\n\n{generate_prose(2, 80)}\n{generate_nav_bar(3, n)}",
            )
            for n in (8, 40)
        ],
    )
    page_results = collect_tuples(
        assess_quality(pages_df, model), "doc_id", "boilerplate_lines", "kept"
    )
    assert page_results == [(8, [0, 4], True), (40, [0, 4], False)]
    assert collect_tuples(drop_low_quality(pages_df, model)) == collect_tuples(
        pages_df.where("doc_id = 8")
    )


@pytest.mark.concurrent
def test_learns_headers_and_footers_and_line_limit_does_not_truncate_documents(spark):
    bodies = [generate_prose(n, 240, line_words=20) for n in range(40)]
    rows = [
        (
            n,
            (
                f"{generate_nav_bar(n, 9)}\n{body}\n{generate_nav_bar(-n, 9)}"
                if n % 4
                else body
            ),
        )
        for n, body in enumerate(bodies)
    ]
    docs_df = documents(spark, rows)
    labels_df = create_literal_df(
        spark, [(n, int(n % 4 == 0)) for n in range(40)], "doc_id bigint, quality int"
    )
    actual = collect_tuples(
        assess_quality(docs_df, fit_line_model(docs_df, labels_df)),
        "doc_id",
        "boilerplate_lines",
    )
    assert actual == [(n, [0, 13] if n % 4 else []) for n in range(40)]
    assert fit_line_model(docs_df, labels_df, most_lines=12) is DEFAULT_LINE_MODEL


@pytest.mark.concurrent
@pytest.mark.parametrize("labels", [[], [(6, 1), (7, None), (None, 0), (1, 0)]])
def test_falls_back_to_default_model_when_a_class_is_missing(spark, labels):
    labels_df = create_literal_df(spark, labels, "doc_id bigint, quality int")
    assert (
        fit_line_model(documents(spark, make_edge_case_rows()), labels_df)
        is DEFAULT_LINE_MODEL
    )
