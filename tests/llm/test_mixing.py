"""Tests for data mixing: targets match an iterative reference, and the schedule follows the van der Corput sequence."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from forecourt.llm import queries
from forecourt.llm.mixing import DataMix, MixConfig
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import collect_dicts, get_physical_plan, read_table, collect_tuples

pytestmark = pytest.mark.concurrent

SMALL_BLOCK_RECIPE = MixConfig((3, 1, 2), share=1.5, epochs=2, block_words=16)


def make_skewed_rows() -> list[tuple]:
    rng = Random(1)
    sources = ["hot"] * 9 + ["a", "B", "é", "😀", "￿", "", None]
    return [(n, "w " * rng.randrange(40), rng.choice(sources)) for n in range(300)] + [
        (300, "", "silent")
    ]


def sort_sources(sources) -> list:
    return sorted(sources, key=lambda source: (source is None, source or ""))


def expected_targets(rows: list[tuple], recipe: MixConfig) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = (
        recipe.weights
        if isinstance(recipe.weights, dict)
        else dict(zip(sort_sources(sizes), cycle(recipe.weights)))
    )
    targets, budget = dict.fromkeys(sizes, 0.0), recipe.share * sizes.total()
    uncapped = {source for source in sizes if source in weights}
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        caps = {source: recipe.epochs * sizes[source] for source in uncapped}
        if not (
            caps := {
                source: cap for source, cap in caps.items() if targets[source] > cap
            }
        ):
            break
        targets, budget, uncapped = (
            targets | caps,
            budget - sum(caps.values()),
            uncapped - caps.keys(),
        )
    return targets


def assert_meets_targets(
    usage: list[dict], rows: list[tuple], recipe: MixConfig
) -> None:
    targets = expected_targets(rows, recipe)
    sampled_words = Counter()
    sizes = Counter()
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= recipe.epochs * row["size"]
        sampled_words[row["source"]] += row["taken"]
        sizes[row["source"]] += row["size"]
    assert all(row["source_size"] == sizes[row["source"]] for row in usage)
    assert all(
        abs(sampled_words[source] - target) <= 0.5001
        for source, target in targets.items()
    )


@pytest.mark.parametrize(
    ("rows", "recipe"),
    [
        (make_edge_case_rows(), queries.MIX_CONFIG),
        ([], queries.MIX_CONFIG),
        ([(1, None, None)], queries.MIX_CONFIG),
        (
            make_skewed_rows(),
            MixConfig({"hot": 1, None: 0.5, "a": 30, "absent": 2}, share=0.3),
        ),
        (make_skewed_rows(), MixConfig((1,), share=9, epochs=3)),
        (
            make_skewed_rows(),
            MixConfig((3, 1, 2), share=1.5, epochs=2, sources_per_task=3),
        ),
    ],
    ids=["odd", "none", "wordless", "named", "more_than_there_is", "many_sources"],
)
def test_each_source_meets_its_target(sessions, rows, recipe):
    assert_meets_targets(
        collect_dicts(DataMix(documents(sessions["as_large"], rows), recipe).usage()),
        rows,
        recipe,
    )


def test_sample_meets_targets_without_python_udfs(spark, sample_folder):
    usage = queries.source_mix(spark, sample_folder)
    assert "Python" not in get_physical_plan(
        usage
    ) and "NestedLoop" not in get_physical_plan(usage)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(sample_folder, "documents")
    ]
    assert_meets_targets(collect_dicts(usage), rows, queries.MIX_CONFIG)


def test_schedule_follows_van_der_corput_sequence_and_reads_each_source_in_order(spark):
    spans = collect_dicts(
        DataMix(documents(spark, make_skewed_rows()), SMALL_BLOCK_RECIPE)
        .schedule()
        .orderBy("slot", "offset")
    )
    quotas = {
        source: int(target + 0.5)
        for source, target in expected_targets(
            make_skewed_rows(), SMALL_BLOCK_RECIPE
        ).items()
    }
    block_sources = [
        source
        for source in [None, *sort_sources(quotas)[:-1]]
        for _ in range(0, quotas[source], 16)
    ]
    n_bits = (len(block_sources) - 1).bit_length()
    bit_reversed_indices = (int(f"{n:0{n_bits}b}"[::-1], 2) for n in range(1 << n_bits))
    expected = [
        block_sources[index]
        for index in bit_reversed_indices
        if index < len(block_sources)
    ]
    assert {(span["slot"], span["source"]) for span in spans} == set(
        enumerate(expected)
    )

    words_per_slot = Counter()
    doc_offsets = Counter()
    epochs_by_source = defaultdict(list)
    for span in spans:
        assert (span["offset"], span["start"]) == (
            words_per_slot[span["slot"]],
            doc_offsets[span["doc_id"], span["epoch"]],
        )
        words_per_slot[span["slot"]] += span["n_words"]
        doc_offsets[span["doc_id"], span["epoch"]] += span["n_words"]
        epochs_by_source[span["source"]].append(span["epoch"])
    assert sum(n_words != 16 for n_words in words_per_slot.values()) <= len(quotas)
    assert all(epochs == sorted(epochs) for epochs in epochs_by_source.values())


def test_schedule_does_not_depend_on_partitioning(spark):
    expected, actual = (
        DataMix(
            documents(spark, make_skewed_rows(), n_partitions), SMALL_BLOCK_RECIPE
        ).schedule()
        for n_partitions in (1, 7)
    )
    assert collect_tuples(expected) == collect_tuples(actual)


def test_whole_document_sampling_is_within_half_a_document_of_targets(spark):
    rows = make_skewed_rows() + make_skewed_rows()[:20]
    docs = documents(spark, rows)
    mixed_df = DataMix(docs, SMALL_BLOCK_RECIPE).documents()
    assert mixed_df.columns == docs.columns
    sampled_rows = collect_tuples(mixed_df, "doc_id", "text", "source")
    assert Counter(sampled_rows) <= Counter(rows * 2)
    for source, target in expected_targets(rows, SMALL_BLOCK_RECIPE).items():
        assert (
            abs(
                sum(
                    len(split_words(row[1])) for row in sampled_rows if row[2] == source
                )
                - target
            )
            <= 20
        )
