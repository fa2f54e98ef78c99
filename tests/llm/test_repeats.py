"""Test suffix-array deduplication against brute-force sliding-window counts."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.repeats import remove_repeats, find_repeat_groups
from forecourt.llm.suffix_arrays import find_maximal_repeats
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import collect_dicts, read_table, sample_tables, collect_tuples


def brute_force_removals(rows: list[tuple], length: int) -> Counter:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results[
            row[0],
            len(text),
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def collect_removals(spark, rows: list[tuple], length: int, **options) -> Counter:
    results = collect_dicts(remove_repeats(documents(spark, rows), length, **options))
    spans = (
        tuple((span["start"], span["end"]) for span in row["removed"])
        for row in results
    )
    return Counter(
        (row["doc_id"], row["n_bytes"], removed, row["kept"])
        for row, removed in zip(results, spans)
    )


def make_repetitive_rows() -> list[tuple]:
    """Build texts sharing a passage (a third of the rows), near-duplicates, periodic texts and two-letter noise."""
    rng = Random(1)
    passage = generate_prose("passage", 12)
    original = generate_prose("original", 60)
    texts = [
        *(
            f"{generate_prose(n, 9)} {passage} {generate_prose(-n, 9)}"
            for n in range(1, 40)
        ),
        *(replace_words(original, n, 2 * n % 60) for n in range(40)),
        *(
            "xy"[n % 2] * n + "abc"[: n % 3 + 1] * n + "z" * (n % 5)
            for n in range(20, 45)
        ),
        *("".join(rng.choices("pq", [9, 1], k=200)) for _ in range(15)),
    ]
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=12), st.booleans()),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_interval_tree_finds_all_maximal_repeats_and_occurrences(
    flagged_texts, min_length
):
    texts = [text.encode() for text, _ in flagged_texts]
    offsets = lengths_to_offsets([len(text) for text, _ in flagged_texts])
    occurrences_by_substring = defaultdict(list)
    for text, offset, (_, has_duplicates) in zip(texts, offsets, flagged_texts):
        for start in [*range(len(text))] * (1 + has_duplicates):
            for end in range(start + min_length, len(text) + 1):
                adjacent_bytes = (
                    byte or object()
                    for byte in (text[max(start - 1, 0) : start], text[end : end + 1])
                )
                occurrences_by_substring[text[start:end]].append(
                    (offset + start, *adjacent_bytes)
                )
    contexts = {
        repeat: [set(values) for values in zip(*occurrences)]
        for repeat, occurrences in occurrences_by_substring.items()
    }
    expected = [
        (len(repeat), sorted(ctx[0]))
        for repeat, ctx in contexts.items()
        if len(ctx[1]) > 1 and len(ctx[2]) > 1
    ]
    actual = find_maximal_repeats(
        b"".join(texts),
        offsets,
        np.array([flag for _, flag in flagged_texts]),
        min_length,
    )
    assert sorted((length, sorted(set(starts))) for length, starts in actual) == sorted(
        expected
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("length", "shard_windows"), [(1, 10**6), (7, 10**6), (48, 10**6), (48, 30)]
)
def test_removal_matches_brute_force_regardless_of_shard_size(
    sessions, length, shard_windows
):
    actual = collect_removals(
        sessions["as_large"],
        make_repetitive_rows(),
        length,
        shard_windows=shard_windows,
    )
    assert actual == brute_force_removals(make_repetitive_rows(), length)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "none"]
)
def test_returns_one_result_per_input_row(spark, rows):
    assert collect_removals(spark, rows, 400) == brute_force_removals(rows, 400)


@pytest.mark.concurrent
def test_repeat_must_reach_min_length_within_one_document(spark):
    rows = list(
        enumerate(
            ["12345x", "y12345", "abcd!", "?abcd", "klm", "no", "klmno", "zzzzzz"], 1
        )
    )
    assert {
        doc_id: kept_bytes
        for doc_id, _, spans, kept_bytes in collect_removals(spark, rows, 5)
        if spans
    } == {1: b"x", 2: b"y", 8: b""}


@pytest.mark.concurrent
def test_repeat_group_lists_every_occurrence(spark):
    texts = {doc_id: text.encode() for doc_id, text in make_repetitive_rows()}
    groups = defaultdict(list)
    for repeat_id, *occurrence in collect_tuples(
        find_repeat_groups(documents(spark, make_repetitive_rows()), 48)
    ):
        groups[repeat_id].append(tuple(occurrence))
    assert max(map(len, groups.values())) >= 39
    for occurrences in groups.values():
        (repeat,) = {texts[doc_id][start:end] for doc_id, start, end in occurrences}
        lookahead = re.compile(b"(?=%s)" % re.escape(repeat))
        expected = [
            (doc_id, match.start())
            for doc_id, text in texts.items()
            for match in lookahead.finditer(text)
        ]
        assert sorted(occurrence[:2] for occurrence in occurrences) == expected


@pytest.mark.concurrent
def test_repeated_bytes_matches_brute_force_on_sample_data(spark):
    data_dir = sample_tables("sf0.001")
    results = brute_force_removals(
        [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")], 400
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in results
    ]
    assert collect_tuples(queries.repeated_bytes(spark, data_dir)) == sorted(expected)
