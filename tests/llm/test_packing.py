"""Tests for tokenization against the `tokenizers` library, and for packing against its heuristic and lower bound."""

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import queries, token_ids
from forecourt.llm.packing import SumOfSquaresPacker, pack, build_sequences
from forecourt.llm.vocabularies import read_tokenizer_definition, get_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.support import collect_dicts, read_table, collect_tuples

FRAGMENTS = [
    *"aZéÉÿßµªİΣ'.,!?$ \n\t1́ \x00中",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Thing",
    "-",
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(rows: list[tuple], tokenizer_name: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_tokens),
                pack_token_ids(piece_tokens),
            ] += 1
    return pieces


def count_gapless_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def encoders():
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    return token_ids.Encoder(read_tokenizer_definition(path)), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        pack_token_ids(reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(encoders):
    small_cache_encoder = token_ids.Encoder(
        read_tokenizer_definition(get_tokenizer_path(queries.PACKING_TOKENIZER)),
        remembered_words=50,
    )
    for text in [generate_prose(seed % 3, 80) for seed in range(7)]:
        assert small_cache_encoder.encode(pa.array([text])) == encoders[0].encode(
            pa.array([text])
        )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_packing_preserves_tokens_of_edge_case_documents(spark, name):
    packed_df = pack(
        token_ids.tokenize_into_pieces(
            documents(spark, make_edge_case_rows()), get_tokenizer_path(name), 64
        ),
        64,
        shard_pieces=700,
    )
    rows = collect_dicts(packed_df)
    columns = "doc_id", "piece", "start", "length", "ids"
    assert Counter(tuple(map(row.get, columns)) for row in rows) == expected_pieces(
        make_edge_case_rows(), name, 64
    )
    sequences = dict(collect_tuples(build_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == count_gapless_sequences(rows, 64)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )


@pytest.mark.concurrent
def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample_folder):
    rows = collect_dicts(queries.packed_pieces(spark, sample_folder))
    texts = [
        (row["doc_id"], row["text"]) for row in read_table(sample_folder, "documents")
    ]
    expected = {
        (*key, zlib.crc32(ids))
        for *key, ids in expected_pieces(texts, queries.PACKING_TOKENIZER, 2048)
    }
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= sum(row["length"] for row in rows) // 2048 + 2
    )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = Random(1)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in rng.choices(range(1, 21), k=400):
        candidate_costs = [
            sum_of_squares({**gaps, bin_id: gap - length})
            for bin_id, gap in gaps.items()
            if gap >= length
        ]
        chosen_bin, offset = packer.place(length)
        assert (chosen_bin in gaps) == bool(
            candidate_costs
        ) and offset == 20 - gaps.get(chosen_bin, 20)
        gaps[chosen_bin] = 20 - offset - length
        assert sum_of_squares(gaps) == min(
            candidate_costs, default=sum_of_squares(gaps)
        )


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="doesn't fit"):
        SumOfSquaresPacker(20).place(length)


@pytest.mark.concurrent
def test_packing_does_not_depend_on_partitioning(spark):
    columns = (
        "id AS doc_id",
        "0 AS piece",
        "pmod(hash(id), 30) + 1 AS length",
        "7 AS offset",
    )
    pieces = spark.range(500).selectExpr(*columns)
    assert collect_tuples(pack(pieces, 32, shard_pieces=200)) == collect_tuples(
        pack(pieces.repartition(5), 32, shard_pieces=200)
    )


@pytest.mark.concurrent
def test_empty_input_returns_no_pieces(spark):
    assert collect_tuples(queries.build_packing_report(documents(spark, []))) == []
