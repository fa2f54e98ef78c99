"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from forecourt.llm.arrays import (
    concat_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_at_offsets,
)
from forecourt.llm.documents import doc_id, text
from forecourt.llm.tasks import WorkerSingleton, as_list, explode_texts
from forecourt.llm.vocabularies import SYMBOL_OF_BYTE, read_tokenizer_definition
from forecourt.llm.words import Words
from forecourt.operators.sizing import repartition_across_cores

# Config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_CACHEABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKEN = re.compile(r"<\|\w+\|>")
_LETTERS, _MARKS = "".join(filter(str.isalpha, map(chr, range(256)))), "!#$%&*,.:;?"
# Each worker has two word caches of about 20 MB each.
_WORD_CACHE_SIZE = 500_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of `max_length` ids; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (packed
    little-endian uint32). A null or empty text yields a single piece containing only `eos_id`.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, Encoder, read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_batch(texts: pa.Array) -> tuple:
        data, offsets = concat_texts(
            encoder.get().encode(texts), eos_id.to_bytes(4, "little")
        )
        token_counts = np.diff(offsets) // 4
        n_pieces = -(-token_counts // max_length)
        doc_idx = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
        piece_idx = concat_ranges(0, n_pieces)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_length, max_length)
        return (
            doc_idx,
            piece_idx,
            piece_idx * max_length,
            lengths,
            split_at_offsets(data, 4 * lengths_to_offsets(lengths)),
        )

    texts = repartition_across_cores(
        docs.select(doc_id(), make_valid_utf8(text()).alias("text"))
    )
    return explode_texts(
        texts, tokenize_batch, "piece int, start bigint, length bigint, ids binary"
    )


class Encoder:
    """Encodes texts as token ids, caching per word when a word's ids don't depend on its context."""

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = all(
            config[name] == expected
            for name, expected in _WORD_CACHEABLE_CONFIG.items()
        ) and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        self._parts = _WordCache(self._ask_for_parts, remembered_words)
        self._words = _WordCache(
            lambda words: self._parts.ids_of(_normalize_words(words)), remembered_words
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, serialized as bytes."""
        return (
            self._words.ids_of(texts)
            if self._by_word
            else _serialize_ids(map(self._ask, as_list(texts)))
        )

    def _ask(self, content: str) -> list[int]:
        return self._tokenizer.encode(content, add_special_tokens=False).ids

    def _ask_for_parts(self, parts: pa.Array) -> pa.Array:
        """Encode word parts. Runs of lowercase letters need no normalizing or splitting, so go straight to the model."""
        tokenize = self._tokenizer.model.tokenize

        def encode_part(part: str, is_lower_alpha: bool) -> list[int]:
            if not is_lower_alpha:
                return self._ask(part)
            symbols = (
                part
                if part.isascii()
                else part.encode().decode("latin-1").translate(SYMBOL_OF_BYTE)
            )
            return [token.id for token in tokenize(symbols)]

        lower_alpha_mask = pc.and_(
            pc.equal(pc.utf8_ltrim(parts, _LETTERS), ""),
            pc.equal(pc.utf8_lower(parts), parts),
        )
        return _serialize_ids(
            map(encode_part, as_list(parts), as_list(lower_alpha_mask))
        )


class _WordCache:
    """Encodes texts from cached per-word token ids, calling `encode_fn` on cache misses."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array], max_size: int):
        self._learn = encode_fn
        self._most_words = max_size
        self._ids = _serialize_ids([])
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, serialized as bytes."""
        if len(self._ids) > self._most_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            keep = self._places < self._most_words // 2
            self._hashes, self._places, self._ids = (
                self._hashes[keep],
                self._places[keep],
                self._ids[: keep.sum()],
            )
        words = Words(texts)
        unique_idx, inverse = words.vocabulary()
        hashes = words.hashes[unique_idx]
        slots = self._hashes.searchsorted(hashes)
        is_miss = (
            self._hashes.take(slots, mode="clip") != hashes
            if len(self._ids)
            else np.ones(len(slots), bool)
        )
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
        self._places = np.insert(
            self._places, slots[is_miss], len(self._ids) + np.arange(is_miss.sum())
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._learn(words.spelled(unique_idx[is_miss]))]
        )
        data, offsets = concat_texts(
            self._ids.take(self._places[slots + lengths_to_offsets(is_miss)[:-1]]).take(
                inverse
            )
        )
        return split_at_offsets(data, offsets[words.offsets])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ,", which preserves the ids and roughly halves the number of distinct words."""
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    normalized = pc.binary_join_element_wise(
        pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)),
        suffixes,
        pa.scalar(" ", words.type),
    )
    return pc.if_else(pc.equal(pc.ascii_ltrim(suffixes, _MARKS), ""), normalized, words)


def _serialize_ids(sequences: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return split_at_offsets(np.array(ids, "<u4"), np.array(offsets))
