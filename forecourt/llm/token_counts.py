"""Compute exact token counts without materializing tokens, using a tokenizer compiled to transducers."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.arrays import concat_texts, split_at_offsets
from forecourt.llm.documents import doc_id, text
from forecourt.llm.tasks import SLICE_BYTES, WorkerSingleton, map_texts
from forecourt.llm.transducers import Kind, BpeTransducer, PreTokenizer
from forecourt.llm.vocabularies import BYTE_OF_SYMBOL, read_tokenizer_definition
from forecourt.operators.sizing import repartition_across_cores

# Sentinel bytes that never occur in valid UTF-8.
_END_OF_TEXT, _SPECIAL_TOKEN = b"\xfe", b"\xff"
_NAMED_CHARACTERS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.QUOTE,
    " ": Kind.SPACE,
    (_END_OF_TEXT + _SPECIAL_TOKEN).decode(errors="surrogateescape"): Kind.FENCE,
}
_EXAMPLES = {"a": Kind.LETTER, "1": Kind.DIGIT, "!": Kind.OTHER}
_UNKNOWN = 255
# A space after a visible ASCII character always starts a pre-token, regardless of transducer state.
_RESTART = re.compile(rb"[!-~](?= )")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 64
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens` in a single pass without a shuffle.

    Counts match the `tokenizers` library without added BOS/EOS tokens: a special token's string counts as one token,
    and null or empty text counts as zero. Raises ValueError unless the file defines a plain byte-level BPE
    tokenizer. `chunk_bytes` is the number of bytes each transducer lane reads; it does not affect the counts.
    """
    counter = WorkerSingleton(
        docs.sparkSession,
        TokenCounter,
        *load_merges_and_special_tokens(tokenizer_path),
        chunk_bytes,
    )
    n_tokens = map_texts(
        lambda texts: pa.array(counter.get().count(texts)),
        "bigint",
        make_valid_utf8("text"),
    )
    texts = repartition_across_cores(docs.select(doc_id(), text().alias("text")))
    return texts.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def load_merges_and_special_tokens(
    tokenizer_path: str,
) -> tuple[list[tuple[bytes, bytes]], list[bytes]]:
    """Load the BPE merges and special tokens needed to build a TokenCounter."""
    definition = json.loads(read_tokenizer_definition(tokenizer_path))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(token.translate(BYTE_OF_SYMBOL).encode("latin-1") for token in pair)
        for pair in pairs
    ]
    return merges, [token["content"].encode() for token in added_tokens]


class TokenCounter:
    """Counts tokens with the pre-tokenizer and BPE transducers. Each distinct pre-token is processed once per slice."""

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        special_tokens: list[bytes],
        chunk_bytes: int,
    ):
        self._splitter = PreTokenizer()
        self._merger = BpeTransducer(merges, chunk_bytes)
        longest_first = sorted(
            special_tokens or [_SPECIAL_TOKEN], key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)))
        self._kind_of = np.full(0x110000, _UNKNOWN, np.uint8)
        for characters, kind in _NAMED_CHARACTERS.items():
            self._kind_of[list(map(ord, characters))] = kind

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        stream = self._special.sub(
            _SPECIAL_TOKEN, concat_texts(texts, _END_OF_TEXT)[0].tobytes()
        )
        running_total, end_totals = 0, []
        for part in _parts(stream):
            data = np.frombuffer(part, np.uint8)
            is_start = (data & 0xC0) != 0x80
            is_start[is_start] = self._splitter.starts(self._kinds(part))
            starts = np.flatnonzero(is_start)
            pre_tokens = split_at_offsets(
                data, np.append(starts, len(data))
            ).dictionary_encode()
            cum_counts = (
                running_total
                + self._merger.count(*concat_texts(pre_tokens.dictionary))
                .take(pre_tokens.indices)
                .cumsum()
            )
            end_totals.append(cum_counts[data[starts] == ord(_END_OF_TEXT)])
            running_total = cum_counts[-1]
        # Subtract the end-of-text sentinel, which was counted as a token.
        return np.diff(np.concatenate(end_totals), prepend=0) - 1

    def _kinds(self, part: bytes) -> np.ndarray:
        code_points = np.array(part.decode(errors="surrogateescape"), ndmin=1).view(
            np.uint32
        )
        kinds = self._kind_of.take(code_points)
        if not (uncached := np.unique(code_points[kinds == _UNKNOWN]).tolist()):
            return kinds
        self._kind_of[uncached] = [
            _probe_character_kind(chr(code_point)) for code_point in uncached
        ]
        return self._kind_of.take(code_points)


def _probe_character_kind(character: str) -> Kind:
    """Classify a character by probing the `tokenizers` library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            kind
            for example, kind in _EXAMPLES.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        Kind.BLANK,
    )


def _parts(stream: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _RESTART.search(stream, start + SLICE_BYTES):
        yield stream[start : boundary.end()]
        start = boundary.end()
    yield stream[start:]
