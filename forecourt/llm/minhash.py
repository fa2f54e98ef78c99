"""Executor-side paragraph deduplication: extract paragraphs, compute MinHash signatures and verify LSH candidates."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from forecourt.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_minimum,
    sum_segments,
    iter_memoryviews,
)
from forecourt.llm.tasks import batch_by_weight
from forecourt.llm.words import Words, combined_hash, sliding_hash, sort_hashes
from forecourt.operators.components import find_local_roots

PARAGRAPH_COLUMNS = (
    "start int, end int, word int, n_words int, text_words int, before int, after int, is_periodic boolean, "
    "digest binary, bands array<bigint>"
)
_OFFSET_COLUMNS = "from_byte int, to_byte int, from_word int"
SEGMENT_COLUMNS = (
    f"{_OFFSET_COLUMNS}, stretch binary, n_words int, anchor bigint, anchor_uses int"
)
WINDOW_COLUMNS = f"{_OFFSET_COLUMNS}, root binary"
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate paragraph detection.

    Paragraphs match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `similarity`. Words are split on ASCII whitespace and compared exactly. Bands use at most `hashes` hash functions
    and are tuned so that a pair at the threshold collides with probability `recall`; more similar pairs are more
    likely to collide. Every duplicated passage of `passage_words` words is detected with exact boundaries.
    Duplicate text shorter than `fewest_words` is removed only if it is a whole document. `block_bytes` limits how
    much data a task compares at once and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    hashes: int = 32
    passage_words: int = 50
    block_bytes: int = 2 << 20

    @property
    def fewest_words(self) -> int:
        """Excerpt length in words: the largest that guarantees an excerpt in every span of `passage_words` words."""
        return (self.passage_words + self.shingle_words + 1) // 2

    @property
    def context_words(self) -> int:
        """Maximum number of words a duplicated passage can extend beyond its outermost excerpt."""
        return self.passage_words - self.fewest_words

    def bands(self) -> tuple[int, int]:
        """Return (bands, rows per band) that meet the target recall, preferring more rows, then fewer bands."""
        for n_rows in range(self.hashes, 0, -1):
            for n_bands in range(1, self.hashes // n_rows + 1):
                if 1 - (1 - self.similarity**n_rows) ** n_bands >= self.recall:
                    return n_bands, n_rows
        raise ValueError(f"{self.hashes} hashes can't give a recall of {self.recall}.")

    def paragraphs(self, texts: pa.Array) -> tuple:
        """Return each paragraph's source text index, followed by its PARAGRAPH_COLUMNS.

        Only lines with at least one shingle have bands, and only excerpts have context (`before` and `after`, in
        bytes). A text too short to guarantee an excerpt is also emitted as a single paragraph, so its duplicates
        are found regardless of line breaks.
        """
        words = Words(texts)
        shingles = sliding_hash(words.hashes, self.shingle_words)
        text_ids = offsets_to_segment_ids(words.offsets)
        line_offsets = np.unique(words.line_offsets()[1])
        text_words = np.diff(words.offsets)
        starts, counts = line_offsets[:-1], np.diff(line_offsets)
        has_shingle = counts >= self.shingle_words
        bands = self._band_hashes(
            shingles, starts[has_shingle], counts[has_shingle] - self.shingle_words + 1
        )
        is_short_multiline = (text_words < self.passage_words) & (
            np.diff(line_offsets.searchsorted(words.offsets)) > 1
        )
        excerpt_starts, last_starts = self._excerpt_starts(words, shingles, text_ids)
        excerpt_lengths = np.full(len(excerpt_starts), self.fewest_words)
        starts = np.concatenate(
            [
                starts[has_shingle],
                starts[~has_shingle],
                words.offsets[:-1][is_short_multiline],
                excerpt_starts,
            ]
        )
        counts = np.concatenate(
            [
                counts[has_shingle],
                counts[~has_shingle],
                text_words[is_short_multiline],
                excerpt_lengths,
            ]
        )

        text_ids, ends = text_ids[starts], starts + counts
        band_offsets = (
            np.minimum(np.arange(len(starts) + 1), len(bands)) * bands.shape[1]
        )
        bands = pa.ListArray.from_arrays(band_offsets, bands.view(np.int64).ravel())
        digests = list(
            map(xxhash.xxh3_128_digest, iter_memoryviews(words.hashes, starts, ends))
        )
        text_offsets = words.text_offsets[text_ids]
        spans = words.starts[starts] - text_offsets, words.ends[ends - 1] - text_offsets
        word_columns = starts - words.offsets[text_ids], counts, text_words[text_ids]
        contexts = (
            np.pad(column, (len(starts) - len(excerpt_starts), 0))
            for column in self._contexts(words, excerpt_starts, last_starts)
        )
        return text_ids, *spans, *word_columns, *contexts, digests, bands

    def stretches(self, texts: pa.Array) -> tuple:
        """Partition the `windows` into segments and return each segment's source text index and SEGMENT_COLUMNS.

        A window's anchor is its minimum shingle hash (minimizer). A new segment starts when the anchor changes, so
        duplicates are split at the same boundaries, or when a window would no longer overlap the segment's first
        window. Each segment is identified by a digest of its bytes.
        """
        words = Words(texts)
        last_shingle_offset = self.fewest_words - self.shingle_words
        text_ids, starts = self._window_starts(words)
        shingles = sliding_hash(words.hashes, self.shingle_words)
        anchors = sliding_minimum(shingles, last_shingle_offset + 1)[starts]
        run_lengths = np.diff(
            np.flatnonzero(run_start_mask(text_ids) | run_start_mask(anchors)),
            append=len(starts),
        )
        is_boundary = concat_ranges(0, run_lengths) % self.fewest_words == 0
        text_ids, anchors, starts, last_starts = (
            text_ids[is_boundary],
            anchors[is_boundary],
            starts[is_boundary],
            starts[np.roll(is_boundary, -1)],
        )
        counts = last_starts - starts + last_shingle_offset + 1
        anchor_counts = sum_segments(
            shingles[concat_ranges(starts, counts)] == np.repeat(anchors, counts),
            lengths_to_offsets(counts),
        )

        byte_starts = words.starts[starts]
        byte_ends = words.ends[last_starts + self.fewest_words - 1]
        digests = list(
            map(
                xxhash.xxh3_128_digest,
                iter_memoryviews(words.data, byte_starts, byte_ends),
            )
        )
        text_offsets = words.text_offsets[text_ids]
        n_words = last_starts - starts + self.fewest_words
        offsets = (
            byte_starts - text_offsets,
            byte_ends - text_offsets,
            starts - words.offsets[text_ids],
        )
        return (
            text_ids,
            *offsets,
            digests,
            n_words,
            anchors.view(np.int64),
            anchor_counts,
        )

    def windows(self, texts: pa.Array) -> tuple:
        """Return the source text index, byte span, word offset and digest of each window of `fewest_words` words."""
        words = Words(texts)
        text_ids, starts = self._window_starts(words)
        text_offsets = words.text_offsets[text_ids]
        ends = starts + self.fewest_words
        digests = list(
            map(xxhash.xxh3_128_digest, iter_memoryviews(words.hashes, starts, ends))
        )
        spans = words.starts[starts] - text_offsets, words.ends[ends - 1] - text_offsets
        return text_ids, *spans, starts - words.offsets[text_ids], digests

    def verify(
        self, candidates: Iterator[tuple], compare_build_rows: bool
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield digest pairs that connect similar lines, given (cell, is_probe, digest, weight, line) rows.

        Build-side rows must come first. Probe-side rows are compared against them in batches sized by `block_bytes`.
        If `compare_build_rows` is set, build-side rows are also compared with each other.
        """
        build_rows = []
        for is_probe, rows in groupby(candidates, itemgetter(1)):
            if is_probe:
                for probe_rows in batch_by_weight(
                    rows, itemgetter(3), self.block_bytes
                ):
                    yield from self._spanning_links(build_rows, probe_rows)
            elif (build_rows := list(rows)) and compare_build_rows:
                yield from self._spanning_links(build_rows, [])

    def _spanning_links(
        self, build_rows: list[tuple], probe_rows: list[tuple]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Return at most one edge per line, comparing build rows with probe rows, or with each other if there are none."""
        _, _, digests, _, lines = zip(*build_rows, *probe_rows)
        shingle_sets = [
            set(zip(*(words[offset:] for offset in range(self.shingle_words))))
            for words in map(bytes.split, lines)
        ]
        probe_start = len(build_rows) if probe_rows else 0
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        intersections = _compute_intersection_sizes(
            shingle_sets, probe_start, len(build_rows)
        )
        src, dst = np.nonzero(
            intersections
            / (sizes[probe_start:, None] + sizes[: len(build_rows)] - intersections)
            >= self.similarity
        )
        roots = find_local_roots(len(shingle_sets), src + probe_start, dst).tolist()
        return (
            (digests[node], digests[root])
            for node, root in enumerate(roots)
            if node != root
        )

    def _band_hashes(
        self, shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        n_bands, n_rows = self.bands()
        multipliers = combined_hash(np.arange(n_bands * n_rows), 1).reshape(
            n_bands, n_rows
        ) | np.uint64(1)
        values = combined_hash(shingles[concat_ranges(starts, counts)], 0)
        offsets = lengths_to_offsets(counts)[:-1]
        bands = np.tile(np.arange(n_bands, dtype=np.uint64), (len(starts), 1))
        permuted = np.empty_like(values)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets
            )
            bands[:, band] = combined_hash(bands[:, band], min_hashes)
        return bands

    def _window_starts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(np.diff(words.offsets) - self.fewest_words + 1, 0)
        return offsets_to_segment_ids(lengths_to_offsets(counts)), concat_ranges(
            words.offsets[:-1], counts
        )

    def _contexts(
        self, words: Words, excerpt_starts: np.ndarray, last_starts: np.ndarray
    ) -> tuple:
        """Return the context size in bytes before and after each excerpt, and whether the excerpt is periodic.

        A periodic excerpt also represents later identical excerpts, up to its entry in `last_starts`.
        """
        next_text_ids = words.offsets.searchsorted(excerpt_starts, side="right")
        starts = np.maximum(
            excerpt_starts - self.context_words, words.offsets[next_text_ids - 1]
        )
        ends = np.minimum(
            last_starts + self.fewest_words + self.context_words,
            words.offsets[next_text_ids],
        )
        bytes_after = (
            words.ends[ends - 1] - words.ends[excerpt_starts + self.fewest_words - 1]
        )
        return (
            words.starts[excerpt_starts] - words.starts[starts],
            bytes_after,
            last_starts > excerpt_starts,
        )

    def _excerpt_starts(
        self, words: Words, shingles: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select excerpts: windows whose minimum hash is at their first or last shingle.

        In periodic text, identical excerpts form an overlapping chain, and about one per excerpt length is enough.
        Each selected start is therefore returned with the start of the last identical excerpt it represents.
        """
        last_shingle_offset = self.fewest_words - self.shingle_words
        min_hashes = sliding_minimum(shingles, last_shingle_offset + 1)
        starts = np.flatnonzero(
            (min_hashes == shingles[: len(min_hashes)])
            | (min_hashes == shingles[last_shingle_offset:])
        )
        starts = starts[text_ids[starts] == text_ids[starts + self.fewest_words - 1]]
        excerpt_hashes, order = sort_hashes(
            sliding_hash(words.hashes, self.fewest_words)[starts]
        )
        starts = starts[order]
        is_chain_start = run_start_mask(excerpt_hashes) | (
            np.diff(starts, prepend=0) >= self.fewest_words
        )
        offsets_in_chain = starts - starts[is_chain_start][is_chain_start.cumsum() - 1]
        is_selected = is_chain_start | run_start_mask(
            offsets_in_chain // self.fewest_words
        )
        excerpt_starts = starts[is_selected]
        last_starts = starts[np.roll(is_selected, -1)]
        order = excerpt_starts.argsort()
        return excerpt_starts[order], last_starts[order]


def _compute_intersection_sizes(
    sets: list[set], probe_start: int, build_end: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between `sets[probe_start:]` and `sets[:build_end]`."""
    if len(sets) <= 8:
        return np.array(
            [
                [
                    len(left if left is right else left & right)
                    for right in sets[:build_end]
                ]
                for left in sets[probe_start:]
            ]
        )
    set_ids = offsets_to_segment_ids(
        lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
    )
    shingle_ids = pd.factorize(
        np.fromiter(map(b" ".join, chain.from_iterable(sets)), object)
    )[0]
    is_shared = np.bincount(shingle_ids) > 1
    set_ids = set_ids[is_shared[shingle_ids]]
    shingle_ids = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(sets) - probe_start, build_end))
    for batch_start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
        in_batch = (batch_start <= shingle_ids) & (
            shingle_ids < batch_start + _SHINGLE_BATCH_SIZE
        )
        membership = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, is_shared.sum() - batch_start)),
            np.float32,
        )
        membership[set_ids[in_batch], shingle_ids[in_batch] - batch_start] = 1
        intersections += membership[probe_start:] @ membership[:build_end].T
    return intersections
