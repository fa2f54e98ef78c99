"""Exact substring deduplication: find and remove long repeated byte strings using sharded suffix arrays.

Each window of `length` bytes has an *anchor* (minimizer): the minimum hash of the shorter substrings inside it.
Consecutive windows with the same anchor form a *segment*. Identical windows have the same anchor, so sharding
segments by anchor colocates every occurrence of a window, and one suffix array per shard is sufficient.

Most anchors occur once and are filtered out before their text is extracted. Identical segments are deduplicated and
carry a copy count. Oversized shards are split recursively by anchoring on longer substrings, up to whole windows, at
which point all windows in a shard are identical.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from forecourt.llm.arrays import (
    run_start_mask,
    concat_texts,
    lengths_to_offsets,
    concat_ranges,
    sliding_minimum,
    iter_memoryviews,
)
from forecourt.llm.documents import document_key, text_bytes
from forecourt.llm.spans import remove_spans, extract_excerpts
from forecourt.llm.staging import stage
from forecourt.llm.suffix_arrays import find_maximal_repeats
from forecourt.llm.tasks import explode_texts, scan_groups, batch_by_weight
from forecourt.llm.words import sliding_hash
from forecourt.operators.sizing import repartition_across_cores
from forecourt.operators.skew import skew_safe_join

_SEGMENT_KEYS = ["anchor", "digest"]
# Process this many bytes at a time so the window hashes fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_PERIODIC_WINDOWS = 512

# Maps segment bytes, offsets and repeats to (segment index, start, end, repeat id) tuples.
_RepeatReporter = Callable[
    [bytes, np.ndarray, Iterator[tuple[int, np.ndarray]]],
    Iterator[tuple[int, int, int, bytes]],
]


def remove_repeats(
    docs: DataFrame, length: int = 400, shard_windows: int = 250_000
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, the maximal spans `removed` and the bytes `kept`.

    A byte is removed if it is in a substring of `length` bytes that also occurs elsewhere in the input, including
    overlapping occurrences and those in the same document. No occurrence is kept, so a duplicate row of at least
    `length` bytes loses all its text. Texts are UTF-8, and span boundaries may split a character. `shard_windows`
    bounds task memory and does not affect the result.
    """
    texts = _select_text_bytes(docs)
    matches = _RepeatSearch(length, shard_windows, _report_maximal_spans).run(texts)
    spans = matches.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return remove_spans(texts, spans).select(
        "document.doc_id", "n_bytes", "removed", "kept"
    )


def find_repeat_groups(
    docs: DataFrame, length: int = 400, shard_windows: int = 250_000
) -> DataFrame:
    """Return `repeat_id`, `doc_id`, `start` and `end` for each occurrence of a repeat of at least `length` bytes.

    `repeat_id` is a hash of the repeated bytes, shared by all their occurrences. A repeat is extended while its
    occurrences match and its anchor is unchanged; longer repeats are reported as a chain of overlapping repeats.
    Periodic runs would produce quadratically many occurrences, so they are split every few hundred bytes, and
    occurrences that cross a boundary are covered by shorter ones instead.
    """
    matches = _RepeatSearch(length, shard_windows, _report_occurrences).run(
        _select_text_bytes(docs)
    )
    return matches.selectExpr(
        "lower(hex(repeat)) AS repeat_id", "document.doc_id", "start", "end"
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key(),
        lit(1).cast("bigint").alias("copies"),
        text_bytes().alias("bytes"),
    )


@dataclass(frozen=True)
class _RepeatSearch:
    length: int
    shard_windows: int
    report: _RepeatReporter

    def run(self, texts: DataFrame, choices: int | None = None) -> DataFrame:
        """Return the spans `report` emits for each `document`. Each window has `choices` candidate anchor positions."""
        choices = choices or self.length - self.length // 4
        split_fn = partial(_split_into_segments, length=self.length, choices=choices)
        schema = "anchor bigint, digest bigint, recurs boolean, start int, end int"
        all_segments = stage(
            explode_texts(repartition_across_cores(texts), split_fn, schema)
        )
        # If the anchor recurs within a segment, that segment may contain an internal repeat.
        shared_anchors = (
            all_segments.groupBy("anchor")
            .agg(expr("sum(copies + int(recurs)) AS uses"))
            .where("uses > 1")
        )
        segments = stage(
            skew_safe_join(
                all_segments,
                stage(shared_anchors.select("anchor")),
                ["anchor"],
                "left_semi",
            )
        )

        representative = F.min(struct("document", "start", "end")).alias("example")
        distinct_segments = segments.groupBy(_SEGMENT_KEYS).agg(
            F.sum("copies").alias("copies"), representative
        )
        shards = stage(
            extract_excerpts(
                texts, distinct_segments.select(*_SEGMENT_KEYS, "copies", "example.*")
            )
        )
        grouped_matches = self._in_shards(shards, choices).groupBy(_SEGMENT_KEYS)
        span_lists = grouped_matches.agg(
            sort_array(collect_list(struct("first", "last", "repeat"))).alias("found")
        )
        span_lists = stage(
            span_lists.withColumn(
                "found", aggregate("found", F.slice("found", 1, 0), _merge_span)
            )
        )
        matches = skew_safe_join(segments, span_lists, _SEGMENT_KEYS, "inner").select(
            "document", "start", inline("found")
        )
        return matches.selectExpr(
            "document", "start + first AS start", "start + last AS end", "repeat"
        )

    def _in_shards(self, shards: DataFrame, choices: int) -> DataFrame:
        def scan_shards(df: DataFrame) -> DataFrame:
            schema = "anchor bigint, digest bigint, first int, last int, repeat binary"
            scan_fn = partial(_scan, length=self.length, report=self.report)
            return scan_groups(
                df.select(*_SEGMENT_KEYS, "copies", "excerpt"), scan_fn, schema
            )

        if choices == 1:
            return scan_shards(shards)
        shard_sizes = shards.groupBy("anchor").agg(
            F.sum(F.length("excerpt") - self.length + 1).alias("windows")
        )
        hot_anchors = stage(
            shard_sizes.where(col("windows") > self.shard_windows).select("anchor")
        )
        if hot_anchors.isEmpty():
            return scan_shards(shards)
        oversized = skew_safe_join(shards, hot_anchors, ["anchor"], "left_semi")
        texts = oversized.select(
            struct(*_SEGMENT_KEYS).alias("document"),
            "copies",
            col("excerpt").alias("bytes"),
        )
        resharded_matches = self.run(texts, max(1, choices // 16)).select(
            "document.*", "start", "end", "repeat"
        )
        return scan_shards(
            skew_safe_join(shards, hot_anchors, ["anchor"], "left_anti")
        ).union(resharded_matches)


def _merge_span(spans: Column, span: Column) -> Column:
    """Append to sorted spans. Touching spans without ids are merged before being joined to every segment copy."""
    last_span = try_element_at(spans, lit(-1))
    can_merge = (F.length(span.repeat) == 0) & (span.first <= last_span.last)
    preceding = F.slice(spans, 1, size(spans) - 1)
    merged = last_span.withField("last", greatest(last_span.last, span.last))
    return when(can_merge, array_append(preceding, merged)).otherwise(
        array_append(spans, span)
    )


def _scan(
    shards: Iterator[Iterator[tuple]], length: int, report: _RepeatReporter
) -> Iterator[tuple]:
    """Scan shards for repeats. Small shards can safely share a suffix array, as they have no window in common."""
    for batch in batch_by_weight(map(list, shards), len, 4 * _BLOCK_BYTES // length):
        anchors, digests, copies, texts = zip(*chain.from_iterable(batch))
        data = b"".join(texts)
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        repeats = find_maximal_repeats(data, offsets, np.array(copies) > 1, length)
        for segment_idx, *span in report(data, offsets, repeats):
            yield anchors[segment_idx], digests[segment_idx], *span


def _split_into_segments(texts: pa.Array, length: int, choices: int) -> tuple:
    data, offsets = concat_texts(texts)
    n_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    positions, anchors, recurrences = _iter_anchors(data, length, choices)
    # Start a segment at each text, at each anchor change, and at fixed intervals in periodic text with one anchor.
    bounds = np.sort(
        np.concatenate(
            [positions[run_start_mask(anchors)], offsets, offsets[:-1] + n_windows]
        )
    )
    bounds = bounds[run_start_mask(bounds)]
    max_windows = max(2 * choices, _PERIODIC_WINDOWS)
    n_splits = (np.diff(bounds) - 1) // max_windows
    bounds = np.sort(
        np.append(
            bounds,
            np.repeat(bounds[:-1], n_splits) + concat_ranges(1, n_splits) * max_windows,
        )
    )

    text_ids = offsets.searchsorted(bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < offsets[text_ids] + n_windows[text_ids]
    text_ids = text_ids[is_valid]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid] + length - 1
    anchors = anchors[positions.searchsorted(starts, side="right") - 1].view(np.int64)
    anchor_recurs = np.diff(recurrences.searchsorted(bounds))[is_valid] > 0
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, iter_memoryviews(data, starts, ends)), np.uint64
    ).view(np.int64)
    return (
        text_ids,
        anchors,
        digests,
        anchor_recurs,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
    )


def _iter_anchors(data: np.ndarray, length: int, choices: int) -> Iterator[np.ndarray]:
    """Return possible anchor change positions, their anchors, and windows whose outgoing hash is the next anchor."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for offset in range(0, len(data) - length + 1, _BLOCK_BYTES):
        hashes = sliding_hash(
            data[offset : offset + _BLOCK_BYTES + length], length - choices + 1
        )
        minima = sliding_minimum(hashes, choices)
        changes = np.flatnonzero(run_start_mask(minima))
        results.append(
            (
                offset + changes,
                minima[changes],
                offset + np.flatnonzero(hashes[: len(minima) - 1] == minima[1:]),
            )
        )
    return map(np.concatenate, zip(*results))


def _report_maximal_spans(
    data: bytes, offsets: np.ndarray, repeats: Iterator[tuple[int, np.ndarray]]
) -> Iterator[tuple]:
    """Return the occurrences that are not contained in another occurrence, with empty repeat ids."""
    max_lengths = np.zeros(len(data), np.int64)
    # Child intervals precede their parents, whose repeats are shorter, so reverse to write the longest last.
    for length, starts in reversed(list(repeats)):
        max_lengths[starts] = length
    starts = np.flatnonzero(max_lengths)
    starts = starts[run_start_mask(np.maximum.accumulate(starts + max_lengths[starts]))]
    return _to_document_spans(offsets, starts, max_lengths[starts], b"")


def _report_occurrences(
    data: bytes, offsets: np.ndarray, repeats: Iterator[tuple[int, np.ndarray]]
) -> Iterator[tuple]:
    return chain.from_iterable(
        _to_document_spans(
            offsets,
            np.unique(starts),
            length,
            xxhash.xxh3_128_digest(data[starts[0] : starts[0] + length]),
        )
        for length, starts in repeats
    )


def _to_document_spans(
    offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, repeat_id: bytes
) -> Iterator[tuple]:
    segment_ids = offsets.searchsorted(starts, side="right") - 1
    local_starts = starts - offsets[segment_ids]
    return (
        (*span, repeat_id)
        for span in zip(
            segment_ids.tolist(),
            local_starts.tolist(),
            (local_starts + lengths).tolist(),
        )
    )
