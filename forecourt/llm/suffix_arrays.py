"""Find maximal repeats in texts using the longest common prefix (LCP) interval tree of an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np

from forecourt.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from forecourt.llm.words import sliding_hash, sort_hashes

# Sentinel for left-diverse suffixes (not all preceded by the same byte). The start of a text always counts as diverse.
_DIVERSE = -1


def find_maximal_repeats(
    data: bytes, offsets: np.ndarray, has_copies: np.ndarray, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the length and all start positions of each left- and right-maximal repeat of at least `min_length` bytes.

    `offsets` delimits the texts in `data`, and `has_copies` flags those that represent multiple copies. Suffixes are
    first grouped by their leading `min_length` bytes. If all suffixes in a group are preceded by the same byte, its
    subtree contains no maximal repeat, so only left-diverse groups are sorted.
    """
    values = np.frombuffer(data, np.uint8)
    prev_bytes = np.roll(values, 1).astype(np.int16)
    prev_bytes[offsets[:-1]] = _DIVERSE
    # Only the first suffix of a duplicate text matters: the rest have the same preceding byte as in the original.
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0)
    )
    starts = np.append(
        starts, offsets[:-1][has_copies & (np.diff(offsets) >= min_length)]
    )
    prefix_hashes, order = sort_hashes(sliding_hash(values, min_length)[starts])
    starts = starts[order]
    is_first = run_start_mask(prefix_hashes)
    left_bytes = prev_bytes[starts]
    group_offsets = np.append(np.flatnonzero(is_first), len(starts))
    mismatches = np.flatnonzero(
        ~is_first & (run_start_mask(left_bytes) | (left_bytes == _DIVERSE))
    )
    diverse_groups = np.unique(group_offsets.searchsorted(mismatches, side="right") - 1)
    sizes = group_offsets[diverse_groups + 1] - group_offsets[diverse_groups]
    candidates = concat_ranges(group_offsets[diverse_groups], sizes)
    starts = starts[candidates]
    left_bytes = left_bytes[candidates].tolist()
    suffixes = list(
        map(
            slice,
            starts.tolist(),
            offsets[offsets.searchsorted(starts, side="right")].tolist(),
        )
    )
    for group in starmap(slice, pairwise(lengths_to_offsets(sizes).tolist())):
        texts, positions, sorted_left = zip(
            *sorted(
                zip(
                    map(data.__getitem__, suffixes[group]),
                    starts[group],
                    left_bytes[group],
                )
            )
        )
        suffix_array = np.array(positions)
        for length, start, end in left_diverse_intervals(
            list(map(_common_prefix_length, texts, texts[1:])), sorted_left
        ):
            if length >= min_length:
                yield length, suffix_array[start:end]


def left_diverse_intervals(
    lcp_array: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (prefix length, start, end) for each left-diverse interval.

    `lcp_array[i]` is the LCP length of sorted suffixes i and i + 1, and `left_bytes[i]` is the byte before suffix i.
    """
    stack = [(0, 0, _DIVERSE)]
    for i, lcp in enumerate([*lcp_array, 0]):
        start, left_byte = i, left_bytes[i]
        while lcp < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _DIVERSE
            if left_byte == _DIVERSE:
                yield length, start, i + 1
        if lcp > stack[-1][0]:
            stack.append((lcp, start, left_byte))
        elif left_byte != stack[-1][2]:
            stack[-1] = lcp, stack[-1][1], _DIVERSE


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    if other.startswith(one):
        return length
    difference = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (difference.bit_length() + 7) // 8
