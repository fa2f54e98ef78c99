"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from forecourt.llm.arrays import (
    run_start_mask,
    concat_texts,
    split_at_offsets,
    iter_memoryviews,
)

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes in ascending order, along with their original indices.

    Sorting with the index packed into the low bits is several times faster than `argsort`, which is only needed
    as a rare fallback.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes[order]
    return sorted_hashes, order


def sliding_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash over each window of `window_size` unsigned values."""
    n_windows = len(values) - window_size + 1
    if n_windows <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(values), _HASH_MULTIPLIERS[1], np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers.cumprod(out=powers), out=prefix_sums[1:])
    hashes = prefix_sums.cumsum(out=prefix_sums)[window_size:] - prefix_sums[:n_windows]
    hashes *= powers[n_windows - 1 :: -1]
    hashes *= np.uint64(pow(_HASH_MULTIPLIERS[1], -n_windows, 1 << 64))
    return hashes


def combined_hash(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = left.view(np.uint64) * np.uint64(_HASH_MULTIPLIERS[0])
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(_HASH_MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _is_not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


class Words:
    """Splits texts into words: runs of bytes matching `is_word_byte`, by default anything but ASCII whitespace.

    `data` holds the newline-terminated texts at `text_offsets`. Word i is `data[starts[i]:ends[i]]` and is
    identified by the 64-bit hash `hashes[i]`. `offsets` gives each text's range of word indices.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = _is_not_white_space,
    ):
        self.data, self.text_offsets = concat_texts(texts, b"\n")
        self._edges = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = self._edges.searchsorted(self.text_offsets) // 2
        self.hashes = self._hashes()

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, in ascending hash order, and the inverse indices."""
        sorted_hashes, order = sort_hashes(self.hashes)
        is_first = run_start_mask(sorted_hashes)
        inverse = np.empty(len(order), np.int64)
        inverse[order] = is_first.cumsum() - 1
        return order[is_first], inverse

    def spelled(self, indices: np.ndarray) -> pa.LargeStringArray:
        """Return the words at `indices` as strings. The texts must be valid UTF-8."""
        return (
            split_at_offsets(self.data, np.append(self._edges, len(self.data)))
            .take(2 * indices)
            .view(pa.large_string())
        )

    def line_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line boundaries as byte offsets and as word offsets."""
        starts = np.append(0, np.flatnonzero(self.data == ord("\n")) + 1)
        return starts, self._edges.searchsorted(starts) // 2

    def _hashes(self) -> np.ndarray:
        """Hash each word. Length and first and last 8 bytes identify words of up to 16 bytes; longer ones use xxHash."""
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        hashes = combined_hash(
            lengths,
            uint64_windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        )
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] = combined_hash(
            hashes[long_idx], uint64_windows[self.ends[long_idx] - 8]
        )
        long_idx = long_idx[lengths[long_idx] > 16]
        hashes[long_idx] = list(
            map(
                xxhash.xxh3_64_intdigest,
                iter_memoryviews(self.data, self.starts[long_idx], self.ends[long_idx]),
            )
        )
        return hashes
