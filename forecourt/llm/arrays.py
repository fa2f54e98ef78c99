"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer `values` in each segment. Empty segments sum to zero."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def concat_texts(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, appending `terminator` to each, and return the bytes and offsets."""
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` at `offsets` into an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_memoryviews(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    """Iterate over memoryviews of `data[start:end]` for each start and end pair."""
    return map(memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist()))
