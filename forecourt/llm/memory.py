"""Helpers for limiting executor off-heap memory used by in-flight Arrow batches and idle Python workers."""

import pyarrow as pa

from forecourt.operators.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    use_small_batches,
)

__all__ = [
    "BATCH_BYTES",
    "BATCH_BYTES_SETTING",
    "release_freed_memory",
    "use_small_batches",
]


def release_freed_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks, and allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # The system pool uses the C allocator, so this also releases memory freed by NumPy and the tokenizers.
    pa.system_memory_pool().release_unused()
