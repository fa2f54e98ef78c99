"""Pack document pieces into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open bins by remaining
capacity (gap) and places each piece so as to minimize the sum of the squared counts. This keeps a variety of gap
sizes available for later pieces to fill exactly. Since all pieces are known up front, they are processed longest
first, and a new bin is opened only when a piece fits in no open bin.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

_POSITION_COLUMNS = ("sequence_id", "offset")
_BIN_BITS = 32


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    n_pieces: int | None = None,
    shard_pieces: int = 32_768,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, overwriting those columns if present.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length fails the job.
    Duplicate rows are each packed. Pieces are hash-partitioned into shards of about `shard_pieces` rows, and each
    shard is streamed through one task in a fixed order, so the result is deterministic. Each shard wastes about one
    sequence of capacity. Pass an estimate as `n_pieces`, such as the document count, to avoid a count job.
    """
    pieces = pieces.drop(*_POSITION_COLUMNS)
    n_shards = (pieces.count() if n_pieces is None else n_pieces) // shard_pieces + 1

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(
            capacity, first_bin=TaskContext.get().partitionId() << _BIN_BITS
        )
        for batch in batches:
            positions = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            )
            yield pa.record_batch(
                [*batch.columns, *positions.reshape(-1, 2).T],
                [*batch.schema.names, *_POSITION_COLUMNS],
            )

    return (
        pieces.repartitionById(
            n_shards, pmod(F.hash("doc_id", "piece", "length"), n_shards)
        )
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
        .mapInArrow(
            pack_shard,
            StructType(
                [
                    *pieces.schema,
                    *(StructField(name, LongType()) for name in _POSITION_COLUMNS),
                ]
            ),
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `ids` and the ordered `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.offset AS offsets"),
    )


class SumOfSquaresPacker:
    """Bin packer that tracks open bins by gap, and the sum-of-squares cost of removing or adding a bin at each gap."""

    _NEW_BIN, _NO_BIN = 1 << 40, 1 << 41

    def __init__(self, capacity: int, first_bin: int = 0):
        self._capacity = capacity
        self._next_bin = first_bin
        self._bins: list[list[int]] = [[] for _ in range(capacity)]
        self._leaving = np.append(np.full(capacity, self._NO_BIN), self._NEW_BIN)
        self._entering = np.append(0, np.ones(capacity, np.int64))

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin ID and offset. Ties are broken by the tightest fit."""
        if length not in range(1, self._capacity + 1):
            raise ValueError(
                f"A piece of length {length} doesn't fit a sequence of {self._capacity}."
            )
        remaining = int((self._leaving[length:] + self._entering[:-length]).argmin())
        gap = remaining + length
        if gap == self._capacity:
            bin_id, self._next_bin = self._next_bin, self._next_bin + 1
        else:
            bin_id = self._bins[gap].pop()
            self._recount(gap)
        if remaining:
            self._bins[remaining].append(bin_id)
            self._recount(remaining)
        return bin_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._bins[gap])
        self._leaving[gap] = (count - 1) ** 2 - count**2 if count else self._NO_BIN
        self._entering[gap] = (count + 1) ** 2 - count**2
