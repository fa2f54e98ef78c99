"""A byte-level BPE tokenizer built from two deterministic transducers, run by composing per-chunk state maps.

`PreTokenizer` marks the start of each piece matched by the tokenizer's split pattern. `BpeTransducer` reads a piece
byte by byte, and each transition records the number of tokens it emits. Neither scans a text sequentially: each
chunk is reduced to a map from entry state to exit state, and a parallel prefix scan composes the maps
(Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

from collections.abc import Callable, Sequence
from enum import IntEnum
from functools import reduce
from itertools import pairwise, repeat
from operator import and_

import numpy as np
import pandas as pd

from forecourt.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


def prefix_scan(
    maps: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of `maps` under `compose`, in O(log n) vectorized steps and O(n) work."""
    if len(maps) < 2:
        return maps
    pairs = prefix_scan(compose(maps[:-1:2], maps[1::2]), compose)
    scanned = maps.copy()
    scanned[1::2] = pairs
    scanned[2::2] = compose(pairs[: (len(maps) - 1) // 2], maps[2::2])
    return scanned


# Character classes of the split pattern. FENCE is a non-text sentinel for the end of a document or a special token.
Kind = IntEnum(
    "Kind", "LETTER STMD RV E L DIGIT OTHER QUOTE SPACE BLANK FENCE", start=0
)
_State = IntEnum(
    "_State", "START LETTERS DIGITS OTHERS QUOTE QUOTE_RV QUOTE_L SPACE BLANK", start=0
)
_STARTS_HERE, _STARTED_BEFORE = 1, 2

_RUN_OF = {
    **dict.fromkeys((Kind.LETTER, Kind.STMD, Kind.RV, Kind.E, Kind.L), _State.LETTERS),
    Kind.DIGIT: _State.DIGITS,
    Kind.OTHER: _State.OTHERS,
    Kind.QUOTE: _State.OTHERS,
    Kind.SPACE: _State.SPACE,
    Kind.BLANK: _State.BLANK,
    Kind.FENCE: _State.START,
}
_CONTRACTIONS = {
    (_State.QUOTE, Kind.STMD): _State.START,
    (_State.QUOTE, Kind.RV): _State.QUOTE_RV,
    (_State.QUOTE, Kind.L): _State.QUOTE_L,
    (_State.QUOTE_RV, Kind.E): _State.START,
    (_State.QUOTE_L, Kind.L): _State.START,
}


def _split_step(state: _State, kind: Kind) -> tuple[_State, int]:
    run_state = _RUN_OF[kind]
    whitespace_states = (_State.SPACE, _State.BLANK)
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state == _State.QUOTE:
        return _split_step(_State.OTHERS, kind)
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        next_state, flags = _split_step(_State.LETTERS, kind)
        return next_state, flags | _STARTED_BEFORE
    new_piece_state = _State.QUOTE if kind == Kind.QUOTE else run_state
    if state in whitespace_states and kind != Kind.FENCE:
        if run_state in whitespace_states:
            return run_state, 0
        # Split off the last whitespace character: a space prefixes the next piece, any other forms its own piece.
        return (
            (run_state, _STARTED_BEFORE)
            if state == _State.SPACE
            else (new_piece_state, _STARTED_BEFORE | _STARTS_HERE)
        )
    return (
        (run_state, 0)
        if state == run_state != _State.START
        else (new_piece_state, _STARTS_HERE)
    )


class PreTokenizer:
    r"""Transducer for the pattern 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+.

    The state space is small enough to enumerate every possible chunk state map and compose them by table lookup.
    """

    def __init__(self):
        transitions = np.array(
            [[_split_step(state, kind) for state in _State] for kind in Kind], np.uint8
        )
        char_maps = [
            tuple(next_states) for next_states in transitions[:, :, 0].tolist()
        ]
        maps = list(dict.fromkeys(char_maps))
        for first in maps:
            maps += sorted(
                {_compose_state_maps(first, second) for second in char_maps} - set(maps)
            )
        map_ids = {state_map: i for i, state_map in enumerate(maps)}
        self._map_of_kind = np.array(
            [map_ids[state_map] for state_map in char_maps], np.uint8
        )
        self._composed = np.array(
            [
                [map_ids[_compose_state_maps(first, second)] for second in maps]
                for first in maps
            ],
            np.uint8,
        )
        self._marks = transitions[
            :, [state_map[_State.START] for state_map in maps], 1
        ].T.copy()

    def starts(self, kinds: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a piece, given each character's `Kind`."""
        prefix_maps = prefix_scan(
            self._map_of_kind.take(kinds),
            lambda first, second: _lookup_cells(self._composed, first, second),
        )
        flags = np.append(
            np.uint8(_STARTS_HERE),
            _lookup_cells(self._marks, prefix_maps[:-1], kinds[1:]),
        )
        flags[:-1] |= flags[1:] // _STARTED_BEFORE
        return (flags & _STARTS_HERE).view(bool)


def _compose_state_maps(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


_FLUSH, _SYMBOLS, _NO_MERGE = 256, 257, 1 << 62
# About 110 MB per worker. Above this limit, the cache is cleared and transitions are recompiled on demand.
_MAX_TRANSITIONS = 600_000


class BpeTransducer(dict):
    """Transducer that counts BPE tokens, compiling transitions lazily.

    A state is the buffer of bytes whose tokenization may still change with further input; a proper merge list
    bounds its size (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For any continuation of a
    piece, some token starts at a position where the rest of the buffer is a token prefix, and BPE tokenizes the
    bytes before a token independently of what follows. Token boundaries shared by all such candidate positions
    are therefore final, and the tokens before them are emitted.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]], chunk_bytes: int):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._can_grow = {
            token[:end] for token in map(b"".join, merges) for end in range(len(token))
        }
        self._chunk_bytes = chunk_bytes
        self._forget()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each piece of `data`. Pieces must be non-empty."""
        if len(self) > _MAX_TRANSITIONS:
            self._forget()
        counts = np.zeros(len(offsets) - 1, np.int64)
        is_long = np.diff(offsets) > self._chunk_bytes
        # Process short pieces separately from long ones, so their state maps need only one entry.
        for mask in filter(np.any, (~is_long, is_long)):
            starts = offsets[:-1][mask]
            ends = offsets[1:][mask]
            chunk_offsets = lengths_to_offsets(-((starts - ends) // self._chunk_bytes))
            prefix_maps = prefix_scan(
                self._state_maps(data, starts, ends, chunk_offsets),
                _compose_with_counts,
            )
            counts[mask] = np.diff(prefix_maps[chunk_offsets[1:] - 1, 0, 1], prepend=0)
        return counts

    def _state_maps(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the exit state and emitted token count for each chunk and entry state.

        At a given position in a piece, the buffer length identifies the state. The maps cover every buffer
        length reachable at the end of any chunk, starting from an empty buffer.
        """
        piece_idx = offsets_to_segment_ids(offsets)
        piece_starts = starts[piece_idx]
        piece_ends = ends[piece_idx]
        chunk_starts = (
            piece_starts + concat_ranges(0, np.diff(offsets)) * self._chunk_bytes
        )
        chunk_ends = np.minimum(chunk_starts + self._chunk_bytes, piece_ends)
        is_last = chunk_ends == piece_ends
        buffer_lengths = [0]
        entries = []
        for buffer_length in buffer_lengths:
            states = np.zeros(len(chunk_starts), np.int64)
            self._run(
                states,
                data,
                np.maximum(chunk_starts - buffer_length, piece_starts),
                chunk_starts,
            )
            counts = self._run(states, data, chunk_starts, chunk_ends)
            counts[is_last] += self._step(states[is_last], _FLUSH)[1]
            exit_lengths = np.zeros(len(chunk_starts), np.int64)
            exit_lengths[~is_last] = [
                len(self._held[state]) for state in states[~is_last].tolist()
            ]
            buffer_lengths += np.setdiff1d(exit_lengths, buffer_lengths).tolist()
            entries.append(
                np.column_stack(
                    [pd.Index(buffer_lengths).get_indexer(exit_lengths), counts]
                ).astype(np.int32)
            )
        return np.stack(entries, axis=1)

    def _run(
        self, states: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Advance `states` in place, in lockstep over their byte ranges, and return the emitted token counts."""
        counts = np.zeros(len(states), np.int64)
        active_idx = np.arange(len(states))
        lengths = ends - starts
        for pos in range(lengths.max()):
            active_idx = active_idx[lengths[active_idx] > pos]
            states[active_idx], emitted = self._step(
                states[active_idx], data[starts[active_idx] + pos]
            )
            counts[active_idx] += emitted
        return counts

    def _step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        inverse, keys = pd.factorize(states * _SYMBOLS + symbols)
        transitions = np.fromiter(
            map(self.__getitem__, keys.tolist()), np.int64, len(keys)
        )[inverse]
        return transitions >> 24, transitions & 0xFFFFFF

    def __missing__(self, key: int) -> int:
        """Compile and cache a transition. A state has one token boundary bitmask per candidate token start."""
        state, symbol = divmod(key, _SYMBOLS)
        if symbol == _FLUSH:
            next_state = 0
            final_boundaries = self._options[state][-1]
        else:
            buffer = self._held[state] + bytes((symbol,))
            candidates = [
                mask
                for mask in self._options[state]
                if buffer[mask.bit_length() - 1 :] in self._can_grow
            ]
            candidates.append(self._cuts(buffer))
            final_boundaries = reduce(and_, candidates)
            emitted_bytes = final_boundaries.bit_length() - 1
            next_state = self._state_of.setdefault(
                remainder := buffer[emitted_bytes:], len(self._held)
            )
            if next_state == len(self._held):
                self._held.append(remainder)
                self._options.append(
                    tuple(mask >> emitted_bytes for mask in candidates)
                )
        self[key] = transition = next_state << 24 | final_boundaries.bit_count() - 1
        return transition

    def _cuts(self, piece: bytes) -> int:
        tokens = [piece[pos : pos + 1] for pos in range(len(piece))]
        while ranks := list(map(self._ranks.get, pairwise(tokens), repeat(_NO_MERGE))):
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            pos = ranks.index(min_rank)
            tokens[pos] += tokens.pop(pos + 1)
        boundaries = 1
        for token in reversed(tokens):
            boundaries = boundaries << len(token) | 1
        return boundaries

    def _forget(self) -> None:
        self.clear()
        self._held, self._options, self._state_of = [b""], [(1,)], {b"": 0}


def _compose_with_counts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    composed = np.take_along_axis(second, first[:, :, :1], axis=1)
    composed[:, :, 1] += first[:, :, 1]
    return composed
