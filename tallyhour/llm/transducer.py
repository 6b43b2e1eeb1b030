"""Count a text's words, distinct words, capitals, symbols and code points in one pass over its bytes.

A finite-state transducer decodes UTF-8 and tracks whether it is inside a word. For each state and byte, a transition
table gives the next state and an output table gives the events to emit. The spans between word boundaries are
inserted into a hash table that compares their bytes, so hash collisions cannot merge distinct words.

The state after a byte depends only on the last three bytes. A buffer can therefore be split into thousands of lanes
that are processed together with vectorized table lookups, each starting three bytes early to recover its state.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tallyhour.llm.batches import flatten_texts, lengths_to_offsets, concat_ranges

COUNT_COLUMNS = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_code_points")

_WORD_EDGE = 1
_CAPITAL = 2
_SYMBOL = 4
_CONTINUATION = 8
_WHITE_SPACE = b" \t\n\v\f\r"
_MEMORY = 3

# Well-formed UTF-8 per the Unicode standard: maps each lead byte range to its required continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_CONTINUATIONS = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
# The state is None between words. Inside a word, it holds the byte ranges still expected for the current character.
_STATES = [None, (), *dict.fromkeys(_UTF8_CONTINUATIONS.values())]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Transducer:
    """Transition and output tables for a set of ASCII ``symbols``, indexed by ``256 * state + byte``."""

    def __init__(self, symbols: str):
        self._symbols = symbols.encode("ascii")
        transitions = [
            self._move(state, byte) for state in _STATES for byte in range(256)
        ]
        self._next = np.array(
            [256 * _STATES.index(state) for state, _ in transitions], np.intp
        )
        self._emitted = np.array([events for _, events in transitions], np.uint8)

    def _move(self, state: tuple | None, byte: int) -> tuple[tuple | None, int]:
        if state and byte in state[0]:
            return state[1:], _CONTINUATION
        expected = next(
            (
                ranges
                for lead_bytes, ranges in _UTF8_CONTINUATIONS.items()
                if byte in lead_bytes
            ),
            (),
        )
        next_state = None if byte in _WHITE_SPACE else expected
        is_boundary = (state is None) != (next_state is None)
        return next_state, _WORD_EDGE * is_boundary | _CAPITAL * (
            65 <= byte <= 90
        ) | _SYMBOL * (byte in self._symbols)

    def _events(self, data: np.ndarray) -> np.ndarray:
        lane_bytes = math.isqrt(len(data)) // 4 + _MEMORY
        n_lanes = len(data) // lane_bytes + 1
        padded = np.pad(
            data,
            (_MEMORY, n_lanes * lane_bytes - len(data)),
            constant_values=_WHITE_SPACE[0],
        )
        states = np.zeros(n_lanes, np.intp)
        events = np.empty((_MEMORY + lane_bytes, n_lanes), np.uint8)
        for step, step_events in enumerate(events):
            indices = states + padded[step::lane_bytes][:n_lanes]
            states, step_events[:] = self._next.take(indices), self._emitted.take(
                indices
            )
        return events[_MEMORY:].T.ravel()[: len(data)]

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the ``COUNT_COLUMNS`` of each text.

        A malformed sequence counts as one code point, as its replacement character would.
        """
        data, offsets = flatten_texts(texts)
        # Append a space to each text to terminate its last word and reset the state.
        data = np.insert(data, offsets[1:], _WHITE_SPACE[0])
        bounds = offsets + np.arange(len(offsets))
        events = self._events(data)
        word_bounds, capitals, symbols, continuations = (
            np.flatnonzero(events & event != 0)
            for event in (_WORD_EDGE, _CAPITAL, _SYMBOL, _CONTINUATION)
        )

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, bounds))

        n_words = count_per_text(word_bounds) // 2
        n_distinct = _count_distinct(
            _ByteSpans(data, word_bounds[::2], word_bounds[1::2]), n_words
        )
        n_code_points = np.diff(offsets) - count_per_text(continuations)
        columns = [
            n_words,
            n_distinct,
            count_per_text(capitals),
            count_per_text(symbols),
            n_code_points,
        ]
        return pa.StructArray.from_arrays(columns, COUNT_COLUMNS)


class _ByteSpans:
    """Non-empty byte spans, read in 8-byte chunks."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        self._lengths = stops - starts
        self._n_pieces = (self._lengths + 7) >> 3
        self._first_piece = lengths_to_offsets(self._n_pieces)[:-1]
        self._depths = 8 * concat_ranges(0, self._n_pieces)
        sliding_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
        self._pieces = sliding_view[np.repeat(starts, self._n_pieces) + self._depths]
        self._pieces[self._first_piece + self._n_pieces - 1] &= _LOW_BYTE_MASKS[
            ((self._lengths - 1) & 7) + 1
        ]

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each span."""
        mixed = (self._pieces + self._depths.view(np.uint64)) * _HASH_MULTIPLIER
        mixed ^= mixed >> 32
        return np.add.reduceat(mixed * _HASH_MULTIPLIER, self._first_piece) >> 32

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_equal = self._lengths[left] == self._lengths[right]
        n_compared = self._n_pieces[left] * is_equal
        pairs = np.repeat(np.arange(len(left)), n_compared)
        chunk_indices = concat_ranges(0, n_compared)
        left_chunks, right_chunks = (
            self._pieces[self._first_piece[side][pairs] + chunk_indices]
            for side in (left, right)
        )
        is_equal[pairs[left_chunks != right_chunks]] = False
        return is_equal


def _count_distinct(words: _ByteSpans, n_words: np.ndarray) -> np.ndarray:
    """Count each text's distinct words as the occupied slots of a per-text hash table with linear probing."""
    table_sizes = 2 * n_words + 1
    bounds = lengths_to_offsets(table_sizes)
    text_ids = np.repeat(np.arange(len(n_words)), n_words)
    table = np.full(bounds[-1], -1)
    pending = np.arange(len(text_ids))
    slots = bounds[text_ids] + (
        words.hashes().view(np.int64) * table_sizes[text_ids] >> 32
    )
    while len(pending):
        # When several words probe the same free slot, one is inserted and the others are compared with it.
        free = np.flatnonzero(table[slots] < 0)
        table[slots[free]] = pending[free]
        not_inserted = np.flatnonzero(table[slots] != pending)
        collisions = not_inserted[
            ~words.equal(pending[not_inserted], table[slots[not_inserted]])
        ]
        pending = pending[collisions]
        slots = slots[collisions] + 1
        slots = np.where(
            slots < bounds[text_ids[pending] + 1], slots, bounds[text_ids[pending]]
        )
    return np.add.reduceat(table >= 0, bounds[:-1], dtype=np.int64)
