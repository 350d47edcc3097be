"""Vectorised range coding, in which one numpy operation advances thousands of independent coders (lanes).

Each lane narrows a 62-bit interval and renormalises 32 bits at a time. A symbol is specified as the subinterval
``[low, low + width)`` of a ``total`` of at most 2^29.
"""

from __future__ import annotations

import numpy as np

from voltmart.llm.arrays import lengths_to_offsets

ALL_LANES = slice(None)
Lanes = np.ndarray | slice

_KEPT_BITS, _WORD_BITS = 30, 32
_NARROW = 1 << _KEPT_BITS
_WORD = (1 << _WORD_BITS) - 1


class RangeEncoder:
    def __init__(self, num_lanes: int):
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, _NARROW << _WORD_BITS, np.int64)
        self._emitted: list[tuple[np.ndarray, np.ndarray]] = []

    def put(
        self,
        low: np.ndarray,
        width: np.ndarray,
        total: np.ndarray | int,
        lanes: Lanes = ALL_LANES,
    ) -> None:
        """Encode one symbol in each of the given lanes."""
        unit = self._range[lanes] // total
        self._low[lanes] += unit * low
        self._range[lanes] = unit * width
        [renorm_lanes] = (self._range < _NARROW).nonzero()
        renorm_low = self._low[renorm_lanes]
        self._emitted.append((renorm_lanes, renorm_low >> _KEPT_BITS))
        self._low[renorm_lanes] = (renorm_low & (_NARROW - 1)) << _WORD_BITS
        self._range[renorm_lanes] <<= _WORD_BITS

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the encoded words, concatenated in lane order, and the word count per lane."""
        self._emitted.append((np.arange(len(self._low)), -(-self._low >> _KEPT_BITS)))
        counts = np.bincount(
            np.concatenate([lanes for lanes, _ in self._emitted]),
            minlength=len(self._low),
        )
        words = np.empty(counts.sum(), np.int64)
        cursor = lengths_to_offsets(counts)
        for lanes, values in self._emitted:
            words[cursor[lanes]] = values
            cursor[lanes] += 1
        # Propagate each word's carry (33rd bit) into the previous word. The first word of a lane never has a carry.
        while len(carry_indices := np.flatnonzero(words > _WORD)):
            words[carry_indices] &= _WORD
            words[carry_indices - 1] += 1
        return words, counts


class RangeDecoder:
    def __init__(self, words: np.ndarray, counts: np.ndarray):
        padded = np.insert(words.astype(np.int64), lengths_to_offsets(counts)[1:], 0)
        self._windows = padded[:-1] << _KEPT_BITS | padded[1:] >> (
            _WORD_BITS - _KEPT_BITS
        )
        self._cursor = lengths_to_offsets(counts + 1)[:-1]
        self._code = self._windows[self._cursor]
        self._range = np.full(len(counts), _NARROW << _WORD_BITS, np.int64)

    def peek(self, total: np.ndarray | int, lanes: Lanes = ALL_LANES) -> np.ndarray:
        """Return, per lane, a value in the next symbol's subinterval of ``total``. Must be followed by ``take``."""
        self._range[lanes] //= total
        return self._code[lanes] // self._range[lanes]

    def take(
        self, low: np.ndarray, width: np.ndarray, lanes: Lanes = ALL_LANES
    ) -> None:
        """Consume the symbols identified by the preceding ``peek``."""
        self._code[lanes] -= self._range[lanes] * low
        self._range[lanes] *= width
        [renorm_lanes] = (self._range < _NARROW).nonzero()
        self._cursor[renorm_lanes] = cursor = self._cursor[renorm_lanes] + 1
        self._code[renorm_lanes] = (
            self._code[renorm_lanes] << _WORD_BITS | self._windows[cursor] & _WORD
        )
        self._range[renorm_lanes] <<= _WORD_BITS
