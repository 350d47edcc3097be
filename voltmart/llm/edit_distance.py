"""Levenshtein distance, optimized for similar strings."""

from __future__ import annotations

import math
from itertools import product
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Numbers of words to skip in each string to realign after a mismatch, smallest first.
_SKIPS = sorted(
    product(range(5), repeat=2), key=lambda skips: (max(skips), -min(skips))
)[1:]
_COLUMNS_PER_TEST = 32
_CACHED_DIAGONALS = 2**16


class StringSlices(NamedTuple):
    """Strings stored as slices of a shared array of character ``codes``."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> StringSlices:
        return StringSlices(self.codes, self.starts[rows], self.lengths[rows])

    def windows(self, offsets: np.ndarray | int, width: int) -> np.ndarray:
        """Return ``width`` codes per string, starting at its offset. Out-of-bounds positions hold arbitrary values."""
        return self.codes.take(
            (self.starts + offsets)[:, None] + np.arange(width), mode="clip"
        )


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the strings differ by at most ``max_edits`` character insertions, deletions and substitutions."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    # Try the word-level upper bound first: it runs in linear time and usually suffices for long lines.
    return (
        _within_edits_by_words(left.split(" "), right.split(" "), max_edits)
        or edit_distance(left, right, max_edits) <= max_edits
    )


def _within_edits_by_words(left: list[str], right: list[str], max_edits: int) -> bool:
    """Return whether ``max_edits`` covers replacing each mismatched span in full, up to the next two matching words."""
    edits, i, j, left_len, right_len = 0, 0, 0, len(left), len(right)
    while i < left_len and j < right_len:
        left_skip = right_skip = 1
        if left[i] != right[j]:
            alignments = (
                (a, b)
                for a, b in _SKIPS
                if left[i + a : i + a + 2] == right[j + b : j + b + 2]
            )
            left_skip, right_skip = next(alignments, (1, 1))
            old = left[i : i + left_skip]
            new = right[j : j + right_skip]
            # A pure insertion or deletion costs one extra edit for the separating space.
            edits += max(len(" ".join(old)), len(" ".join(new))) + (not old or not new)
            if edits > max_edits:
                return False
        i, j = i + left_skip, j + right_skip
    return edits + sum(len(word) + 1 for word in left[i:] + right[j:]) <= max_edits


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """Compute the Levenshtein distance with the bit-vector algorithm of Myers (1999).

    If the distance exceeds ``limit``, the result also exceeds ``limit`` but may not be exact.
    """
    for _ in range(2):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    text, pattern = sorted((left, right), key=len)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position

    # Bit i of ``v_pos`` or ``v_neg`` marks a vertical delta of +1 or -1 at row i of the current column.
    # ``h_pos`` and ``h_neg`` hold the horizontal deltas.
    full_mask = (1 << len(pattern)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern) - len(text)
    for start in range(0, len(text), _COLUMNS_PER_TEST):
        column = min(start + _COLUMNS_PER_TEST, len(text))
        for char in text[start:column]:
            matches = char_masks.get(char, 0) | v_neg
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
            h_pos = (v_neg | (diag_zero | v_pos) ^ full_mask) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | (diag_zero | h_pos) ^ full_mask) & full_mask
            v_neg = h_pos & diag_zero & full_mask
        # Values never decrease along the diagonal that ends in the result, so it is safe to exit early.
        prefix_mask = full_mask >> (len(text) - column)
        distance = (
            column
            + (v_pos & prefix_mask).bit_count()
            - (v_neg & prefix_mask).bit_count()
        )
        if distance > limit:
            break
    return distance


def pairs_within_edits(
    longer: StringSlices, shorter: StringSlices, max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose edit distance is at most their ``max_edits``.

    Each string in ``shorter`` must be no longer than the corresponding string in ``longer``.
    """
    is_within = longer.lengths - shorter.lengths <= max_edits
    # Each pair needs one bit per reachable diagonal, plus a guard bit to stop carries. Batch pairs of similar width.
    widths = (max_edits + 9) // 8 * 8
    width_buckets = np.frexp(widths)[1]
    for bucket in np.unique(width_buckets[is_within]):
        [pairs] = np.nonzero(is_within & (width_buckets == bucket))
        width = widths[pairs].max()
        for rows in np.array_split(pairs, len(pairs) * width // _CACHED_DIAGONALS + 1):
            is_within[rows] = _within_band(
                longer.take(rows), shorter.take(rows), max_edits[rows], width
            )
    return is_within


def _within_band(
    longer: StringSlices, shorter: StringSlices, max_edits: np.ndarray, width: int
) -> np.ndarray:
    """Run the banded bit-vector algorithm (Hyyrö, 2003), packing each pair into a ``width``-bit lane of one integer."""

    def low_bit_masks(counts: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.arange(width) < counts[:, None], bitorder="little"
        ).reshape(-1, width // 8)

    def pack_lanes(lanes: np.ndarray) -> int:
        return int.from_bytes(lanes.tobytes(), "little")

    def unpack_lanes(packed: int) -> np.ndarray:
        return np.frombuffer(
            packed.to_bytes(len(active) * width // 8, "little"), np.uint8
        ).reshape(-1, width // 8)

    length_diffs, active = longer.lengths - shorter.lengths, np.arange(len(max_edits))
    # The band starts ``band_offset`` diagonals above the main diagonal; ``top_distance`` is the distance at that edge.
    band_offset = top_distance = (max_edits + length_diffs) // 2
    band_masks = low_bit_masks(np.full(len(max_edits), width - 1))
    prefix_masks = low_bit_masks(band_offset - length_diffs)
    top_masks, neg_lanes = low_bit_masks(np.ones(len(max_edits))), low_bit_masks(
        band_offset
    )
    pos_lanes, is_within, column = (
        band_masks ^ neg_lanes,
        np.zeros(len(max_edits), bool),
        0,
    )
    while len(active):
        text = longer.take(active).windows(column, _COLUMNS_PER_TEST)
        pattern = shorter.take(active).windows(
            column - band_offset[active], _COLUMNS_PER_TEST + width - 1
        )
        eq_masks = sliding_window_view(pattern, width, axis=1) == text[:, :, None]
        eq_masks = np.packbits(eq_masks, bitorder="little").reshape(*text.shape, -1)
        # Treat positions past the end of a text as matches so that its distances stay unchanged.
        eq_masks[
            column + np.arange(_COLUMNS_PER_TEST) >= longer.lengths[active, None]
        ] = 0xFF
        full_mask, top_mask, v_pos, v_neg = map(
            pack_lanes, (band_masks[active], top_masks[active], pos_lanes, neg_lanes)
        )
        zero_cost_steps = 0
        for lanes in eq_masks.swapaxes(0, 1):
            matches = pack_lanes(lanes) | v_neg
            diag_zero = ((((matches & v_pos) + v_pos) ^ v_pos) | matches) & full_mask
            h_pos = v_neg | (diag_zero | v_pos) ^ full_mask
            diag_shifted = diag_zero >> 1 & full_mask
            v_pos = v_pos & diag_zero | (diag_shifted | h_pos) ^ full_mask
            v_neg = diag_shifted & h_pos
            zero_cost_steps += diag_zero & top_mask
        column, pos_lanes, neg_lanes = (
            column + _COLUMNS_PER_TEST,
            unpack_lanes(v_pos),
            unpack_lanes(v_neg),
        )
        top_distance = (
            top_distance + _COLUMNS_PER_TEST - unpack_lanes(zero_cost_steps)[:, 0]
        )
        n_pos, n_neg = (
            np.bitwise_count(arr & prefix_masks[active]).sum(axis=1, dtype=int)
            for arr in (pos_lanes, neg_lanes)
        )
        is_within[active] = top_distance + n_pos - n_neg <= max_edits[active]
        undecided = is_within[active] & (column < longer.lengths[active])
        active, top_distance, pos_lanes, neg_lanes = (
            arr[undecided] for arr in (active, top_distance, pos_lanes, neg_lanes)
        )
    return is_within
