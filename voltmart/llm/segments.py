"""Generate candidate pairs of lines for an edit similarity join, with no false negatives.

Each line is split into segments with two signatures each. A similar line matches both signatures of an unedited
segment, and still one of a segment with a single edit: its prefix, its suffix, or its two ends around a gap. Each edit
therefore destroys at most one signature, leaving at least (signatures - edits) matches. These can be chosen so that
each has no more edits than signatures before it, and likewise after it (Li et al., "Pass-Join", 2011), which limits
the positions to probe. A signature is a third longer than disjoint segments could be, so it is far more selective.

An inverted index finds the lines that match a signature near its position. Pairs with enough matches go through an
edit distance check that stops once the edit budget is exhausted. Hash collisions affect only the running time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from voltmart.llm.arrays import (
    flatten_utf8,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slices_by_weight,
)
from voltmart.llm.edit_distance import StringSlices, pairs_within_edits

# Bulk comparison is cheaper once a line's candidates exceed this fraction of all lines.
BULK_SHARE = 1 / 32
# A segment needs two characters between its ends, and a signature must fit in a 64-bit integer.
_NARROWEST, _WIDEST, _GRAM = 4, 12, 8
_EXTRA_MARKS = 3
_ZONES = 32
# Index key layout, from the least significant bit: line index, zone (position bucket), gram hash.
_ZONE_AT, _HASH_AT = 32, 37
_CACHED_CHARS = 2**18
_CACHED_HITS = 2**16
_CACHED_ENTRIES = 2**14
_MAX_BUFFERED_PAIRS = 2**15
# Edit distance is quadratic in the length, so longer lines are left to the caller's linear-time checks.
_MAX_EDIT_DISTANCE_CHARS = 2**10
# Processing one index hit costs about as much as comparing a line against this many characters by matrix product.
_CHARS_PER_HIT = 32
# Histogram bin count, and the length from which comparing character histograms is much cheaper than that product.
_TALLIES, _SHORTEST_TALLIED = 64, 2**9
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(similarity: float, lengths: np.ndarray) -> np.ndarray:
    """Return, for each line length, the maximum edit distance to a similar line of equal or shorter length."""
    return ((1 - similarity) * lengths + 1e-9).astype(np.int64)


def _min_significant_marks(length: int) -> int:
    """Return a signature count above what unrelated lines of this length typically share."""
    return max(2 + length // 150, _EXTRA_MARKS)


def _segment_sizes(similarity: float, lengths: np.ndarray) -> np.ndarray:
    """Return segment sizes that give a few more signatures than edits. Sizes are non-decreasing in line length."""
    max_sizes = 2 * lengths / ((1 - similarity) * lengths + _EXTRA_MARKS + 0.5)
    return np.clip(max_sizes, _NARROWEST, _WIDEST).astype(np.int64)


class SortedLines:
    """Lines sorted by length. Lines with the same label are already connected and are never paired."""

    def __init__(
        self,
        texts: pa.Array,
        lengths: np.ndarray,
        labels: np.ndarray,
        similarity: float,
    ):
        self.texts = texts
        self.lengths = lengths.astype(np.int64)
        self.labels = labels
        self._similarity, self._starts = similarity, lengths_to_offsets(self.lengths)
        self._edits, self._sizes = allowed_edits(
            similarity, self.lengths
        ), _segment_sizes(similarity, self.lengths)
        self._index: _GramIndex | None = None
        # Keep only the low byte of each code point. This never increases the edit distance between lines.
        self._codes, (data, offsets) = np.zeros(
            self._starts[-1] + _GRAM, np.uint8
        ), flatten_utf8(texts)
        for rows in slices_by_weight(self.lengths, _CACHED_CHARS):
            utf32 = str(
                data[offsets[rows.start] : offsets[rows.stop]].data, "utf-8"
            ).encode("utf-32-le")
            self._codes[self._starts[rows.start] : self._starts[rows.stop]] = (
                np.frombuffer(utf32, "<u4")
            )

    def candidates(self, longer: SortedLines) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indices of probe lines in ``longer``, each with the indices of its candidate matches in ``self``.

        Either every line in ``longer`` is at least as long as every line here, or ``longer`` is ``self`` (a self-join)
        and each line is paired only with earlier ones. The inverted index is cached for the next call.
        """
        buffer, num_buffered = [], 0
        for rows in longer.blocks(0, len(longer.lengths)):
            length = longer.lengths[rows.start]
            first, end = self.lengths.searchsorted(
                [length - longer._edits[rows.start], length + 1]
            )
            fallback_probes, pairs = (
                self._search(longer, rows, first, end) if first < end else ((), ())
            )
            for probe in fallback_probes:
                [eligible] = np.nonzero(
                    self.labels[first : probe if longer is self else end]
                    != longer.labels[probe]
                )
                if len(
                    matches := self._with_like_characters(
                        longer, probe, first + eligible
                    )
                ):
                    yield probe, matches
            for probes, matches in pairs:
                in_range = (first <= matches) & (
                    matches < (probes if longer is self else end)
                )
                buffer.append(
                    np.stack([probes, matches])[
                        :, in_range & (self.labels[matches] != longer.labels[probes])
                    ]
                )
                if (
                    num_buffered := num_buffered + buffer[-1].shape[1]
                ) >= _MAX_BUFFERED_PAIRS:
                    yield from self._close(longer, *np.hstack(buffer))
                    buffer, num_buffered = [], 0
        if num_buffered:
            yield from self._close(longer, *np.hstack(buffer))

    def blocks(self, first: int, end: int) -> Iterator[slice]:
        """Yield slices of equal-length lines, each small enough to fit in the CPU cache."""
        for start, stop in pairwise(
            [*(first + np.flatnonzero(run_start_mask(self.lengths[first:end]))), end]
        ):
            step = _CACHED_CHARS // (self.lengths[start] + _GRAM) + 1
            yield from (
                slice(row, min(row + step, stop)) for row in range(start, stop, step)
            )

    def grams(self, rows: slice) -> np.ndarray:
        """Return a strided view of the 8-byte gram starting at each position of each line in a block."""
        shape = rows.stop - rows.start, self.lengths[rows.start]
        return np.ndarray(
            shape, "<u8", self._codes, self._starts[rows.start], strides=(shape[1], 1)
        )

    def _search(
        self, longer: SortedLines, rows: slice, first: int, end: int
    ) -> tuple[np.ndarray, Iterable[tuple[np.ndarray, np.ndarray]]]:
        """Probe the index with a block of ``longer``. Return the lines needing a full scan, and pairs for the rest."""
        length = longer.lengths[rows.start]
        max_edits = longer._edits[rows.start]
        # Smaller segments are also valid, so one index serves all batches of longer lines.
        size = int(min(longer._sizes[rows.start], self._sizes[-1]))
        probes = np.arange(rows.start, rows.stop)
        num_sigs = 2 * int(length // size)
        if num_sigs <= max_edits:
            return probes, ()
        index = self._index_for(size)
        shifts = _shift_bounds(
            num_sigs,
            max_edits,
            length - self.lengths[end - 1],
            length - self.lengths[first],
        )
        sig_ids, starts, hit_counts = index.find(longer.grams(rows), *shifts)
        hits_per_sig = np.zeros((len(probes), num_sigs), hit_counts.dtype)
        np.add.at(hits_per_sig.ravel(), sig_ids, hit_counts)
        # If there are more signatures than needed to reject unrelated lines, skip the ones with the most hits.
        min_shared = min(num_sigs - max_edits, _min_significant_marks(length))
        hits_per_sig *= (
            hits_per_sig
            <= np.sort(hits_per_sig, axis=1)[:, max_edits + min_shared - 1, None]
        )
        needs_scan = hits_per_sig.sum(axis=1) > index.characters // _CHARS_PER_HIT
        hits_per_sig[needs_scan] = 0
        pairs = index.often_hit(
            hits_per_sig,
            sig_ids,
            starts,
            hit_counts * (hits_per_sig.take(sig_ids) > 0),
            min_shared,
        )
        return probes[needs_scan], (
            (probes[block_rows], matches) for block_rows, matches in pairs
        )

    def _with_like_characters(
        self, longer: SortedLines, probe: int, matches: np.ndarray
    ) -> np.ndarray:
        """For a long probe line, drop candidates missing more of its characters than its edit budget allows.

        A line that repeats a few words has too many index hits to process, but its character histogram is selective.
        """
        if longer.lengths[probe] < _SHORTEST_TALLIED:
            return matches
        [probe_histogram] = longer._tally(slice(probe, probe + 1))
        overlap = np.minimum(self._tallies[matches], probe_histogram).sum(axis=1)
        return matches[overlap >= longer.lengths[probe] - longer._edits[probe]]

    @cached_property
    def _tallies(self) -> np.ndarray:
        return np.vstack(
            [
                self._tally(rows)
                for rows in slices_by_weight(self.lengths + _TALLIES, _CACHED_CHARS)
            ]
        )

    def _tally(self, rows: slice) -> np.ndarray:
        """Compute a binned character histogram for each line in ``rows``."""
        lengths = self.lengths[rows]
        codes = self._codes[self._starts[rows.start] : self._starts[rows.stop]]
        counts = np.bincount(
            parent_indices(lengths) * _TALLIES + codes % _TALLIES,
            minlength=len(lengths) * _TALLIES,
        )
        return counts.astype(np.int32).reshape(-1, _TALLIES)

    def _close(
        self, longer: SortedLines, probes: np.ndarray, matches: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group pairs by their sorted ``probes``, dropping pairs over the edit budget where that is cheap to check."""
        keep = np.bincount(probes)[probes] > BULK_SHARE * len(self.lengths)
        keep |= longer.lengths[probes] > _MAX_EDIT_DISTANCE_CHARS
        left, right = probes[~keep], matches[~keep]
        keep[~keep] = pairs_within_edits(
            longer._strings(left), self._strings(right), longer._edits[left]
        )
        probes, matches = probes[keep], matches[keep]
        [group_starts] = run_start_mask(probes).nonzero()
        return zip(probes[group_starts], np.split(matches, group_starts[1:]))

    def _strings(self, rows: np.ndarray) -> StringSlices:
        return StringSlices(self._codes, self._starts[rows], self.lengths[rows])

    def _index_for(self, size: int) -> _GramIndex:
        """Get or build the index over lines that can match a longer line with this segment size."""
        if self._index is None or self._index.size != size:
            self._index = None
            first = _segment_sizes(
                self._similarity, (self.lengths + 1) / self._similarity
            ).searchsorted(size)
            self._index = _GramIndex(
                self, first, self._sizes.searchsorted(size, "right"), size
            )
        return self._index


def _shift_bounds(
    num_sigs: int, max_edits: int, min_diff: int, max_diff: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's maximum backward and forward shift in lines shorter by ``min_diff`` to ``max_diff``."""
    sigs_before = np.arange(1, num_sigs, 2)
    sigs_after = sigs_before[::-1]
    backward = np.minimum(
        np.minimum(sigs_before, sigs_after + max_diff), (max_edits + max_diff) // 2
    )
    forward = np.minimum(
        np.minimum(sigs_before, sigs_after - min_diff), (max_edits - min_diff) // 2
    )
    return backward, np.maximum(forward, -backward)


class _GramIndex:
    """Positional inverted index from contiguous and gapped grams to lines, grouped by zone (position bucket).

    A segment of ``size`` characters has a middle and two ends. A contiguous (solid) gram is as long as one end plus the
    middle. A gapped gram is two ends separated by one character less than the middle. By trying each end both in place
    and shifted inward by one character, a gapped gram matches after any single edit to the middle.

    A gram has one slot per zone it occurs in, so the postings for any range of positions are a contiguous slice of
    ``_owners``. Its entry packs the index of its first slot in the high bits and a bitmap of its zones in the low bits.
    """

    def __init__(self, lines: SortedLines, first: int, end: int, size: int):
        self.size = size
        self.characters = int(lines.lengths[first:end].sum())
        self._lines = len(lines.lengths)
        self._end = min((size + 1) // 3, size // 2 - 1)
        self._bits = min(max(self.characters.bit_length() - 1, 8), 63 - _HASH_AT)
        avg_length = self.characters // (end - first) + 1
        self._zones = np.minimum(
            np.arange(lines.lengths[end - 1] + 1) * _ZONES // avg_length, _ZONES - 1
        )
        self._owners = np.empty(2 * self.characters, np.min_scalar_type(self._lines))
        self._entries = np.zeros((2, 2**self._bits), np.int64)
        self._edges = np.zeros(2 * self.characters + 1, np.uint32)
        self._slots = 0
        keys = np.empty(self.characters, np.int64)
        for entries, hash_fn in zip(self._entries, (self._solid, self._gapped)):
            num_keys = 0
            for rows in lines.blocks(first, end):
                hashes = self._shortened(hash_fn(lines.grams(rows)))
                block = keys[num_keys : num_keys + hashes.size].reshape(hashes.shape)
                num_keys = num_keys + hashes.size
                np.left_shift(hashes, _HASH_AT, out=block)
                block += self._zones[: block.shape[1]] << _ZONE_AT
                block += np.arange(rows.start, rows.stop)[:, None]
            keys[:num_keys].sort()
            self._enter(entries, keys[:num_keys])

    def find(
        self, grams: np.ndarray, backward: np.ndarray, forward: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Look up a block and return each matching posting range's block-wide signature id, start and length."""
        end_len, mid_len, positions = (
            self._end,
            self.size - 2 * self._end,
            np.arange(len(backward)) * self.size,
        )
        contiguous = np.stack(
            [
                grams[:, start :: self.size][:, : len(positions)]
                for start in (0, end_len)
            ],
            axis=1,
        )
        heads = _hashes(contiguous[:, :1] >> np.uint64([[0], [8]]), end_len)
        tails = (
            _hashes(
                contiguous[:, 1:] >> np.uint64([[8 * mid_len - 8], [8 * mid_len]]),
                end_len,
            )
            << 32
        )
        # Axes: line, gram variant, signature within the segment, segment.
        probe_keys = np.stack(
            [
                _hashes(contiguous, end_len + mid_len),
                heads + tails,
                heads + tails[:, ::-1],
            ],
            axis=1,
        )
        probe_keys = self._shortened(probe_keys)
        probe_keys[:, 1:] += 2**self._bits
        positions = positions + np.array([[0, end_len], [0, 1], [0, 1]])[:, :, None]
        start_mask = (1 << self._zones.take(positions - backward, mode="clip")) - 1
        end_mask = (2 << self._zones.take(positions + forward, mode="clip")) - 1

        entries = self._entries.take(probe_keys)
        matched = np.flatnonzero((entries & (end_mask - start_mask)) != 0)
        entries = entries.take(matched)
        rows = matched // positions.size
        num_sigs = positions[0].size
        matched -= rows * positions.size
        slots = entries >> _ZONES
        starts = self._edges.take(
            slots + np.bitwise_count(entries & start_mask.take(matched))
        )
        ends = self._edges.take(
            slots + np.bitwise_count(entries & end_mask.take(matched))
        )
        return (
            rows * num_sigs
            + np.tile(np.arange(num_sigs), len(positions)).take(matched),
            starts,
            ends - starts,
        )

    def often_hit(
        self,
        hits_per_sig: np.ndarray,
        sig_ids: np.ndarray,
        starts: np.ndarray,
        hit_counts: np.ndarray,
        min_shared: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (``hits_per_sig`` row, indexed line) pairs sharing at least ``min_shared`` signatures."""
        num_sigs = hits_per_sig.shape[1]
        sig_bits = num_sigs.bit_length()
        rows = sig_ids // num_sigs
        # Pack each hit into one integer: probe row, matched line and signature.
        dtype = (
            np.uint32
            if len(hits_per_sig) * self._lines << sig_bits < 2**32
            else np.uint64
        )
        packed_probes = (
            rows * ((self._lines << sig_bits) - num_sigs) + sig_ids
        ).astype(dtype)
        for batch in slices_by_weight(hits_per_sig.sum(axis=1), _CACHED_HITS):
            span = slice(*rows.searchsorted([batch.start, batch.stop]))
            hits = np.left_shift(
                self._owners.take(concat_ranges(starts[span], hit_counts[span])),
                sig_bits,
                dtype=dtype,
            )
            hits += packed_probes[span].repeat(hit_counts[span])
            hits.sort()
            pairs = hits[run_start_mask(hits)] >> sig_bits
            shifted = pairs[min_shared - 1 :]
            if len(frequent_pairs := shifted[shifted == pairs[: len(shifted)]]):
                yield np.divmod(
                    frequent_pairs[run_start_mask(frequent_pairs)].astype(np.int64),
                    self._lines,
                )

    def _solid(self, grams: np.ndarray) -> np.ndarray:
        width = self.size - self._end
        return _hashes(grams[:, : 1 - width], width)

    def _gapped(self, grams: np.ndarray) -> np.ndarray:
        end_hashes = _hashes(grams, self._end)
        tail_offset = self.size - self._end - 1
        heads = end_hashes[:, : 2 - self.size]
        return heads + (end_hashes[:, tail_offset : tail_offset + heads.shape[1]] << 32)

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        hashes >>= 64 - self._bits
        return hashes.view(np.int64)

    def _enter(self, entries: np.ndarray, keys: np.ndarray) -> None:
        """Insert sorted keys into the next free slots of the index."""
        offset = int(self._edges[self._slots])
        self._owners[offset : offset + len(keys)] = keys
        bounds = keys.searchsorted(
            np.arange(0, len(entries), _CACHED_ENTRIES) << _HASH_AT
        )
        for low, high in pairwise([*bounds, len(keys)]):
            slots = keys[low:high] >> _ZONE_AT
            [slot_starts] = run_start_mask(slots).nonzero()
            self._edges[self._slots : self._slots + len(slot_starts)] = slot_starts + (
                offset + low
            )
            slots = slots.take(slot_starts)
            grams = slots // _ZONES
            [gram_starts] = run_start_mask(grams).nonzero()
            bitmaps = np.diff(
                lengths_to_offsets(1 << (slots & (_ZONES - 1))).take(
                    np.append(gram_starts, len(slots))
                )
            )
            entries[grams.take(gram_starts)] = (
                self._slots + gram_starts
            ) << _ZONES | bitmaps
            self._slots += len(slot_starts)
        self._edges[self._slots] = offset + len(keys)


def _hashes(grams: np.ndarray, width: int) -> np.ndarray:
    """Hash the first ``width`` bytes of each gram. The hash is in the high bits of the result."""
    hashes = grams & np.uint64(2 ** (8 * width) - 1)
    hashes *= _HASH_MULTIPLIER
    return hashes
