"""Compress a sequence of token ids into a self-contained block using adaptive context mixing and range coding.

A block is split into lanes of consecutive ids. Each step encodes one id per lane, and all lanes update a shared model
that is reset for every block. The model uses only integer arithmetic, so decoding is deterministic across machines.

Block layout (little-endian):

    4 bytes        "VTB1"
    4 x uint32     number of ids, largest id + 1, number of lanes, CRC-32 of the ids as uint32
    lanes x uint16 number of code words per lane
    uint32 ...     code words, concatenated in lane order
    uint32         CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from voltmart.llm.arrays import lengths_to_offsets, parent_indices
from voltmart.llm.range_coder import RangeDecoder, RangeEncoder
from voltmart.llm.tokenizer import ID_TYPE

MAX_ALPHABET = 2**20
_MAGIC = b"VTB1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_IDS_PER_LANE = 512
_FIXED_POINT_ONE = 2**20
_SLOT_BITS = 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_MAX_WEIGHT = 64 * _FIXED_POINT_ONE
_STEPS_PER_WEIGHT_UPDATE = 8
_CELL_BITS = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SECOND_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Sentinel entry marking a hash collision: several bigrams map to this slot.
_SHARED = -1


def encode_block(ids: np.ndarray) -> bytes:
    """Encode any number of token ids into a block. All ids must be below ``MAX_ALPHABET``."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"token ids must be below {MAX_ALPHABET}")
    num_lanes = len(ids) // _IDS_PER_LANE + 1
    model = _MixedModel(alphabet_size, num_lanes)
    encoder = RangeEncoder(num_lanes)
    for step_ids in _blocked_transpose(
        np.pad(ids, (0, -len(ids) % num_lanes)).reshape(num_lanes, -1)
    ):
        model.encode(step_ids.astype(np.int64), encoder)
    code_words, word_counts = encoder.finish()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), alphabet_size, num_lanes, zlib.crc32(ids)
    )
    body = (
        header
        + word_counts.astype("<u2").tobytes()
        + code_words.astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``ValueError`` if its bytes or the decoded ids fail their checksum."""
    body = memoryview(block)[:-4]
    if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
        raise ValueError("damaged token block: its bytes fail their checksum")
    _, num_ids, alphabet_size, num_lanes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    word_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER_BYTES)
    decoder = RangeDecoder(
        np.frombuffer(body, "<u4", offset=_HEADER_BYTES + word_counts.nbytes),
        word_counts,
    )
    model = _MixedModel(alphabet_size, num_lanes)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), ID_TYPE)
    for step_ids in ids_by_step:
        step_ids[:] = model.decode(decoder)
    ids = _blocked_transpose(ids_by_step).ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError("damaged token block: its ids fail their checksum")
    return ids


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks of rows that fit the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result


def _hash_to_slots(bigrams: np.ndarray, multiplier: np.uint64 = _MIX) -> np.ndarray:
    slots = bigrams.view(np.uint64) * multiplier
    slots >>= 64 - _SLOT_BITS
    return slots.view(np.int64)


class _BigramModel:
    """Witten-Bell interpolation of orders 0 and 1: contexts with more distinct successors give order 0 more weight.

    The table holds one entry per observed bigram, in sorted order. Each context ends with an escape entry that carries
    the probability mass of ids not yet seen in that context. ``edges`` holds the cumulative widths of the entries.

    Binary search would dominate the run time, so every lookup tries a direct-access table first.
    """

    def __init__(self, alphabet_size: int):
        self.escape = alphabet_size
        self.stride = alphabet_size + 1
        self._pairs = np.arange(alphabet_size) * self.stride + self.escape
        self._counts = np.zeros(alphabet_size, np.int64)
        self._weigh()

    def note(self, entries: np.ndarray, new_bigrams: np.ndarray) -> None:
        """Buffer counts of the observed entries, and the bigrams coded as escapes, until ``learn`` is called."""
        np.add.at(self._noted, entries, np.int32(1))
        self._new_pairs.append(new_bigrams)

    def learn(self) -> np.ndarray:
        """Merge the buffered observations and recompute the weights. Returns the new index of each existing entry."""
        updated_counts = self._counts + self._noted
        updated_counts[self._escapes] = 0
        new_bigrams, new_counts = np.unique(
            np.concatenate(self._new_pairs), return_counts=True
        )
        insert_indices = self._pairs.searchsorted(new_bigrams) + np.arange(
            len(new_bigrams)
        )
        is_existing = np.ones(len(updated_counts) + len(insert_indices), bool)
        is_existing[insert_indices] = False
        [index_map], merged = is_existing.nonzero(), np.empty(
            (2, len(is_existing)), np.int64
        )
        for column, old, new in zip(
            merged, (self._pairs, updated_counts), (new_bigrams, new_counts)
        ):
            column[index_map], column[insert_indices] = old, new
        self._pairs, self._counts = merged
        self._weigh()
        return index_map

    def entries_of(
        self, bigrams: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's entry index and the positions of unseen bigrams, which map to the escape entry."""
        if self._by_slot is None:
            self._fill_slots()
        entries = self._by_slot.take(slots).astype(np.int64)
        [misses] = (self._pairs.take(entries) != bigrams).nonzero()
        missed_bigrams = bigrams.take(misses)
        fallback_entries = self._by_second_slot.take(
            _hash_to_slots(missed_bigrams, _SECOND_MIX)
        ).astype(np.int64)
        [collisions] = (fallback_entries == _SHARED).nonzero()
        fallback_entries[collisions] = self._pairs.searchsorted(
            missed_bigrams.take(collisions)
        )
        [unseen] = (self._pairs.take(fallback_entries) != missed_bigrams).nonzero()
        fallback_entries[unseen] = self._escapes.take(
            missed_bigrams.take(unseen) // self.stride
        )
        entries[misses] = fallback_entries
        return entries, misses.take(unseen)

    def order0_parts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower bound and width of each id's order-0 interval."""
        low = self.order0_edges.take(ids)
        return low, self.order0_edges[1:].take(ids) - low

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose order-0 interval contains each point."""
        if self._by_point is None:
            self._by_point = np.arange(self.escape, dtype=self.ids.dtype).repeat(
                self.order0_widths
            )
        return self._by_point.take(points).astype(np.int64)

    def entries_at(self, contexts: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the index of the entry whose interval contains each point."""
        if self._by_cell is None:
            buckets = self._cells(self._pairs // self.stride, self.edges[1:])
            self._by_cell = parent_indices(np.diff(buckets, prepend=0)).astype(np.int32)
        entries = self._by_cell.take(
            self._cells(contexts, points) - 1, mode="clip"
        ).astype(np.int64)
        entries += self.edges[1:].take(entries) <= points
        [misses] = (self.edges[1:].take(entries) <= points).nonzero()
        # Most misses are only a few entries ahead, in memory that is already in the CPU cache.
        candidates = entries.take(misses) + 1
        points = points.take(misses)
        for step in (4, 2, 1):
            candidates += (
                self.edges.take(candidates + step, mode="clip") <= points
            ) * step
        [unresolved] = (self.edges[1:].take(candidates) <= points).nonzero()
        candidates[unresolved] = (
            self.edges.searchsorted(points.take(unresolved), "right") - 1
        )
        entries[misses] = candidates
        return entries

    def _fill_slots(self) -> None:
        """Build the hash tables. Frequent bigrams go in last to win collisions; evicted ones use a second table."""
        self._by_slot, self._by_second_slot = np.zeros((2, 2**_SLOT_BITS), np.int32)
        [entries] = self._counts.nonzero()
        slots = _hash_to_slots(self._pairs.take(entries))
        counts = self._counts.take(entries)
        for min_count in (1, 4, 32):
            [frequent] = (counts >= min_count).nonzero()
            self._by_slot[slots.take(frequent)] = entries.take(frequent)
        entries = entries[self._by_slot.take(slots) != entries]
        slots = _hash_to_slots(self._pairs.take(entries), _SECOND_MIX)
        self._by_second_slot[slots] = entries
        self._by_second_slot[slots[self._by_second_slot.take(slots) != entries]] = (
            _SHARED
        )

    def _cells(self, contexts: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Map points monotonically to coarse lookup buckets. Frequent contexts get more buckets."""
        return (
            points * self._cell_scales.take(contexts)
            + self._cell_origins.take(contexts)
            >> _CELL_BITS
        )

    def _weigh(self) -> None:
        contexts = self._pairs // self.stride
        self.ids = self._pairs - contexts * self.stride
        self._escapes = np.flatnonzero(self.ids == self.escape)
        context_offsets = np.append(0, self._escapes + 1)

        unigram_counts = np.zeros(self.stride, np.int64)
        np.add.at(unigram_counts, self.ids, self._counts)
        order0_probs = (
            unigram_counts
            * _FIXED_POINT_ONE
            // (unigram_counts.sum() + np.count_nonzero(unigram_counts) + 1)
        )
        self.order0_widths = (
            order0_probs[:-1]
            + (_FIXED_POINT_ONE - order0_probs.sum()) // self.escape
            + 1
        )
        self.order0_edges = lengths_to_offsets(self.order0_widths)

        prior = order0_probs[self.ids]
        prior[self._escapes] = _FIXED_POINT_ONE - np.diff(
            lengths_to_offsets(prior)[context_offsets]
        )
        num_types = np.diff(context_offsets)
        num_tokens = np.diff(lengths_to_offsets(self._counts)[context_offsets])
        self.edges = lengths_to_offsets(
            (self._counts * _FIXED_POINT_ONE + num_types[contexts] * prior)
            // (num_tokens + num_types)[contexts]
            + 1
        )
        self.bases, self.totals = self.edges[context_offsets[:-1]], np.diff(
            self.edges[context_offsets]
        )

        # Products with absolute points may overflow 64 bits, but their differences are still exact.
        self._cell_scales = (
            np.minimum(num_tokens, 2 * num_types) << _CELL_BITS
        ) // self.totals
        self._cell_origins = (
            lengths_to_offsets(self.totals * self._cell_scales)[:-1]
            - self.bases * self._cell_scales
        )
        self._cell_origins += 1 << _CELL_BITS
        self.ids = self.ids.astype(np.min_scalar_type(self.escape))
        self._by_slot = self._by_cell = self._by_point = None
        self._noted, self._new_pairs = np.zeros(len(self._pairs), np.int32), []


class _MixedModel:
    """Mixes an order-2 prediction into the interpolated order-0 and order-1 model.

    A hash table maps the last two ids to a predicted next id and a confidence level. The predicted id's interval is
    widened by a weight learned per confidence level, based on how much more often such predictions were correct than
    the lower orders expected. Predictions are updated at every step, weights every few steps, and the lower orders
    whenever the number of observed ids doubles.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._table = _BigramModel(alphabet_size)
        self._last = self._slot = np.zeros(num_lanes, np.int64)
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._surplus, self._misses = np.zeros((2, _MAX_CONFIDENCE + 1), np.int64)
        self._weights = np.zeros(_MAX_CONFIDENCE + 1, np.int32)
        self._steps = self._learned_steps = 0

    def encode(self, ids: np.ndarray, encoder: RangeEncoder) -> None:
        bigram_model = self._table
        total_width = self._predict()
        bigrams = self._last * bigram_model.stride + ids
        entries, escaped_lanes = bigram_model.entries_of(
            bigrams, slots := _hash_to_slots(bigrams)
        )
        encoder.put(*self._settle(entries), total_width)
        encoder.put(
            *bigram_model.order0_parts(ids.take(escaped_lanes)),
            bigram_model.order0_edges[-1],
            escaped_lanes,
        )
        self._advance(ids, slots, entries, bigrams.take(escaped_lanes))

    def decode(self, decoder: RangeDecoder) -> np.ndarray:
        bigram_model = self._table
        points = decoder.peek(self._predict())
        points += self._base
        points = np.minimum(points, np.maximum(points - self._bonus, self._guess_edge))
        entries = bigram_model.entries_at(self._last, points)
        decoder.take(*self._settle(entries))
        ids = bigram_model.ids.take(entries).astype(np.int64)
        [escaped_lanes] = (ids == bigram_model.escape).nonzero()
        ids[escaped_lanes] = escaped_ids = bigram_model.ids_at(
            decoder.peek(bigram_model.order0_edges[-1], escaped_lanes)
        )
        decoder.take(*bigram_model.order0_parts(escaped_ids), escaped_lanes)
        bigrams = self._last * bigram_model.stride + ids
        self._advance(
            ids, _hash_to_slots(bigrams), entries, bigrams.take(escaped_lanes)
        )
        return ids

    def _predict(self) -> np.ndarray:
        """Look up each lane's contexts and return the total width of its mixed distribution."""
        bigram_model = self._table
        if self._steps >= max(2 * self._learned_steps, 4):
            index_map = bigram_model.learn().astype(np.int32)
            self._slots = (
                index_map.take(self._slots >> _CONFIDENCE_BITS) << _CONFIDENCE_BITS
                | self._slots & _MAX_CONFIDENCE
            )
            self._learned_steps = self._steps
        state = self._slots.take(self._slot)
        self._guess, self._trust = (
            state >> _CONFIDENCE_BITS,
            state.astype(np.uint8) & _MAX_CONFIDENCE,
        )
        self._base, total_width = bigram_model.bases.take(
            self._last
        ), bigram_model.totals.take(self._last)
        self._guess_edge = bigram_model.edges.take(self._guess)
        # A slot that is empty, or was overwritten by another context, points outside the previous id's entries.
        self._usable = (self._guess_edge - self._base).view(
            np.uint64
        ) < total_width.view(np.uint64)
        self._bonus = self._weights.take(self._trust)
        self._bonus *= self._usable
        total_width += self._bonus
        return total_width

    def _settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update order 2 with the observed entries and return their lower bounds and widths in the mixture."""
        edges = self._table.edges
        confidence = self._trust
        prediction = entries.astype(np.int32)
        delta = self._guess - prediction
        is_hit = delta == 0
        if self._steps % _STEPS_PER_WEIGHT_UPDATE == 0:
            expected_prob = edges[1:].take(self._guess) - self._guess_edge
            np.add.at(
                self._surplus,
                confidence,
                (is_hit * _FIXED_POINT_ONE - expected_prob) * self._usable,
            )
            np.add.at(
                self._misses, confidence, (self._usable & ~is_hit).astype(np.int64)
            )
            self._weights = np.clip(
                self._surplus // (self._misses + 1), 0, _MAX_WEIGHT
            ).astype(np.int32)
        prediction += delta * (confidence > 0)
        self._slots[self._slot] = (
            prediction << _CONFIDENCE_BITS
            | (confidence + (is_hit & (confidence < _MAX_CONFIDENCE))) >> ~is_hit
        )

        low = edges.take(entries)
        width = edges[1:].take(entries)
        width -= low
        width += self._bonus * is_hit
        low -= self._base
        low += self._bonus * (delta < 0)
        return low, width

    def _advance(
        self,
        ids: np.ndarray,
        slots: np.ndarray,
        entries: np.ndarray,
        new_bigrams: np.ndarray,
    ) -> None:
        self._last, self._slot = ids, slots
        self._table.note(entries, new_bigrams)
        self._steps += 1
