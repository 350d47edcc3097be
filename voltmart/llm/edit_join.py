"""Exact edit-similarity self-join over lines, with no false negatives at any line length.

Lines are range-partitioned by length into parts of bounded size. Each part is paired with every part that passes the
length filter, and a ``segments`` index prunes nearly all line pairs. Lines that still have many candidates are
compared in bulk.

One edit changes at most ``q`` of a line's ``q``-grams. Relative to the center of the line, the remaining q-grams shift
by at most half the number of edits. Lines that share too few q-grams at nearby positions therefore cannot be similar,
and one matrix multiplication computes these counts for a whole block of pairs. Hash collisions only add false
positives, which exact verification removes.

Line pairs are never shuffled. However, each line probes every part that passes the length filter, so lookup time is
still quadratic in the number of lines of similar length.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from voltmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)
from voltmart.llm.edit_distance import within_edits
from voltmart.llm.rows import map_wide
from voltmart.llm.segments import BULK_SHARE, SortedLines, allowed_edits
from voltmart.operators.joins import broadcast_if_small
from voltmart.scratch import ScratchDir

# A worker holds one part's index (about 25 bytes per character) and one two-chunk tile (about 100 bytes per character).
PART_CHARS = 2**22
_TILE_CHARS = 2**17
# Fixed overhead added to each line's length, which bounds the number of short lines in a part.
_LINE_OVERHEAD_CHARS = 128
_PACKED_PART_SCHEMA = "part int, shortest int, longest int, stripe bigint, lines binary"
_STRIPES = 24
_PART_PAIRS_PER_TASK = 32
_BLOCK_LINES = 512
_ZONES = 7
_PLACED_GRAM, _PLACED_BITS = 4, 18
# In a mask of missing q-grams, matches one missing q-gram and the following ones that the same edit could have changed.
_SINGLE_EDIT_PATTERN = re.compile(rb"\x01.{0,%d}" % (_PLACED_GRAM - 1))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def link_similar_labels(
    lines: DataFrame,
    similarity: float,
    scratch: ScratchDir,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the labels of lines with ``1 - edits / longer length >= similarity``.

    ``lines`` must have ``line`` and ``label`` columns. Lines that share a label are already connected and are not
    compared. ``part_chars`` bounds task memory and does not affect connectivity.
    """
    parts = _partition_lines(lines, part_chars, scratch)
    parts_path = scratch.path(f"parts-{uuid.uuid4().hex}")
    parts.transform(map_wide, _pack_parts, _PACKED_PART_SCHEMA).write.partitionBy(
        "stripe"
    ).parquet(parts_path)
    part_pairs = _pair_parts(
        lines.sparkSession.read.schema(_PACKED_PART_SCHEMA).parquet(parts_path),
        similarity,
    )
    return part_pairs.transform(
        map_wide, partial(_compare_parts, similarity), "a bigint, b bigint"
    )


def _partition_lines(
    lines: DataFrame, part_chars: int, scratch: ScratchDir
) -> DataFrame:
    """Range-partition lines by length, one row per ``part``. Lengths never decrease with ``part`` or ``stripe``."""
    with_length = lines.select(F.length("line").alias("length"), "line", "label")
    histogram = with_length.groupBy("length").agg(
        F.sum(col("length") + _LINE_OVERHEAD_CHARS).alias("weight")
    )
    histogram = histogram.withColumn(
        "before", F.sum("weight").over(Window.orderBy("length")) - col("weight")
    )
    histogram = broadcast_if_small(histogram, scratch=scratch)
    num_parts = (histogram.agg(F.sum("weight")).first()[0] or 0) // part_chars + 1
    part_id = floor(
        (col("before") + pmod(xxhash64("line"), col("weight"))) / part_chars
    )
    with_part = with_length.join(histogram, "length").withColumn(
        "part", part_id.cast("int")
    )
    parts = (
        with_part.repartitionById(num_parts, "part")
        .groupBy("part")
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            sort_array(collect_list(struct("length", "label", "line"))).alias("lines"),
        )
    )
    return parts.withColumn("stripe", floor(col("part") / num_parts * _STRIPES))


def _pair_parts(parts: DataFrame, similarity: float) -> DataFrame:
    """Pair each ``part`` with the ``longer`` lines of every part that passes the length filter (null for self-pairs).

    A Cartesian product rereads every file on one side for each file on the other, so each stripe gets its own join,
    pruned to the partition directories it can match. A task processes several longer parts consecutively, reusing
    the index of the shorter part.
    """
    stripe_stats = (
        parts.groupBy("stripe")
        .agg(F.min("shortest"), F.max("longest"), count("*"))
        .collect()
    )
    length_filter = (col("b.part") <= col("a.part")) & (
        col("b.longest") + 1 >= col("a.shortest") * similarity
    )

    def join_stripe(stripe: int, _: int, max_len: int, num_parts: int) -> DataFrame:
        candidate_stripes = {
            other: size
            for other, min_len, _, size in stripe_stats
            if other >= stripe and max_len + 1 >= min_len * similarity
        }
        shorter = parts.filter(col("stripe") == stripe).coalesce(num_parts)
        longer = parts.filter(col("stripe").isin(*candidate_stripes)).coalesce(
            sum(candidate_stripes.values()) // _PART_PAIRS_PER_TASK + 1
        )
        joined = shorter.alias("b").join(
            longer.alias("a").hint("shuffle_replicate_nl"), length_filter
        )
        return joined.selectExpr(
            "b.part",
            "b.lines as shorter",
            "if(a.part = b.part, null, a.lines) as longer",
        )

    return reduce(
        DataFrame.union,
        (
            join_stripe(*stats)
            for stats in sorted(stripe_stats, reverse=True) or [(0, 0, 0, 1)]
        ),
    )


def _pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each part's lines into one compressed binary value, so Spark only has to copy bytes."""

    def serialize(part: pa.ListScalar) -> bytes:
        lengths, labels, texts = part.values.flatten()
        part_batch = pa.record_batch(
            {"line": texts, "length": lengths, "label": labels}
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, part_batch.schema, options=options) as writer:
            writer.write(part_batch)
        return sink.getvalue().to_pybytes()

    for batch in batches:
        yield batch.drop_columns("lines").append_column(
            "lines", pa.array(map(serialize, batch["lines"]), pa.binary())
        )


def _compare_parts(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def deserialize(part: pa.BinaryScalar) -> SortedLines:
        [part_batch] = pa.ipc.open_stream(
            part.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        texts, lengths, labels = part_batch.columns
        return SortedLines(texts, lengths.to_numpy(), labels.to_numpy(), similarity)

    cached_part_id = None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if row["part"].as_py() != cached_part_id:
            cached_part_id = row["part"].as_py()
            shorter = deserialize(row["shorter"])
        longer = deserialize(row["longer"]) if row["longer"].is_valid else shorter
        if links := list(_find_links(shorter, longer, similarity)):
            yield pa.record_batch(list(np.array(links, np.int64).T), names=["a", "b"])


def _find_links(
    shorter: SortedLines, longer: SortedLines, similarity: float
) -> Iterator[tuple[int, int]]:
    """Compare two parts, or a part with itself: pairwise for lines with few candidates, and in bulk for the rest."""

    def build_tile(short_rows: np.ndarray, long_rows: np.ndarray) -> _Tile:
        texts = (
            shorter.texts.take(short_rows).to_pylist()
            + longer.texts.take(long_rows).to_pylist()
        )
        return _Tile(
            texts,
            np.append(shorter.labels[short_rows], longer.labels[long_rows]),
            similarity,
        )

    def compare_pairwise(pending: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
        if pending:
            short_rows = np.unique(np.concatenate(list(pending.values())))
            yield from build_tile(short_rows, np.array(list(pending))).links(
                enumerate(
                    map(short_rows.searchsorted, pending.values()), len(short_rows)
                )
            )

    def chunk_rows(lines: SortedLines, mask: np.ndarray) -> list[np.ndarray]:
        [rows] = mask.nonzero()
        return [
            rows[chunk]
            for chunk in slices_by_weight(
                lines.lengths[rows] + _LINE_OVERHEAD_CHARS, _TILE_CHARS
            )
        ]

    pending, pending_chars = {}, 0
    short_bulk_mask = np.zeros(len(shorter.lengths), bool)
    long_bulk_mask = np.zeros(len(longer.lengths), bool)
    for probe, candidates in shorter.candidates(longer):
        if len(candidates) > BULK_SHARE * len(short_bulk_mask):
            short_bulk_mask[candidates] = long_bulk_mask[probe] = True
            continue
        pending[probe] = candidates
        if (
            pending_chars := pending_chars
            + (len(candidates) + 1) * (longer.lengths[probe] + _LINE_OVERHEAD_CHARS)
        ) >= _TILE_CHARS:
            yield from compare_pairwise(pending)
            pending, pending_chars = {}, 0
    yield from compare_pairwise(pending)

    if longer is shorter:
        chunk_pairs = combinations_with_replacement(
            chunk_rows(shorter, short_bulk_mask | long_bulk_mask), 2
        )
    else:
        chunk_pairs = product(
            chunk_rows(shorter, short_bulk_mask), chunk_rows(longer, long_bulk_mask)
        )
    for short_rows, long_rows in chunk_pairs:
        if (
            shorter.lengths[short_rows[-1]] + 1
            >= longer.lengths[long_rows[0]] * similarity
        ):
            short_rows = short_rows[:0] if short_rows is long_rows else short_rows
            yield from build_tile(short_rows, long_rows).spanning_links(len(short_rows))


class _Tile:
    """Lines from one or two parts, sorted by length and padded so that a q-gram starts at every character."""

    def __init__(self, lines: list[str], labels: np.ndarray, similarity: float):
        self._lines, self._labels = lines, labels.copy()
        self._lengths = np.array([len(line) for line in lines])
        self._edits = allowed_edits(similarity, self._lengths)
        self._starts = lengths_to_offsets(self._lengths + _PLACED_GRAM)
        self._characters = np.frombuffer(
            ("\0" * _PLACED_GRAM).join([*lines, ""]).encode("utf-32-le"), "<u4"
        )
        self._placed = self._grams(_PLACED_GRAM) >> (32 - _PLACED_BITS)
        self._zones = np.zeros(2**_PLACED_BITS, np.int64)

    def spanning_links(self, num_shorter: int) -> Iterator[tuple[int, int]]:
        """Compare the first ``num_shorter`` lines with the rest, or all pairs of lines if ``num_shorter`` is 0."""
        if (self._labels != self._labels[0]).any():
            yield from self.links(self._with_common_grams(num_shorter))

    def links(
        self, probe_candidates: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, int]]:
        """Verify each probe line's candidates and yield matching label pairs. No candidate may be longer than its probe."""
        labels = self._labels
        for probe, candidates in probe_candidates:
            for candidate in self._with_grams_in_place(probe, candidates):
                if within_edits(
                    self._lines[probe], self._lines[candidate], self._edits[probe]
                ):
                    yield labels[probe], labels[candidate]
                    labels[labels == labels[candidate]] = labels[probe]

    def _with_common_grams(self, num_shorter: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each line with the earlier lines that pass the length filter and the q-gram count filter."""
        avg_length = int(self._lengths.mean()) + 1
        # Long lines share more q-grams by chance, so use longer q-grams and more hash buckets per q-gram.
        gram_size = 3 if avg_length < 350 else 4
        num_buckets = min(6 + avg_length // 100, 20) * avg_length // _ZONES + 1
        gram_buckets = self._grams(gram_size).astype(np.int64) * num_buckets >> 32
        build_profiles = partial(self._profiles, gram_buckets, num_buckets, avg_length)
        nearby_profiles = build_profiles(slice(0, num_shorter or None), nearby=True)
        min_overlap = self._lengths - gram_size * self._edits
        first_candidate = np.searchsorted(self._lengths, self._lengths - self._edits)
        for start in range(num_shorter, len(self._lines), _BLOCK_LINES):
            block = slice(start, start + _BLOCK_LINES)
            offset = first_candidate[start]
            if offset >= len(nearby_profiles):
                break
            overlap = (
                build_profiles(block, nearby=False)
                @ nearby_profiles[offset : block.stop].T
            )
            for row in np.flatnonzero(overlap.max(axis=1) >= min_overlap[block]):
                probe = start + row
                candidates = first_candidate[probe] + np.flatnonzero(
                    overlap[row, first_candidate[probe] - offset : probe - offset]
                    >= min_overlap[probe]
                )
                if len(
                    candidates := candidates[
                        self._labels[candidates] != self._labels[probe]
                    ]
                ):
                    yield probe, candidates

    def _profiles(
        self,
        gram_buckets: np.ndarray,
        num_buckets: int,
        avg_length: int,
        rows: slice,
        nearby: bool,
    ) -> np.ndarray:
        """Count q-grams per line, zone and hash bucket. If ``nearby``, flag the zones each q-gram could shift to instead."""
        lengths = self._lengths[rows]
        positions = concat_ranges(avg_length // 2 - lengths // 2, lengths)
        base_indices = (
            parent_indices(lengths) * (_ZONES * num_buckets)
            + gram_buckets[concat_ranges(self._starts[:-1][rows], lengths)]
        )
        # float32 represents integers exactly up to 2**24.
        dtype = np.float32 if self._lengths[-1] < 2**24 else np.float64
        profiles = np.zeros(len(lengths) * _ZONES * num_buckets, dtype)

        def to_zones(positions: np.ndarray) -> np.ndarray:
            return np.clip(positions * _ZONES // avg_length, 0, _ZONES - 1)

        if nearby:
            longest_candidate = (
                np.searchsorted(self._lengths - self._edits, lengths, "right") - 1
            )
            max_shift = (self._edits[longest_candidate] // 2 + 1).repeat(lengths)
            first_zone = to_zones(positions - max_shift)
            last_zone = to_zones(positions + max_shift)
            for step in range((last_zone - first_zone).max(initial=0) + 1):
                profiles[
                    base_indices
                    + np.minimum(first_zone + step, last_zone) * num_buckets
                ] = 1
        else:
            np.add.at(
                profiles, base_indices + to_zones(positions) * num_buckets, dtype(1)
            )
        return profiles.reshape(len(lengths), -1)

    def _with_grams_in_place(self, probe: int, candidates: np.ndarray) -> Iterator[int]:
        """Yield the ``candidates`` that are not yet connected to ``probe`` and pass the positional q-gram filter.

        A candidate passes if the allowed edits can account for all of its q-grams with no nearby match in ``probe``.
        This is more selective than the matrix-based count filter: ``probe`` has up to 62 zones, one bit each.
        """
        max_edits = self._edits[probe]
        length = self._lengths[probe]
        zone_bits = 1 << (np.arange(length) * 62 // length)
        positions = np.arange(len(self._placed_grams(probe)))
        max_shift = max_edits // 2 + 1
        nearby_masks = 2 * zone_bits.take(
            positions + max_shift, mode="clip"
        ) - zone_bits.take(positions - max_shift, mode="clip")
        np.bitwise_or.at(self._zones, self._placed_grams(probe), nearby_masks)
        for candidate in candidates.tolist():
            if self._labels[candidate] != self._labels[probe]:
                grams = self._placed_grams(candidate)
                center_offset = (length - self._lengths[candidate]) // 2
                missing = (
                    self._zones.take(grams)
                    & zone_bits[center_offset : center_offset + len(grams)]
                ) == 0
                passes_count_filter = (
                    np.count_nonzero(missing) <= _PLACED_GRAM * max_edits
                )
                if (
                    passes_count_filter
                    and len(_SINGLE_EDIT_PATTERN.findall(missing.tobytes()))
                    <= max_edits
                ):
                    yield candidate
        self._zones[self._placed_grams(probe)] = 0

    def _placed_grams(self, row: int) -> np.ndarray:
        """Return a line's positional q-gram hashes, excluding q-grams that overlap the padding."""
        start = self._starts[row]
        return self._placed[
            start : start + max(self._lengths[row] - _PLACED_GRAM + 1, 0)
        ]

    def _grams(self, gram_size: int) -> np.ndarray:
        """Hash the q-gram of ``gram_size`` characters starting at each position."""
        hashes = np.zeros(len(self._characters), np.uint32)
        for shift in range(gram_size):
            hashes = (
                hashes ^ hashes >> 15 ^ np.roll(self._characters, -shift)
            ) * _HASH_MULTIPLIER
        return hashes
