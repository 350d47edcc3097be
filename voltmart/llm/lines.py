"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised and given a SimHash of several 32-bit blocks. Its projection is sparse: each word bigram
contributes to the bits of one block. Changing a word therefore affects at most four blocks, and by the pigeonhole
principle lines with few changes match on one of the others. Lines that match on a block are linked if their edit
similarity meets the threshold. This connects large clusters of near-duplicates cheaply, but misses short lines and
those with many edits.

All lines that are not yet connected then go through ``edit_join``, which has no false negatives. Only the first
occurrence in each connected component is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from voltmart.llm.arrays import (
    flatten_utf8,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    iter_text_chunks,
)
from voltmart.llm.edit_distance import within_edits
from voltmart.llm.edit_join import link_similar_labels
from voltmart.llm.line_words import LineWords, Normaliser
from voltmart.llm.linking import (
    PART_ITEMS,
    components_from_links,
    cluster_similar_items,
)
from voltmart.llm.rows import left_join_as_struct, map_wide
from voltmart.llm.segments import allowed_edits
from voltmart.llm.shared_keys import KeyedBatch, find_items_with_shared_keys
from voltmart.operators.joins import apply_bloom_filter, bloom_lookup_join
from voltmart.scratch import ScratchDir

_POSITION_TYPES = {"doc_id": "bigint", "version": "int", "line_no": "int"}
_POSITION_COLUMNS = list(_POSITION_TYPES)
_POSITION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _POSITION_TYPES.items()
)
# Several arrays hold one element per character. At this chunk size they fit in the CPU cache.
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class SimHash:
    """SimHash configuration. More ``blocks`` match lines with more edits, at the cost of one shuffled row each.

    A block whose bigrams cover fewer than ``min_bytes`` of text, such as a few pairs of short words, is not selective
    enough and is combined with the following blocks. Raising the threshold reduces collisions between unrelated lines,
    but leaves more edited short lines to the exhaustive search. Neither setting changes which lines are removed.
    """

    blocks: int = 12
    min_bytes: int = 32

    def keys(self, words: LineWords) -> np.ndarray:
        """Return a row of join keys for each line, one key per block."""
        bits, block_bytes = self._vote(words)
        keys = splitmix64(
            np.tile(splitmix64(np.arange(self.blocks)), len(words.counts)) ^ bits
        )
        next_block_ids = np.roll(
            np.arange(len(keys)).reshape(-1, self.blocks), -1, axis=1
        ).ravel()
        undersized = block_ids = np.flatnonzero(
            (block_bytes < self.min_bytes) & np.repeat(words.counts > 0, self.blocks)
        )
        covered_bytes = block_bytes[undersized]
        for _ in range(1, self.blocks):
            block_ids = next_block_ids[block_ids]
            keys[undersized] = splitmix64(keys[undersized] ^ bits[block_ids])
            covered_bytes += block_bytes[block_ids]
            remaining = np.flatnonzero(covered_bytes < self.min_bytes)
            undersized = undersized[remaining]
            block_ids = block_ids[remaining]
            covered_bytes = covered_bytes[remaining]
        return keys.reshape(-1, self.blocks).view(np.int64)

    def _vote(self, words: LineWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the majority bits of every block of every line, and the byte size of each block's distinct bigrams."""
        features = splitmix64(words.pair_hashes())
        n_blocks = len(words.counts) * self.blocks
        block_ids = np.arange(0, n_blocks, self.blocks).repeat(words.counts + 1)
        block_ids += (features >> 32).view(np.int64) * self.blocks >> 32
        # Pack the block id, 32 feature bits and the byte size (capped at 15) into one integer.
        packed = (
            block_ids << 32 | features.view(np.int64) & 0xFFFFFFFF
        ) << 4 | np.minimum(words.pair_bytes(), 15)
        packed.sort()
        packed = packed[run_start_mask(packed)]
        offsets = lengths_to_offsets(np.bincount(packed >> 36, minlength=n_blocks))
        return majority_bits((packed >> 4).astype(np.uint32), offsets), np.diff(
            lengths_to_offsets(packed & 15)[offsets]
        )


def majority_bits(votes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the 32-bit ``votes`` in each segment delimited by ``offsets``.

    One 64-bit sum counts several bits at once (SWAR), each in a lane that is wide enough for the longest segment.
    """
    segment_lengths = np.diff(offsets).view(np.uint64)
    lane_width = 8 * np.min_scalar_type(segment_lengths.max(initial=0)).itemsize
    low_bit_mask = np.uint64((2**64 - 1) // (2**lane_width - 1))
    n_passes = lane_width // 2
    votes = votes.astype(np.uint64)
    votes |= votes >> n_passes << 32
    # With this bias, a count sets its lane's top bit if and only if it is a majority.
    bias = (2 ** (lane_width - 1) - 1 - (segment_lengths >> 1)) * low_bit_mask
    prefix_sums = np.zeros(len(votes) + 1, np.uint64)
    bits = np.zeros(len(segment_lengths), np.uint64)
    for shift in range(n_passes):
        np.cumsum(votes >> shift & low_bit_mask, out=prefix_sums[1:])
        bits |= (
            (np.diff(prefix_sums[offsets]) + bias) >> (lane_width - 1) & low_bit_mask
        ) << shift
    return (bits | bits >> 32 << n_passes).astype(np.uint32)


def dedup_lines(
    documents: DataFrame,
    similarity: float = 0.85,
    simhash: SimHash = SimHash(),
    part_items: int = PART_ITEMS,
) -> DataFrame:
    """Deduplicate lines, keeping the first of each cluster of similar lines by ``doc_id`` and position.

    Lines are split on line feeds and compared in lowercase, without accents, punctuation or extra whitespace. Any two
    are linked if ``1 - edits / longer length`` is at least ``similarity``; part of the runtime is quadratic in the
    number of distinct lines of similar length. Returns every row with its remaining ``text``, its original line count
    as ``n_lines``, and the zero-based positions of its ``removed_lines``. Existing columns with those names are
    replaced, and all others pass through.

    Lines without letters or digits are always kept. A null text stays null, and a text that loses every line becomes
    empty. Lines are never truncated for comparison. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by their hash. Rows with a null id are left unchanged.
    """
    df, positions_col = _with_duplicate_positions(
        documents, similarity, simhash, part_items
    )
    n_lines = zeroifnull(
        octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    )
    return _remove_lines(
        df.withColumns({"n_lines": n_lines, "removed_lines": col(positions_col)}),
        positions_col,
    ).drop(positions_col)


def drop_duplicate_lines(
    documents: DataFrame, similarity: float = 0.85, simhash: SimHash = SimHash()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but add no columns and drop documents that lose all letters and digits."""
    df, positions_col = _with_duplicate_positions(
        documents, similarity, simhash, PART_ITEMS
    )
    return (
        _remove_lines(df, positions_col)
        .filter((size(positions_col) == 0) | col("text").rlike(r"[\p{L}\p{N}]"))
        .drop(positions_col)
    )


def _with_duplicate_positions(
    documents: DataFrame, similarity: float, simhash: SimHash, part_items: int
) -> tuple[DataFrame, str]:
    """Add a column with the positions of the lines to remove. Returns the DataFrame and that column's name."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    join_keys = {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}
    texts_df = documents.select(
        *(expr.alias(name) for name, expr in join_keys.items()), "text"
    )
    with ScratchDir(documents.sparkSession, "lines") as scratch:
        duplicates_df = _find_duplicate_positions(
            texts_df.dropna(subset=["doc_id", "text"]),
            similarity,
            simhash,
            part_items,
            scratch,
        )
        joined_df, positions_col = left_join_as_struct(
            documents, _group_by_document(duplicates_df), join_keys
        )
    return (
        joined_df.withColumn(
            positions_col,
            coalesce(col(positions_col)["line_nos"], array().cast("array<int>")),
        ),
        positions_col,
    )


def _find_duplicate_positions(
    texts_df: DataFrame,
    similarity: float,
    simhash: SimHash,
    part_items: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the positions of the lines that are not the first occurrence in their cluster."""
    occurrences_df = texts_df.transform(
        map_wide, _iter_normalised_lines, f"{_POSITION_SCHEMA}, line string"
    )
    distinct_df = occurrences_df.groupBy("line").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    lines_df = scratch.store(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    components_df = _cluster_near_duplicates(
        lines_df, similarity, simhash, part_items, scratch
    )
    labelled_df = bloom_lookup_join(lines_df, components_df, ["node"]).selectExpr(
        "line", "first", "coalesce(component, node) as label"
    )

    merged_df = components_from_links(
        scratch.store(link_similar_labels(labelled_df, similarity, scratch))
    ).toDF("label", "component")
    clusters = labelled_df.join(merged_df, "label", "left").groupBy(
        coalesce("component", "label")
    )
    positions_df = texts_df.transform(
        map_wide, _iter_nonempty_positions, _POSITION_SCHEMA
    )
    return positions_df.join(
        clusters.agg(F.min("first").alias("first")).select("first.*"),
        _POSITION_COLUMNS,
        "anti",
    )


def _cluster_near_duplicates(
    lines_df: DataFrame,
    similarity: float,
    simhash: SimHash,
    part_items: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``node`` and ``component`` of the lines that share a SimHash block with a similar line.

    Most lines share no block at all. Their keys are shuffled once and not stored, and their text isn't shuffled.
    """
    key_fn = partial(_iter_keyed_nodes, simhash)
    expected_keys = lines_df.count() * simhash.blocks
    nodes_df = find_items_with_shared_keys(
        lines_df.select("node", "line"), key_fn, {"node": "bigint"}, expected_keys
    )
    candidates_df = apply_bloom_filter(
        lines_df.select("node", "line", "copies"), scratch.store(nodes_df), ["node"]
    )
    schema = "node bigint, line string, copies bigint, keys array<bigint>"
    candidates_df = scratch.store(
        candidates_df.transform(map_wide, partial(_with_simhash_keys, simhash), schema)
    )
    memberships_df = candidates_df.selectExpr(
        "explode(keys) as key", "node", "-copies as rank", "octet_length(line) as bytes"
    )
    matcher_factory = partial(_LineMatcher, similarity)
    return cluster_similar_items(
        memberships_df,
        candidates_df.drop("copies"),
        matcher_factory,
        scratch,
        part_items,
    )


def _group_by_document(positions_df: DataFrame) -> DataFrame:
    return positions_df.groupBy("doc_id", "version").agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )


def _remove_lines(df: DataFrame, positions_col: str) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), array_size(lines) - 1), positions_col
        )
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    # Passing the lines as a lambda argument splits the text once, rather than once per remaining line.
    deduplicated_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return df.withColumn(
        "text", when(size(positions_col) > 0, deduplicated_text).otherwise(col("text"))
    )


def _iter_normalised_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    normaliser = Normaliser()
    for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        words = normaliser.words(chunk["text"])
        yield _line_positions(chunk).append_column("line", words.joined()).filter(
            pa.array(words.counts > 0)
        )


def _iter_nonempty_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    normaliser = Normaliser()
    for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        yield _line_positions(chunk).filter(pa.array(normaliser.worded(chunk["text"])))


def _line_positions(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_utf8(batch["text"])
    line_counts = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), offsets)) + 1
    )
    document_keys = batch.select(["doc_id", "version"]).take(
        parent_indices(line_counts)
    )
    return document_keys.append_column(
        "line_no", pa.array(concat_ranges(0, line_counts), pa.int32())
    )


def _with_simhash_keys(
    simhash: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normaliser = Normaliser()
    for chunk in iter_text_chunks(batches, "line", _CHUNK_BYTES):
        keys = simhash.keys(normaliser.split(chunk["line"])).ravel()
        yield chunk.append_column(
            "keys",
            pa.ListArray.from_arrays(np.arange(len(chunk) + 1) * simhash.blocks, keys),
        )


def _iter_keyed_nodes(
    simhash: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[KeyedBatch]:
    for chunk in _with_simhash_keys(simhash, batches):
        row_indices = np.arange(len(chunk)).repeat(simhash.blocks)
        yield KeyedBatch(
            {"node": chunk["node"].to_numpy()},
            row_indices,
            chunk["keys"].flatten().to_numpy(),
        )


class _LineMatcher:
    """Prunes candidate pairs by SimHash block and character histogram, then verifies the rest by edit distance."""

    def __init__(self, similarity: float, items: list[dict]):
        self._lines = [item["line"] for item in items]
        self._keys = np.array([item["keys"] for item in items])
        lengths = np.array([len(line) for line in self._lines])
        self._edits = allowed_edits(similarity, lengths)
        char_buckets = (
            np.frombuffer("".join(self._lines).encode("utf-32-le"), "<u4") % 64
        )
        self._tallies = np.bincount(
            parent_indices(lengths) * 64 + char_buckets, minlength=64 * len(items)
        ).reshape(-1, 64)

    def plausible(self, item: int, others: np.ndarray) -> np.ndarray:
        candidate_mask = (self._keys[others] == self._keys[item]).any(axis=1)
        candidates = others[candidate_mask]
        # One edit changes at most two histogram buckets, each by one.
        l1_distances = np.abs(self._tallies[candidates] - self._tallies[item]).sum(
            axis=1
        )
        candidate_mask[candidate_mask] = l1_distances <= 2 * np.maximum(
            self._edits[candidates], self._edits[item]
        )
        return candidate_mask

    def similar(self, item: int, other: int) -> bool:
        return within_edits(
            self._lines[item],
            self._lines[other],
            max(self._edits[item], self._edits[other]),
        )
