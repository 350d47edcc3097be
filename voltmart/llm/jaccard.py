"""Near-duplicate detection by an exact Jaccard join on word shingles, using parity sketches to generate candidates.

Each shingle flips one bit of its document's sketch. Shared shingles flip the same bits, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. The similarity threshold bounds that
difference by some ``d``, so the sketches of a similar pair differ in at most ``d`` blocks. This allows prefix
filtering: by the pigeonhole principle, the pair shares one of each sketch's first ``d + 1`` blocks in any global order.

``d`` grows with set size, so sketches are built per power-of-two size band, and a pair is compared in the band of its
smaller set. The join runs in two passes. The first covers all documents, takes the densest blocks first and prunes most
documents. The second covers the rest and takes the rarest blocks first, so common boilerplate does not produce
candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from voltmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    iter_text_chunks,
)
from voltmart.llm.linking import PART_ITEMS, cluster_similar_items
from voltmart.llm.rows import map_wide, count_text_bytes, unique_column_name
from voltmart.llm.shared_keys import KeyedBatch, find_items_with_shared_keys
from voltmart.llm.words import WordTokenizer
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.skew import transform_by_group_size
from voltmart.scratch import ScratchDir, materialize

# Ratio of sketch blocks to blocks that may differ, for the first and second join passes.
_COARSE, _FINE = 1.25, 2.0
_TYPICAL_WORD_BYTES = 6
# Hashing and sketching allocate several array elements per byte of text.
_CHUNK_BYTES = 2**19
_SET_SIZE_TYPES = {"doc_id": "bigint", "size": "int", "shared": "boolean"}


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    part_items: int = PART_ITEMS,
) -> DataFrame:
    """Find connected components of documents, linking pairs with a shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle set holds the distinct n-grams of
    ``shingle_words`` words as 64-bit hashes; a shorter text forms a single shingle. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id in the component.

    A null or blank text has an empty set and forms a singleton component. Texts are never truncated. For a duplicate
    ``doc_id``, the largest set represents the document. Rows with a null id are excluded, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    sketch_join = _SketchJoin(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id is not null"
    )
    with ScratchDir(documents.sparkSession, "jaccard") as scratch:
        expected_keys = (
            sketch_join.max_difference(count_text_bytes(texts) // _TYPICAL_WORD_BYTES)
            + 3 * texts.count()
        )
        flags_by_doc = find_items_with_shared_keys(
            texts, sketch_join.fullest_blocks, _SET_SIZE_TYPES, expected_keys
        ).groupBy("doc_id")
        sizes = scratch.store(
            flags_by_doc.agg(
                expr("bigint(max(size)) as n_shingles"), expr("any(shared) as shared")
            )
        )

        candidate_ids = broadcast_if_small(
            sizes.filter("shared").select("doc_id"), scratch=scratch
        )
        shingle_sets = scratch.store(
            _build_shingle_sets(
                texts.join(candidate_ids, "doc_id", "semi"), sketch_join
            )
        )
        canonical_ids = shingle_sets.groupBy("digest").agg(
            F.min("doc_id").alias("node")
        )
        doc_to_node = scratch.store(
            lookup_join(
                shingle_sets.select("doc_id", "digest"),
                canonical_ids,
                "digest",
                "inner",
            ).drop("digest")
        )
        nodes = broadcast_if_small(
            doc_to_node.filter("doc_id = node").select("node"), scratch=scratch
        )
        distinct_sets = shingle_sets.selectExpr("doc_id as node", "shingles").join(
            nodes, "node", "semi"
        )

        matcher_factory = partial(_SetMatcher, sketch_join.threshold)
        components = cluster_similar_items(
            _select_rarest_blocks(distinct_sets, sketch_join, scratch),
            distinct_sets,
            matcher_factory,
            scratch,
            part_items,
        )
        with_components = sizes.join(
            lookup_join(doc_to_node, components, "node"), "doc_id", "left"
        )
        result = with_components.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node, doc_id) as component_id"
        )
        return materialize(result, "jaccard-components")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` component, preserving all columns.

    If several rows share that id, keep the one with the longest text. Rows with a null id are always kept, and
    documents with no words are never treated as near-duplicates.
    """
    components = jaccard_components(documents, shingle_words, threshold)
    duplicate_ids = broadcast_if_small(
        components.filter("doc_id != component_id").select("doc_id")
    )
    canonical_docs = lookup_join(
        documents.filter("doc_id is not null"), duplicate_ids, "doc_id", "anti"
    )

    def keep_longest_text(df: DataFrame) -> DataFrame:
        rank_col = unique_column_name(df, "place")
        window = Window.partitionBy("doc_id").orderBy(
            length("text").desc(), to_json(struct("*"))
        )
        return (
            df.withColumn(rank_col, row_number().over(window))
            .filter(col(rank_col) == 1)
            .drop(rank_col)
        )

    deduplicated = transform_by_group_size(
        canonical_docs, ["doc_id"], 1, small=lambda df: df, large=keep_longest_text
    )
    return deduplicated.unionByName(documents.filter("doc_id is null"))


def _build_shingle_sets(texts: DataFrame, sketch_join: _SketchJoin) -> DataFrame:
    """Return each document's sorted ``shingles`` and a ``digest`` for identifying identical sets."""
    shingle_sets = texts.transform(
        map_wide, sketch_join.whole_sets, "doc_id bigint, shingles binary"
    )
    shingle_sets = shingle_sets.groupBy("doc_id").agg(
        expr("max(struct(length(shingles), shingles)).shingles as shingles")
    )
    return shingle_sets.withColumn("digest", unhex(sha2("shingles", 256)))


def _select_rarest_blocks(
    shingle_sets: DataFrame, sketch_join: _SketchJoin, scratch: ScratchDir
) -> DataFrame:
    """Select each sketch's ``needed`` rarest blocks, keeping only those shared with another sketch."""
    schema = "node bigint, bytes bigint, band bigint, needed bigint, keys array<bigint>"
    sketches = scratch.store(
        shingle_sets.transform(map_wide, sketch_join.all_blocks, schema)
    )
    blocks = sketches.selectExpr(
        "node", "bytes", "band", "needed", "size(keys) as blocks", "keys"
    )
    blocks = blocks.withColumn("key", explode("keys")).drop("keys")
    key_counts = (
        blocks.groupBy("key").agg(count("*").alias("sketches")).filter("sketches > 1")
    )
    sketch_window = Window.partitionBy("node", "band")
    shared_blocks = lookup_join(blocks, key_counts, "key", "inner").withColumns(
        {
            "unique": col("blocks") - count("*").over(sketch_window),
            "place": row_number().over(sketch_window.orderBy("sketches", "key")),
            "rank": -F.sum("sketches").over(sketch_window) / col("blocks"),
        }
    )
    return scratch.store(
        shared_blocks.filter("unique + place <= needed").select(
            "key", "node", "rank", "bytes"
        )
    )


@dataclass(frozen=True)
class _Sketches:
    """A batch of parity sketches. The first four arrays have one value per sketch; the last two have one per block."""

    owners: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    blocks: np.ndarray
    keys: np.ndarray
    flips: np.ndarray


@dataclass(frozen=True)
class _SketchJoin:
    """Executor-side steps of the sketch join."""

    width: int
    threshold: Fraction

    def fullest_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            shingles, sizes = self._sets(chunk["text"])
            sketches = self._sketches(shingles, sizes, _COARSE)
            sketch_indices = parent_indices(sketches.blocks)
            densest_first = np.argsort(
                (sketch_indices << 32) - sketches.flips, kind="stable"
            )
            prefix_blocks = densest_first[
                concat_ranges(lengths_to_offsets(sketches.blocks)[:-1], sketches.needed)
            ]
            columns = {"doc_id": chunk["doc_id"].to_numpy(), "size": sizes}
            all_true = np.ones(len(sizes), bool)
            yield KeyedBatch(
                columns | {"shared": all_true},
                sketches.owners[sketch_indices[prefix_blocks]],
                sketches.keys[prefix_blocks],
            )
            # Emit a sentinel key twice per document so that its size is reported even if it shares no block.
            repeated_rows = np.arange(len(sizes)).repeat(2)
            yield KeyedBatch(
                columns | {"shared": ~all_true},
                repeated_rows,
                np.zeros_like(repeated_rows),
            )

    def whole_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            shingles, sizes = self._sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shingles": to_binary_array(shingles, lengths_to_offsets(sizes)),
                }
            )

    def all_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, "shingles", _CHUNK_BYTES):
            shingle_sets = [
                np.frombuffer(shingles, np.uint64)
                for shingles in chunk["shingles"].to_pylist()
            ]
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            sketches = self._sketches(np.concatenate(shingle_sets), sizes, _FINE)
            yield pa.record_batch(
                {
                    "node": chunk["node"].take(sketches.owners),
                    "bytes": 8 * sizes[sketches.owners],
                    "band": sketches.bands,
                    "needed": sketches.needed,
                    "keys": pa.ListArray.from_arrays(
                        lengths_to_offsets(sketches.blocks),
                        sketches.keys.view(np.int64),
                    ),
                }
            )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the number of them per text."""
        words = WordTokenizer(texts, pc.ascii_lower)
        gram_hashes, starts = words.gram_hashes(self.width)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = splitmix64(gram_hashes[concat_ranges(starts, counts)])
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], np.diff(
            lengths_to_offsets(distinct_mask)[offsets]
        )

    def _sketches(
        self, shingles: np.ndarray, sizes: np.ndarray, block_ratio: float
    ) -> _Sketches:
        """Sketch each set in its own size band and in the bands of any smaller sets it could match.

        A shingle hash's upper 32 bits select the block, and its lower 32 bits select one of the block's 2^32 bits.
        Blocks are very sparse, so each is stored as the XOR of the hashes of its flipped bits.
        """
        non_empty = np.flatnonzero(sizes)
        min_match_size = -(
            -sizes[non_empty] * self.threshold.numerator // self.threshold.denominator
        )
        min_band, max_band = (
            np.frexp(size)[1].astype(np.int64)
            for size in (min_match_size, sizes[non_empty])
        )
        set_indices = np.repeat(non_empty, max_band - min_band + 1)
        bands = concat_ranges(min_band, max_band - min_band + 1)
        band_max_size = (1 << bands) - 1
        lengths = sizes[set_indices]
        block_counts = np.ceil(
            block_ratio * (self.max_difference(band_max_size) + 1)
        ).astype(np.int64)

        sketch_shingles = shingles[
            concat_ranges(lengths_to_offsets(sizes)[set_indices], lengths)
        ]
        block_indices = (sketch_shingles >> 32).view(np.int64) * np.repeat(
            block_counts, lengths
        ) >> 32
        flip_counts = np.bincount(
            block_indices + np.repeat(lengths_to_offsets(block_counts)[:-1], lengths),
            minlength=block_counts.sum(),
        )
        prefix_xor = np.insert(
            np.bitwise_xor.accumulate(splitmix64(sketch_shingles & 0xFFFFFFFF)), 0, 0
        )[lengths_to_offsets(flip_counts)]
        keys = splitmix64(prefix_xor[1:] ^ prefix_xor[:-1]) + splitmix64(
            concat_ranges(bands << 40, block_counts)
        )
        return _Sketches(
            set_indices,
            bands,
            self.max_difference(np.minimum(lengths, band_max_size)) + 1,
            block_counts,
            keys,
            flip_counts,
        )

    def max_difference(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference of a similar pair whose smaller set has at most ``size`` elements."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )


class _SetMatcher:
    """Prunes pairs by the Hamming distance of sketches folded to a few bits per shingle, then verifies the rest exactly."""

    def __init__(self, threshold: Fraction, items: list[dict]):
        self._above, self._below = threshold.as_integer_ratio()
        self._sets = [np.frombuffer(item["shingles"], np.uint64) for item in items]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        shingles = np.concatenate(self._sets)
        words_per_sketch = int(self._sizes.max()) // 16 + 1
        folded = np.zeros(len(items) * words_per_sketch, np.uint64)
        word_indices = (
            parent_indices(self._sizes) * words_per_sketch
            + (shingles >> 6).view(np.int64) % words_per_sketch
        )
        np.bitwise_xor.at(folded, word_indices, np.uint64(1) << (shingles & 63))
        self._folded = folded.reshape(len(items), words_per_sketch)

    def plausible(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        distance = np.bitwise_count(self._folded[candidates] ^ self._folded[probe]).sum(
            axis=1, dtype=np.int64
        )
        total_size = self._sizes[candidates] + self._sizes[probe]
        return distance * (self._below + self._above) <= total_size * (
            self._below - self._above
        )

    def similar(self, probe: int, candidate: int) -> bool:
        overlap = len(
            np.intersect1d(self._sets[probe], self._sets[candidate], assume_unique=True)
        )
        return (
            overlap * self._below
            >= (self._sizes[probe] + self._sizes[candidate] - overlap) * self._above
        )
