"""Pack tokenised documents into fixed-capacity training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open sequences by gap
(remaining capacity) and places each piece to minimise the sum of the squared counts. This keeps many different gap
sizes available, so most sequences are closed by a piece that fits exactly.

Texts are repartitioned evenly into groups of bounded size, regardless of source or length. Each group is tokenised and
packed in a single task, so the texts are shuffled once and the token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
)

from voltmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_chunks,
)
from voltmart.llm.rows import map_wide
from voltmart.llm.tokenizer import SharedTokenizer

GROUP_BYTES = 16 * 2**20
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]
_PIECES_PER_BATCH = 256
# Keep chunks small: tokenising allocates several numbers per word, on top of the vocabulary and the group's token ids.
_CHUNK_BYTES = 2**19
_FALLBACK_COST = 1e18


def pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = 2048,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack each document's token ids, including the EOS token, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Returns one row per piece, grouped by sequence and in order: ``doc_id``, zero-based ``piece``, ``start`` in the
    document, ``length``, ``ids`` as little-endian 32-bit integers, ``sequence_id``, and ``offset`` in the sequence.

    Null or empty text yields a piece containing only the EOS token. All rows are packed, including duplicates and rows
    with a null id. Pieces of equal length are placed in ``doc_id`` order. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")

    texts = documents.select(col("doc_id").cast("long"), "text")
    # Add a per-row overhead, since even an empty text uses memory.
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0
    )
    partitioned = texts.repartition(total_bytes // group_bytes + 1)
    return partitioned.transform(
        map_wide, partial(_pack_group, tokenizer, capacity), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces, in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return their sequence ids and offsets. Ties go to the tightest fit.

    The standard algorithm keeps opening sequences in anticipation of future pieces. Here, once there are enough to hold
    all tokens, a new one is opened only for a piece that fits nowhere else. Sequences within 1/256 of full are excluded
    from the counts so that near-exact fits are not penalised; they can still accept a piece.
    """
    min_sequences = -(-int(lengths.sum()) // capacity)
    negligible_gap = capacity // 256
    open_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a sequence is removed from or added to a gap's bucket. A new sequence starts
    # from the gap ``capacity``, which is not counted.
    remove_cost = np.append(np.full(capacity, np.inf), 0)
    add_cost = 1.0 * (np.arange(capacity + 1) > negligible_gap)

    def update_costs(gap: int) -> None:
        count = len(open_by_gap[gap])
        is_counted = gap > negligible_gap
        remove_cost[gap] = is_counted * (1 - 2 * count) if count else np.inf
        add_cost[gap] = is_counted * (1 + 2 * count)

    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for piece_index, length in enumerate(lengths.tolist()):
        remaining = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = remaining + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
            if num_sequences == min_sequences:
                remove_cost[capacity] = _FALLBACK_COST
        else:
            sequence_id = open_by_gap[gap].pop()
            update_costs(gap)
        if remaining:
            open_by_gap[remaining].append(sequence_id)
            update_costs(remaining)
        sequence_ids[piece_index], offsets[piece_index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _pack_group(
    tokenizer: SharedTokenizer, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise and pack one partition. Only piece metadata is sorted, so token ids are held in memory once."""
    metadata_batches, token_ids = [], []
    for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        encoded, token_counts = tokenizer.encode(chunk["text"])
        metadata_batches.append(
            _split_into_pieces(chunk["doc_id"], token_counts, capacity)
        )
        token_ids += np.split(
            encoded, lengths_to_offsets(metadata_batches[-1]["length"].to_numpy())[1:-1]
        )
    if not metadata_batches:
        return
    pieces = pa.concat_batches(metadata_batches)
    longest_first = pc.sort_indices(pieces, _LONGEST_FIRST).to_numpy()
    sequence_ids, offsets = place_by_sum_of_squares(
        pieces["length"].to_numpy()[longest_first], capacity
    )
    sequence_ids += TaskContext.get().partitionId() << 32
    for indices in np.array_split(
        np.lexsort((offsets, sequence_ids)), len(token_ids) // _PIECES_PER_BATCH + 1
    ):
        batch = pieces.take(longest_first[indices])
        tokens = np.concatenate(
            [token_ids[piece_index] for piece_index in longest_first[indices]]
        )
        new_columns = [
            to_binary_array(tokens, lengths_to_offsets(batch["length"].to_numpy())),
            sequence_ids[indices],
            offsets[indices],
        ]
        yield pa.record_batch(
            [*batch.columns, *new_columns],
            names=[*batch.schema.names, "ids", "sequence_id", "offset"],
        )


def _split_into_pieces(
    doc_ids: pa.Array, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    end = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    key_columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
    }
    return pa.record_batch({**key_columns, "start": start, "length": end - start})
