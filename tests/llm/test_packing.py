import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table, token_ids, with_conflicting_columns
from tests.support import data_dir
from voltmart.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_by_sum_of_squares,
)
from voltmart.llm.queries import packed_pieces
from voltmart.llm.tokenizer import SharedTokenizer


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimises_sum_of_squares(seed):
    capacity = 12
    lengths = random.Random(seed).choices(range(1, 13), k=300)
    gaps = []

    def sum_of_squares(sequence_id, length):
        new_gaps = [
            gap - length * (i == sequence_id) for i, gap in enumerate([*gaps, capacity])
        ]
        return sum(
            count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < capacity
        )

    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(np.array(lengths), capacity)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        if not candidates or len(gaps) * capacity < sum(lengths):
            candidates.append(len(gaps))
        assert sequence_id in candidates and sum_of_squares(sequence_id, length) == min(
            sum_of_squares(candidate, length) for candidate in candidates
        )
        gaps += [capacity] * int(sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_pieces_and_sequences_preserve_all_token_ids(spark):
    rows = [(i, generate_text(i, i)) for i in range(80)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (5, generate_text(5, 5)),
        (-3, " a" * 63),
        (-4, " a" * 64),
    ]
    rows += [(-5, generate_text("long", 20_000, "de"))]
    documents = with_conflicting_columns(table(spark, rows), "length", "offset", "ids")
    pieces = pack_documents(
        documents, SharedTokenizer(spark), capacity=64, group_bytes=100_000
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(text)
        end_offsets = range(len(ids), 0, -64)[::-1]
        for piece_index, end in enumerate(end_offsets):
            expected[
                doc_id,
                piece_index,
                max(end - 64, 0),
                tuple(ids[max(end - 64, 0) : end]),
            ] += 1
    piece_rows = pieces.collect()
    assert (
        Counter(
            (*row[:3], tuple(np.frombuffer(row.ids, "<u4").tolist()))
            for row in piece_rows
        )
        == expected
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 64 for row in sequences.values()
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length] == row.ids
        for row in piece_rows
    )


def test_empty_input(spark):
    assert pack_documents(table(spark, []), SharedTokenizer(spark)).collect() == []


def test_corpus_sequence_count_is_near_optimal(spark):
    pieces = packed_pieces(spark, data_dir("sf0.01"))
    token_count, sequence_count = pieces.selectExpr(
        "sum(length)", "count(distinct sequence_id)"
    ).first()
    assert sequence_count <= 1.005 * math.ceil(token_count / 2048)
