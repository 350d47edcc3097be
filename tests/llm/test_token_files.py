import zlib
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table, token_ids, with_conflicting_columns
from voltmart.llm.arrays import splitmix64
from voltmart.llm.range_coder import RangeDecoder, RangeEncoder
from voltmart.llm.token_blocks import MAX_ALPHABET, decode_block, encode_block
from voltmart.llm.token_files import read_token_files, write_token_files
from voltmart.llm.tokenizer import SharedTokenizer


def test_range_coder_handles_extreme_intervals_and_carries():
    rng = np.random.default_rng(0)
    totals = 2 ** rng.integers(0, 30, (400, 500))
    widths = np.maximum(totals >> rng.integers(0, 30, totals.shape), 1)
    lows = np.where(
        rng.random(totals.shape) < 0.7,
        totals - widths,
        rng.integers(0, totals - widths + 1),
    )
    encoder = RangeEncoder(500)
    for step in zip(lows, widths, totals):
        encoder.put(*step)
    decoder = RangeDecoder(*encoder.finish())
    for low, width, total in zip(lows, widths, totals):
        value = decoder.peek(total)
        assert ((low <= value) & (value < low + width)).all()
        decoder.take(low, width)


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [
        (0, 1),
        (1, 1),
        (3, MAX_ALPHABET),
        (1023, 2),
        (1025, 50_257),
        (70_001, 1),
        (200_000, 300),
    ],
)
def test_blocks_round_trip(length, alphabet):
    ids = np.random.default_rng(length).integers(0, alphabet, length)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize(("order", "most_bits"), [(0, 3.3), (1, 1.5), (2, 1.8)])
def test_each_context_order_reduces_encoded_size(order, most_bits):
    """90% of IDs follow a rule based on the previous ``order`` IDs. Without that context, each would cost 6 bits."""
    rng = np.random.default_rng(order)
    transitions = rng.integers(0, 64, (64, 64))
    ids = rng.integers(0, 64, 400_000).tolist()
    for i in np.flatnonzero(rng.random(len(ids)) < 0.9).tolist():
        ids[i] = (
            ids[i] % 4,
            (5 * ids[i - 1] + 1) % 64,
            transitions[ids[i - 2], ids[i - 1]],
        )[order]
    block = encode_block(np.array(ids))
    assert 8 * len(block) / len(ids) < most_bits and decode_block(block).tolist() == ids


def test_block_encoding_is_byte_compatible_with_existing_files():
    random_values = splitmix64(np.arange(600_000))
    ids = random_values % 50_000 >> (random_values >> 60)
    block = encode_block(ids)
    assert (len(block), zlib.adler32(block)) == (849_328, 2_813_282_028)
    assert np.array_equal(decode_block(block), ids)


def test_decode_detects_corrupted_blocks():
    block = encode_block(np.arange(40))
    # Flip one bit in each byte in turn, then check truncated and empty blocks.
    corrupted_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for invalid_block in [*corrupted_blocks, block[:-1], b""]:
        with pytest.raises(ValueError, match="damaged"):
            decode_block(invalid_block)


def test_files_round_trip_in_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-(2**62), None),
        (-1, ""),
        (0, "a"),
        (0, "b"),
        (0, "b"),
        (1, generate_text("long", 30_000, "es")),
    ]
    rows += [(7 * i, f"{generate_text(i, i)} <|endoftext|> 中") for i in range(1, 60)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(table(spark, rows[::-1]), "shard", "block"),
        SharedTokenizer(spark),
        output_dir,
        1000,
    )

    def read_documents(**options):
        documents = read_token_files(spark, output_dir, **options).collect()
        return sorted(
            (
                doc.start,
                doc.doc_id,
                doc.n_tokens,
                np.frombuffer(doc.ids, "<u4").tolist(),
            )
            for doc in documents
        )

    ids_per_doc = [token_ids(text) for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (offset, doc_id, len(ids), ids)
        for offset, (doc_id, _), ids in zip(offsets, rows, ids_per_doc)
    ]
    assert read_documents() == expected
    assert read_documents(between=(70, 100)) == [
        row for row in expected if 70 <= (row[1] or 0) <= 100
    ]


def test_empty_input(spark, tmp_path):
    write_token_files(
        table(spark, []), SharedTokenizer(spark), str(tmp_path / "tokens")
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
