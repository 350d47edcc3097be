"""Write and read a tokenised corpus as range-coded blocks sorted by document id.

A directory holds numbered shards, each covering a range of ``doc_id``. A shard is a Parquet file with one row per
block: the encoded bytes (see ``token_blocks``) and an index of the complete documents they contain. Parquet is only a
container format. It lets Spark commit the files on any file system, split them between blocks, and skip blocks by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, spark_partition_id

from voltmart.llm.arrays import to_binary_array, lengths_to_offsets, iter_text_chunks
from voltmart.llm.rows import map_wide
from voltmart.llm.token_blocks import decode_block, encode_block
from voltmart.llm.tokenizer import SharedTokenizer

IDS_PER_BLOCK = 2**22
_BLOCK_SCHEMA = "start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_STORED_BLOCK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, shard int, first_doc_id bigint, last_doc_id bigint"
)
# Each row holds megabytes of incompressible data, so flush row groups after only a few rows.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents_df: DataFrame,
    tokenizer: SharedTokenizer,
    path: str,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Tokenise each ``text``, append the end id, and write the ids to the new directory ``path`` in ``doc_id`` order.

    A block is flushed after the document that brings it to ``ids_per_block``, so documents never span blocks. A null or
    empty text yields only the end id. Every row is written: null ``doc_id`` values sort first, and duplicates are
    ordered by text. Other columns are ignored, and empty input produces a directory with no blocks.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered_ids, block_start = [], 0, 0
        for chunk in iter_text_chunks(batches):
            ids, lengths = tokenizer.encode(chunk["text"])
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(),
                np.split(ids, lengths_to_offsets(lengths)[1:-1]),
            ):
                buffer.append((doc_id, token_ids))
                num_buffered_ids += len(token_ids)
                if num_buffered_ids >= ids_per_block:
                    yield _build_block_row(buffer, block_start)
                    buffer, num_buffered_ids, block_start = (
                        [],
                        0,
                        block_start + num_buffered_ids,
                    )
        if buffer:
            yield _build_block_row(buffer, block_start)

    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks_df = sorted_df.transform(
        map_wide, encode_partition, _BLOCK_SCHEMA
    ).withColumn("shard", spark_partition_id())
    index_columns = {
        "first_doc_id": array_min("doc_ids"),
        "last_doc_id": array_max("doc_ids"),
    }
    blocks_df.withColumns(index_columns).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read a directory into ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    If ``between`` is given, only documents with a ``doc_id`` in that inclusive range are returned, and only their
    blocks are read. A corrupt block fails the read.
    """
    blocks_df = spark.read.schema(_STORED_BLOCK_SCHEMA).parquet(path)
    # This collects only one row per file and scans only the index columns.
    shard_sizes = sorted(blocks_df.groupBy("shard").agg(F.sum("n_ids")).collect())
    shard_starts = dict(
        zip(
            (shard for shard, _ in shard_sizes),
            lengths_to_offsets([size for _, size in shard_sizes]).tolist(),
        )
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": shard_starts[row["shard"].as_py()]
                    + row["start_in_shard"].as_py()
                    + offsets[:-1],
                    "n_tokens": row["lengths"].values,
                    "ids": to_binary_array(decode_block(row["block"].as_py()), offsets),
                }
            )

    if between:
        blocks_df = blocks_df.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    documents_df = blocks_df.transform(
        map_wide,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
    return (
        documents_df.filter(col("doc_id").between(*between))
        if between
        else documents_df
    )


def _build_block_row(
    documents: list[tuple[int | None, np.ndarray]], block_start: int
) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*documents)
    lengths = list(map(len, token_ids))
    return pa.record_batch(
        {
            "start_in_shard": [block_start],
            "n_ids": [sum(lengths)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [lengths],
            "block": [encode_block(np.concatenate(token_ids))],
        }
    )
