"""Exact top-k inner product search, using pivot tables to prune candidates.

Each candidate block stores every vector's distance to a set of pivots. By the triangle inequality, the difference
between a query's and a candidate's distances to any pivot is a lower bound on the distance between them, and the
largest difference is the tightest bound (LAESA; Micó, Oncina and Vidal, 1994). Since
``2 q·x = |q|² + |x|² - |q - x|²``, this gives an upper bound on the candidate's score. Candidates are scored in
descending order of upper bound, until the next bound is below the current k-th best score.

Queries and candidates are both split into blocks of bounded size. Each task searches a series of candidate blocks for
one query block, maintaining a running top-k. Pruning works best on data with low intrinsic dimensionality; on
unstructured vectors nearly every pair is scored.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from voltmart.llm.arrays import parent_indices, concat_ranges
from voltmart.llm.rows import map_wide
from voltmart.scratch import materialize

BLOCK_ROWS = 8192
_BLOCKS_PER_TASK = 64
_MAX_SQUARED_LENGTH = 2.0**62


def quantise(vector: Column, scale: int = 64) -> Column:
    """Quantise each component ``x`` to the 64-bit integer ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm large enough for its scores to
    overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < _MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    pivots: int = 32,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, as produced by ``quantise``. The score is the exact inner
    product, ties go to the smaller id, and a query never matches its own id. Rows with a null id or vector are dropped.
    Rows are deduplicated by id, keeping the greatest vector. Short or empty vectors are zero-padded. Other columns are
    ignored.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, the pivots and the rows of a block must be positive")
    query_blocks, num_query_blocks = _build_pivot_blocks(queries, block_rows, 0)
    candidate_blocks, num_candidate_blocks = _build_pivot_blocks(
        candidates, block_rows, pivots
    )
    shards_for_parallelism = (
        2 * queries.sparkSession.sparkContext.defaultParallelism / num_query_blocks
    )
    num_shards = min(
        num_candidate_blocks,
        math.ceil(max(shards_for_parallelism, num_candidate_blocks / _BLOCKS_PER_TASK)),
    )

    # Task ``query block * num_shards + s`` receives the candidate blocks where ``block % num_shards == s``.
    num_tasks = num_query_blocks * num_shards
    query_blocks = query_blocks.selectExpr(
        f"explode(sequence(block * {num_shards}, (block + 1) * {num_shards} - 1))",
        "-1",
        "arrays",
    )
    candidate_blocks = candidate_blocks.selectExpr(
        f"explode(sequence(block % {num_shards}, {num_tasks - 1}, {num_shards}))",
        "block",
        "arrays",
    )
    task_blocks = (
        query_blocks.union(candidate_blocks)
        .toDF("task", "turn", "arrays")
        .repartitionById(num_tasks, "task")
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    matches = task_blocks.sortWithinPartitions("task", "turn").transform(
        map_wide, partial(_run_search_tasks, k), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class PivotTable(NamedTuple):
    """A block of vectors, the pivots selected from it, and a ``distances`` matrix of shape (pivots, vectors)."""

    ids: np.ndarray
    vectors: np.ndarray
    pivots: np.ndarray
    distances: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, pivots: int) -> PivotTable:
        """Build a pivot table, selecting the pivots by farthest-first traversal."""
        pivot_indices = []
        distances = np.empty((min(pivots, len(ids)), len(ids)), np.float32)
        min_distances = np.full(len(ids), np.inf)
        for row in distances:
            pivot_indices.append(min_distances.argmax())
            row[:] = _euclidean_distances(vectors, vectors[pivot_indices[-1]])
            min_distances = np.minimum(min_distances, row)
        return cls(ids, vectors, vectors[pivot_indices], distances)


class Searcher:
    """Tracks the running top-k candidates for a block of queries. ``evaluated`` counts the pairs actually scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._best = [np.empty((2, 0), np.int64)] * len(ids)
        self.evaluated = 0

    def visit(self, table: PivotTable) -> None:
        dim = max(self._vectors.shape[1], table.vectors.shape[1])
        queries, vectors, pivots = (
            _pad_vectors(matrix, dim)
            for matrix in (self._vectors, table.vectors, table.pivots)
        )
        query_sq_norms, candidate_sq_norms = (
            (matrix.astype(float) ** 2).sum(axis=1) for matrix in (queries, vectors)
        )
        # Sums of small integers are exact in single precision, which is much faster.
        dtype = (
            np.float32
            if query_sq_norms.max() * candidate_sq_norms.max() < 2.0**46
            else np.int64
        )
        query_distances = np.stack(
            [_euclidean_distances(queries, pivot) for pivot in pivots], axis=1
        ).astype(np.float32)
        tolerance = 1e-6 * (float(query_distances.max()) + float(table.distances.max()))
        queries, vectors, differences = (
            queries.astype(dtype),
            vectors.astype(dtype),
            np.empty_like(table.distances),
        )
        for query_index, query in enumerate(queries):
            np.abs(
                np.subtract(
                    table.distances,
                    query_distances[query_index, :, None],
                    out=differences,
                ),
                out=differences,
            )
            min_distances = np.maximum(
                differences.max(axis=0).astype(float) - tolerance, 0
            )
            upper_bounds = (
                (query_sq_norms[query_index] + candidate_sq_norms) * (1 + 1e-9)
                - min_distances**2
            ) / 2
            self._score_in_order(query_index, query, upper_bounds, table.ids, vectors)

    def results(self) -> pa.RecordBatch:
        ids, scores = np.concatenate(self._best, axis=1)
        query_ids = np.repeat(self._ids, [top_k.shape[1] for top_k in self._best])
        return pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})

    def _bar(self, query_index: int) -> float:
        """Return the pruning threshold: the query's k-th best score, or -inf if it has fewer than k results."""
        return (
            self._best[query_index][1, -1]
            if self._best[query_index].shape[1] == self._k
            else -np.inf
        )

    def _score_in_order(
        self,
        query_index: int,
        query: np.ndarray,
        upper_bounds: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        pending = np.flatnonzero(
            (upper_bounds >= self._bar(query_index)) & (ids != self._ids[query_index])
        )
        pending = pending[np.argsort(-upper_bounds[pending])]
        batch_size = 2 * self._k
        while len(
            batch := pending[:batch_size][
                upper_bounds[pending[:batch_size]] >= self._bar(query_index)
            ]
        ):
            scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
            meets_threshold = scores >= self._bar(query_index)
            merged = np.concatenate(
                [
                    self._best[query_index],
                    [ids[batch[meets_threshold]], scores[meets_threshold]],
                ],
                axis=1,
            )
            self._best[query_index] = merged[
                :, np.lexsort((merged[0], -merged[1]))[: self._k]
            ]
            self.evaluated += len(batch)
            pending = pending[batch_size:]
            batch_size = 3 * batch_size


def _euclidean_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - point.astype(float), axis=1)


def _pad_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, dim - vectors.shape[1])))


def _build_pivot_blocks(
    df: DataFrame, block_rows: int, pivots: int
) -> tuple[DataFrame, int]:
    """Return a materialised DataFrame with one serialised pivot table (``arrays``) per ``block``, and the block count."""

    def serialise_block(group: pa.Table) -> pa.Table:
        list_array = group["vector"].combine_chunks()
        lengths = list_array.value_lengths().to_numpy()
        values = list_array.flatten().to_numpy()
        vectors = np.zeros(
            (len(list_array), lengths.max()),
            np.min_scalar_type(-1 - np.abs(values).max(initial=0)),
        )
        vectors[parent_indices(lengths), concat_ranges(0, lengths)] = values
        np.savez(
            buffer := io.BytesIO(),
            *PivotTable.build(group["vec_id"].to_numpy(), vectors, pivots),
        )
        return pa.table({"block": group["block"][:1], "arrays": [buffer.getvalue()]})

    num_blocks = df.count() // block_rows + 1
    vectors = (
        df.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("vector").alias("vector"))
        .dropna()
    )
    bucketed = vectors.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    return (
        materialize(
            bucketed.groupBy("block").applyInArrow(
                serialise_block, "block int, arrays binary"
            ),
            "pivot-tables",
        ),
        num_blocks,
    )


def _run_search_tasks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for _, task_blocks in groupby(rows, lambda row: row["task"]):
        searcher = None
        for block in task_blocks:
            table = PivotTable(*np.load(io.BytesIO(block["arrays"])).values())
            if block["turn"] < 0:
                searcher = Searcher(table.ids, table.vectors, k)
            elif searcher:
                searcher.visit(table)
        if searcher:
            yield searcher.results()
