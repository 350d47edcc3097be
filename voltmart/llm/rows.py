"""DataFrame helpers for mapping over wide rows and adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    log2,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.scratch import ScratchDir

_WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**20,
    "parquet.hadoop.vectored.io.enabled": False,
}
_BINS_PER_DOUBLING = 8


def map_wide(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with memory settings suited to wide rows, such as full document texts.

    Spark's default batch size would use hundreds of megabytes of off-heap memory per task. Parquet vectored reads add
    to that: each reader thread retains a buffer as large as the largest column chunk it has read. This function lowers
    the batch size and disables vectored reads for the session, leaving either setting alone if it is already set.
    """

    def run_with_system_pool(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Arrow's default allocator retains freed memory. The system allocator lets Arrow and numpy share it.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())
        yield from function(batches)
        # Workers are reused across tasks and would otherwise stay at peak memory usage while idle.
        pa.system_memory_pool().release_unused()

    conf = rows.sparkSession.conf
    for key, value in _WIDE_ROW_SETTINGS.items():
        if (
            conf.get(key, None) is None
            and conf.get(f"spark.hadoop.{key}", None) is None
        ):
            conf.set(key, value)
    return rows.mapInArrow(run_with_system_pool, schema)


def count_text_bytes(rows: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers a full scan of the column."""
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def left_join_as_struct(
    rows: DataFrame, lookup: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` as one struct column, null for unmatched rows. Returns the result and that column's name.

    ``join_keys`` maps the key columns of ``lookup`` to expressions over ``rows``; the join is null-safe. ``lookup`` is
    evaluated eagerly and, if small enough, broadcast to avoid shuffling ``rows``.
    """
    struct_name = unique_column_name(rows, "attached")
    aliases = {key: unique_column_name(rows, f"attached_{key}") for key in join_keys}
    values = struct(
        *(column for column in lookup.columns if column not in join_keys)
    ).alias(struct_name)
    right = broadcast_if_small(
        lookup.select(
            *(col(key).alias(alias) for key, alias in aliases.items()), values
        )
    )
    left = rows.withColumns({aliases[key]: value for key, value in join_keys.items()})
    return (
        lookup_join(left, right, list(aliases.values()), nulls_match=True).drop(
            *aliases.values()
        ),
        struct_name,
    )


def top_n_by_score(
    rows: DataFrame, score_col: str, n: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ``n`` rows with the highest positive score, breaking ties by the other columns in ascending order.

    A plain limit would send ``n`` rows from every partition to a single task. To avoid that, rows are prefiltered using
    a log-scale histogram of the scores, which has few bins regardless of data size.
    """
    rows = scratch.store(rows)
    score_bin = floor(log2(score_col) * _BINS_PER_DOUBLING)
    candidates, cumulative_count = rows, 0
    for min_bin, bin_count in sorted(
        rows.groupBy(score_bin).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + bin_count) >= n:
            candidates = rows.filter(score_bin >= min_bin)
            break
    return candidates.orderBy(desc(score_col), *rows.drop(score_col).columns).limit(n)


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so Spark does not inline the expression into each filter on it."""
    return rows.withColumn(name, explode(array(expr)))
