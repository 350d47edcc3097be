"""Union, deduplicate, repeat and compare rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from voltmart.functions.names import quote
from voltmart.operators.columns import select_columns, with_constant_columns

_COPIES_PER_CHUNK = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, recording each DataFrame's name in ``tag_col``."""
    return union_by_name(
        with_constant_columns(df, **{tag_col: name}) for name, df in dfs.items()
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first.

    The remaining columns break ties, so the result never depends on partitioning. Uses an aggregate
    rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate(F.min, df, keys, order_by)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, using the same ordering as :func:`deduplicate_keep_first`."""
    return _deduplicate(F.max, df, keys, order_by)


def _deduplicate(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    selected_row = agg_func(struct(*map(quote, [*order_by, *tiebreak_cols]))).alias(
        "_winner"
    )
    deduplicated_df = df.groupBy(*map(quote, keys)).agg(selected_row)
    return deduplicated_df.selectExpr(
        *(
            quote(name) if name in keys else f"_winner.{quote(name)}"
            for name in df.columns
        )
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks, which are repartitioned across all tasks before being exploded.
    """
    count_sql = quote(count_col)
    chunks_df = df.filter(f"{count_sql} > 0").selectExpr(
        "*", f"explode(sequence({count_sql}, 1, -{_COPIES_PER_CHUNK})) as _left"
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = chunks_df.repartition(
        num_partitions, *map(quote, chunks_df.columns)
    )
    exploded_df = repartitioned_df.selectExpr(
        "*", f"explode(sequence(1, least(_left, {_COPIES_PER_CHUNK}))) as _copy"
    )
    return exploded_df.drop(count_col, "_left", "_copy")


def diff_row_counts(
    left_df: DataFrame, right_df: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Compare two tables as multisets and return the distinct rows whose counts differ."""
    tagged_df = with_constant_columns(left_df, _left=True).unionByName(
        with_constant_columns(select_columns(right_df, left_df.columns), _left=False)
    )
    counts_df = tagged_df.groupBy(*map(quote, left_df.columns)).agg(
        count_if("_left").alias(left_count_col),
        count_if(~col("_left")).alias(right_count_col),
    )
    return counts_df.filter(col(left_count_col) != col(right_count_col))
