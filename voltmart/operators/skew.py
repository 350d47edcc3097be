"""Handle data skew by routing groups that are too large for one task to an algorithm that splits them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from voltmart.operators.joins import broadcast_if_small, lookup_join

MAX_GROUP_ROWS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or None if there are none. Scans ``df`` once to count rows."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys_df = broadcast_if_small(
        counts_df.filter(col("_size") > max_rows).drop("_size")
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unmatched, matched)`` by whether each row's key is in ``keys_df``."""
    return (
        lookup_join(df, keys_df, keys_df.columns, "anti", nulls_match=True),
        lookup_join(df, keys_df, keys_df.columns, "semi", nulls_match=True),
    )


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    *,
    small: Transform,
    large: Transform,
) -> DataFrame:
    """Apply ``small`` to groups of up to ``max_rows`` rows and ``large`` to the rest, then union the results."""
    hot_keys_df = find_hot_keys(df, keys, max_rows)
    if hot_keys_df is None:
        return small(df)
    small_groups_df, large_groups_df = split_by_keys(df, hot_keys_df)
    return small(small_groups_df).unionByName(large(large_groups_df))
