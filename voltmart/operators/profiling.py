"""Profile the columns and keys of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from voltmart.functions.names import column, quote, sql_text
from voltmart.operators.reshape import union_by_name

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_SKETCH_GROUPS = 256
_KEYS_TRACKED_PER_SHARE = 16


def profile_columns(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the row count, null count and exact distinct count of each non-grouping column, per group.

    Columns are aggregated separately, so each scan reads one column and each shuffle holds only its distinct values.
    """

    def count_values(name: str) -> DataFrame:
        counts_df = df.groupBy(*group_by, column(name).alias("value")).agg(
            count("*").alias("uses")
        )
        return counts_df.selectExpr(
            *group_by,
            f"{sql_text(name)} as column_name",
            "value is null as missing",
            "uses",
        )

    return (
        union_by_name(count_values(name) for name in df.columns if name not in group_by)
        .groupBy(*group_by, "column_name")
        .agg(
            expr("sum(uses) as row_count"),
            expr("sum(if(missing, uses, 0)) as null_count"),
            expr("count_if(not missing) as distinct_count"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Find each key column's values, including null, that occur in more than ``min_share`` of the rows, in one scan.

    Fixed-size frequent-items sketches are shuffled instead of the keys. Their count error is less than a quarter
    of ``min_share`` of the rows, so every value above ``min_share`` is returned and none below half of it.
    """
    max_tracked = math.ceil(_KEYS_TRACKED_PER_SHARE / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = [
        expr(f"approx_top_k_accumulate({quote(key)}, {max_tracked}) as {quote(key)}")
        for key in keys
    ]
    partial_agg = df.withColumn(
        "_group", spark_partition_id() % _SKETCH_GROUPS
    ).groupBy("_group")
    partial_agg = partial_agg.agg(count("*").alias("table_rows"), *sketches)
    merged_df = (
        partial_agg.unpivot(
            "table_rows", list(map(quote, keys)), "key_column", "sketch"
        )
        .groupBy("key_column")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"),
        )
    )
    estimates_df = merged_df.selectExpr(
        "key_column",
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (key_value, estimated_rows)",
        "table_rows",
    )
    return estimates_df.filter(
        col("estimated_rows") >= 0.75 * min_share * col("table_rows")
    )


def profile_join_integrity(keys_df: DataFrame) -> DataFrame:
    """Compute join integrity metrics from each side's row counts per key, without running the joins.

    ``keys_df`` has one row per child or parent row, with the columns ``link``, ``key`` and ``is_child``.
    """
    counts_df = keys_df.groupBy("link", "key").agg(
        expr("count_if(is_child) as children"),
        expr("count_if(not is_child) as parents"),
    )
    return counts_df.groupBy("link").agg(
        expr("sum(children) as child_rows"),
        expr("sum(if(key is null, children, 0)) as null_rows"),
        expr("sum(if(key is not null and parents = 0, children, 0)) as orphan_rows"),
        expr(
            "sum(if(key is not null and parents > 1, children, 0)) as multiplied_rows"
        ),
        expr("sum(children * parents) as joined_rows"),
    )
