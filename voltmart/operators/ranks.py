"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds a whole group in one task. This module counts the groups first and narrows down
large ones iteratively: a histogram, pre-aggregated before the shuffle, locates the bin that holds each target rank,
and only that bin is examined again. Values are collected and sorted once few enough remain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.skew import MAX_GROUP_ROWS, transform_by_group_size
from voltmart.scratch import ScratchDir

MAX_COLLECTED_FULL_ROWS = 10_000
_NUM_BINS = 1024


def with_row_numbers(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Add 1-based row numbers per key, ordered by ``order_by``, without shuffling a whole key to one task.

    The rows are range-partitioned, sorted and materialized. A window then sums one count per key and partition.
    """
    sorted_df = df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_at": monotonically_increasing_id(),
    }
    indexed_df = scratch.store(sorted_df.withColumns(position_cols))
    partition_stats_df = indexed_df.groupBy(key, "_range").agg(
        count("*").alias("_rows"), F.max("_at").alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(key).orderBy("_range")) - col(
        "_last"
    )
    offsets_df = broadcast_if_small(
        partition_stats_df.select(key, "_range", offset.alias("_shift")),
        scratch=scratch,
    )
    joined_df = lookup_join(
        indexed_df, offsets_df, [key, "_range"], "inner", nulls_match=True
    )
    return joined_df.select(*df.columns, (col("_at") + col("_shift")).alias(output_col))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[int, str],
    max_sort_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each group's value at each of ``ranks`` (1-based, ascending).

    ``ranks`` maps a tag to a SQL expression over the group's ``row_count``. The values must be finite.
    Returns the keys, ``tag``, ``row_count`` and the value.
    """
    values_df = df.select(*keys, col(value_col).alias("_value"))
    target_ranks = array(
        *(
            F.expr(f"struct({tag} as tag, bigint({rank}) as rank)")
            for tag, rank in ranks.items()
        )
    )

    large_groups_df = broadcast_if_small(
        _compute_group_bounds(values_df, keys).filter(col("_size") > max_sort_rows)
    )
    if large_groups_df.isEmpty():
        collected_df = _collect_sorted_values(values_df, keys).withColumns(
            {"row_count": lit(None), "_wanted": lit(None)}
        )
    else:
        ranges_df = large_groups_df.withColumn("row_count", col("_size")).withColumn(
            "_wanted", target_ranks
        )
        collected_df = _collect_rank_ranges(values_df, ranges_df, keys, max_sort_rows)

    # Groups collected in full have no row count or target ranks yet. A range of equal values stores just one value.
    counted_df = collected_df.withColumn(
        "row_count", coalesce("row_count", size("_sorted")).cast("bigint")
    )
    ranked_df = counted_df.withColumn("_wanted", coalesce("_wanted", target_ranks))
    value_at_rank = F.expr(
        "element_at(_sorted, int(least(rank, size(_sorted))))"
    ).alias(value_col)
    return ranked_df.select("*", inline("_wanted")).select(
        *keys, "tag", "row_count", value_at_rank
    )


def _collect_rank_ranges(
    values_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], max_sort_rows: int
) -> DataFrame:
    """Refine the large groups' ranges until each is small, then collect those and the other groups in one pass.

    Each row of ``ranges_df`` is a range of one group's values and the target ranks (``_wanted``) within it.
    Ranges never overlap.
    """
    scratch = ScratchDir(values_df.sparkSession, "ranks")
    counted_df = lookup_join(
        values_df, ranges_df.select(*keys, "row_count"), keys, nulls_match=True
    )
    has_multiple_values = col("_low") < col("_high")
    needs_refinement = has_multiple_values & (col("_size") > max_sort_rows)
    while not ranges_df.filter(needs_refinement).isEmpty():
        refined_df = _refine_rank_ranges(
            values_df, ranges_df.filter(needs_refinement), keys
        )
        ranges_df = broadcast_if_small(
            ranges_df.filter(~needs_refinement).unionByName(refined_df), scratch=scratch
        )

    candidates_df = _join_value_ranges(
        counted_df, ranges_df.filter(has_multiple_values), keys, "left"
    ).filter("row_count is null or _low is not null")
    collected_df = lookup_join(
        _collect_sorted_values(candidates_df, [*keys, "_low"]),
        ranges_df,
        [*keys, "_low"],
        nulls_match=True,
    )
    return collected_df.unionByName(
        ranges_df.filter(~has_multiple_values).withColumn("_sorted", array("_low"))
    )


def _compute_group_bounds(
    values_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    return values_df.groupBy(*keys).agg(
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _collect_by_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    """Aggregate by key. Spark sorts rows by key to collect lists, so a leading hash avoids string comparisons."""
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(agg_expr).drop("_hash")


def _collect_sorted_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _collect_by_key(
        values_df, keys, sort_array(collect_list("_value")).alias("_sorted")
    )


def _join_value_ranges(
    values_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    in_range = F.expr("_value between _low and _high")
    return lookup_join(
        values_df,
        ranges_df.select(*keys, "_low", "_high"),
        keys,
        how,
        nulls_match=True,
        where=in_range,
    )


def _refine_rank_ranges(
    values_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each range into histogram bins and keep the bins that contain a target rank."""
    # Halving avoids overflow. The maximum value gets its own bin, which guarantees that every range shrinks.
    fraction_sql = (
        "coalesce(try_divide(_value / 2 - _low / 2, _high / 2 - _low / 2), 0)"
    )
    bin_number = F.expr(
        f"if(_value = _high, {_NUM_BINS + 1}, floor({fraction_sql} * {_NUM_BINS}))"
    ).alias("_bin")
    bins_df = _compute_group_bounds(
        _join_value_ranges(values_df, ranges_df, keys),
        [*keys, col("_low").alias("_span"), bin_number],
    )
    bin_window = Window.partitionBy(*keys, "_span").orderBy("_bin")
    bins_df = bins_df.withColumn(
        "_below", F.sum("_size").over(bin_window) - col("_size")
    )

    targets_df = ranges_df.select(
        *keys, col("_low").alias("_span"), "row_count", "_wanted"
    )
    relative_ranks_sql = (
        "transform(_wanted, w -> struct(w.tag as tag, w.rank - _below as rank))"
    )
    return (
        lookup_join(bins_df, targets_df, [*keys, "_span"], "inner", nulls_match=True)
        .withColumn(
            "_wanted",
            F.expr(f"filter({relative_ranks_sql}, w -> w.rank between 1 and _size)"),
        )
        .filter("size(_wanted) > 0")
        .select(*ranges_df.columns)
    )


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    mad_col: str,
    max_sort_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the group's ``row_count``, exact median and median absolute deviation (MAD) to each row.

    The values must be finite. Small groups need one shuffle for all three; large groups use
    :func:`values_at_ranks`, and their rows are never collected into one task.
    """

    def array_median(sorted_col: str) -> Column:
        return F.expr(
            f"{sorted_col}[int((row_count - 1) div 2)] / 2 + {sorted_col}[int(row_count div 2)] / 2"
        )

    def add_small_group_stats(subset_df: DataFrame) -> DataFrame:
        non_key_struct = struct(
            *(name for name in subset_df.columns if name not in keys)
        )
        groups_df = _collect_by_key(
            subset_df, keys, collect_list(non_key_struct).alias("_rows")
        )
        groups_df = groups_df.withColumn("row_count", size("_rows").cast("bigint"))
        groups_df = _with_column_evaluated_once(
            groups_df, "_values", sort_array(f"_rows.{value_col}")
        )
        deviations = transform("_values", lambda x: F.abs(x - array_median("_values")))
        groups_df = _with_column_evaluated_once(
            groups_df, "_distances", sort_array(deviations)
        )
        groups_df = groups_df.withColumns(
            {median_col: array_median("_values"), mad_col: array_median("_distances")}
        )
        return groups_df.select(
            *keys, inline("_rows"), "row_count", median_col, mad_col
        )

    def add_large_group_stats(subset_df: DataFrame) -> DataFrame:
        scratch = ScratchDir(subset_df.sparkSession, "medians")
        median_ranks = {0: "(row_count + 1) div 2", 1: "row_count div 2 + 1"}

        def compute_medians(values_df: DataFrame, output_col: str) -> DataFrame:
            middle_values_df = values_at_ranks(
                values_df, keys, value_col, median_ranks, max_sort_rows
            )
            return middle_values_df.groupBy(*keys, "row_count").agg(
                F.sum(col(value_col) / 2).alias(output_col)
            )

        values_df = scratch.store(subset_df.select(*keys, value_col))
        medians_df = broadcast_if_small(
            compute_medians(values_df, median_col), scratch=scratch
        )
        joined_df = lookup_join(values_df, medians_df, keys, nulls_match=True)
        mad_df = compute_medians(
            joined_df.withColumn(value_col, F.abs(col(value_col) - col(median_col))),
            mad_col,
        ).drop("row_count")
        stats_df = broadcast_if_small(
            lookup_join(mad_df, medians_df, keys, nulls_match=True), scratch=scratch
        )
        return lookup_join(subset_df, stats_df, keys, nulls_match=True)

    max_rows = min(max_sort_rows, MAX_COLLECTED_FULL_ROWS)
    result_df = transform_by_group_size(
        df, keys, max_rows, small=add_small_group_stats, large=add_large_group_stats
    )
    return result_df.select(*df.columns, "row_count", median_col, mad_col)


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column without letting Spark inline it at every use, including in per-element lambdas."""
    return df.withColumn(output_col, explode(array(expr)))
