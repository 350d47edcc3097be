"""Deduplicate entity-attribute-value rows to one value per entity and attribute, and pivot them to wide format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from voltmart.functions.names import quote, sql_text
from voltmart.operators.joins import lookup_join
from voltmart.operators.reshape import deduplicate_keep_first, union_by_name

MAX_PARENTS = 32


def get_first_values(
    df: DataFrame,
    attribute_col: str,
    value_col: str,
    order_by: str,
    levels: Sequence[DataFrame],
    nulls_match: bool = False,
    max_parents: int = MAX_PARENTS,
) -> DataFrame:
    """Return the first value per entity and attribute, rolling values up through the hierarchy ``levels``.

    Each level has a child column and a parent column, and ``df`` holds the first level's child key. Values are
    ordered by child key from the top level down, nulls last, and then by ``order_by``. Null values are not skipped.
    A level with a third column is ordered by that column instead of the child key.

    The levels are joined to each other first, so ``df`` is joined only once and then deduplicated. If one input row
    could fan out to more than ``max_parents`` rows, values are deduplicated before the level that exceeds the limit.
    """

    def roll_up(
        values_df: DataFrame, path_df: DataFrame | None, child_col: str
    ) -> DataFrame:
        """Return the first value per ``child_col`` and attribute, after joining to ``path_df`` if given."""
        sort_keys = []
        if path_df is not None:
            values_df = lookup_join(
                values_df,
                path_df.distinct(),
                path_df.columns[0],
                "inner",
                nulls_match=nulls_match,
            )
            sort_keys = [
                rank_exprs[key]
                for key in reversed(path_df.columns[:-1])
                if key in rank_exprs
            ]
        ranked_df = values_df.select(
            child_col,
            attribute_col,
            value_col,
            expr(f"struct({', '.join([*sort_keys, '_order'])}) as _order"),
        )
        return deduplicate_keep_first(ranked_df, [child_col, attribute_col], ["_order"])

    ranked_levels = [
        _prepare_level_ranking(level_df if nulls_match else level_df.dropna())
        for level_df in levels
    ]
    levels, rank_exprs = [level_df for level_df, _ in ranked_levels], {
        level_df.columns[0]: rank_sql for level_df, rank_sql in ranked_levels
    }
    values_df = df.select(
        levels[0].columns[0], attribute_col, value_col, col(order_by).alias("_order")
    )
    path_df, fan_out = None, 1
    for level_df, level_fan_out in zip(levels, max_parents_per_level(levels)):
        child_col, fan_out = level_df.columns[0], fan_out * level_fan_out
        if fan_out > max_parents:
            values_df, path_df, fan_out = (
                roll_up(values_df, path_df, child_col),
                None,
                level_fan_out,
            )
        path_df = (
            level_df
            if path_df is None
            else lookup_join(
                path_df, level_df, child_col, "inner", nulls_match=nulls_match
            )
        )
    return roll_up(values_df, path_df, path_df.columns[-1]).drop("_order")


def _prepare_level_ranking(level_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the level with its child column first and parent column last, and the SQL that orders its rows."""
    child_col, parent_col, *position_cols = map(quote, level_df.columns)
    if not position_cols:
        return level_df, f"{child_col} is null, {child_col}"
    rank_col = quote(f"_position_of_{level_df.columns[0]}")
    return (
        level_df.groupBy(child_col, parent_col)
        .agg(expr(f"min({position_cols[0]}) as {rank_col}"))
        .select(child_col, rank_col, parent_col),
        rank_col,
    )


def max_parents_per_level(levels: Sequence[DataFrame]) -> list[int]:
    """Return each level's maximum row count per child key (its first column)."""
    children_df = union_by_name(
        level_df.select(
            lit(index).alias("level"),
            xxhash64(quote(level_df.columns[0])).alias("child"),
        )
        for index, level_df in enumerate(levels)
    )
    max_exprs = (
        f"zeroifnull(max(count) filter (where level = {index}))"
        for index in range(len(levels))
    )
    return list(
        children_df.groupBy("level", "child").count().selectExpr(*max_exprs).first()
    )


def pivot_attributes(
    df: DataFrame,
    key: str,
    attribute_col: str,
    value_col: str,
    columns: Mapping[str, int | str],
) -> DataFrame:
    """Pivot rows that are unique per key and attribute. ``columns`` maps each output column name to its attribute.

    A missing attribute produces a null column, and a key with only unmapped attributes still gets a row.
    Builds a map per key because Spark's ``pivot`` checks every row against every column for string values.
    """
    literals = {
        name: sql_text(attribute) if isinstance(attribute, str) else str(attribute)
        for name, attribute in columns.items()
    }
    filter_sql = f"{quote(attribute_col)} in ({', '.join(literals.values()) or 'null'})"
    map_sql = f"map_from_entries(collect_list(struct({quote(attribute_col)}, {quote(value_col)})) filter (where {filter_sql}))"
    maps_df = df.groupBy(quote(key)).agg(expr(f"{map_sql} as _cells"))
    return maps_df.selectExpr(
        quote(key),
        *(f"_cells[{literal}] as {quote(name)}" for name, literal in literals.items()),
    )
