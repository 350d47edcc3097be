"""Operators over the history of a key: validity periods, as-of joins and sessionization.

Timestamps have no time zone. For any one key, a task holds at most a size-checked number of rows, one hour of
distinct timestamps, or one aggregate row per time bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lead,
    least,
    lit,
    struct,
    zeroifnull,
)

from voltmart.functions.dates import interval, time_slot
from voltmart.operators.joins import lookup_join
from voltmart.operators.skew import (
    MAX_GROUP_ROWS,
    transform_by_group_size,
    find_hot_keys,
    split_by_keys,
)

MAX_VERSIONS_SCANNED = 128
_CHUNK_SECONDS = 3600


class _RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding rows (following if ``later``), and a function to combine partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    later: bool = False


def _null_safe_add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    wanted: Mapping[str, _RunningAggregate],
) -> DataFrame:
    def build_window_expr(spec: _RunningAggregate) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            desc(time) if spec.later else asc(time)
        )
        return spec.aggregate(spec.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return rows.withColumns(
        {name: build_window_expr(spec) for name, spec in wanted.items()}
    )


def _with_chunked_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    wanted: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """Apply :func:`_with_running_aggregates` in hourly chunks, carrying over the aggregate of the preceding chunks."""
    chunk_keys = [*keys, "_chunk"]
    rows = rows.withColumn("_chunk", time_slot(time, _CHUNK_SECONDS))
    carry_specs = {f"_carried_{name}": spec for name, spec in wanted.items()}
    totals_df = rows.groupBy(*chunk_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in carry_specs.items())
    )
    total_specs = {
        name: spec._replace(value=col(name)) for name, spec in carry_specs.items()
    }
    carry_df = _with_running_aggregates(totals_df, keys, "_chunk", total_specs)
    joined_df = _with_running_aggregates(rows, chunk_keys, time, wanted).join(
        carry_df, chunk_keys
    )
    combined_cols = {
        name: spec.combine(col(f"_carried_{name}"), col(name))
        for name, spec in wanted.items()
    }
    return joined_df.withColumns(combined_cols).drop("_chunk", *carry_specs)


def build_validity_periods(
    history_df: DataFrame,
    key: str,
    time: str,
    tracked_cols: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Build SCD Type 2 validity periods, starting a new version whenever one of ``tracked_cols`` changes.

    There must be one row per key and time, both non-null. Returns the key, ``version``, the tracked columns,
    ``valid_from`` and the exclusive ``valid_to``, which is null for the current version.
    """
    state = struct(*tracked_cols)

    def build_periods(
        subset_df: DataFrame, add_running_aggs: Callable[..., DataFrame]
    ) -> DataFrame:
        previous_spec = _RunningAggregate(
            F.max, greatest, struct(time, state.alias("state"))
        )
        changes_df = add_running_aggs(
            subset_df, [key], time, {"_previous": previous_spec}
        ).filter(~col("_previous.state").eqNullSafe(state))
        period_specs = {
            "_earlier": _RunningAggregate(F.sum, _null_safe_add, lit(1)),
            "valid_to": _RunningAggregate(F.min, least, col(time), later=True),
        }
        version = (zeroifnull("_earlier") + 1).cast("int").alias("version")
        periods_df = add_running_aggs(changes_df, [key], time, period_specs)
        return periods_df.select(
            key, version, *tracked_cols, col(time).alias("valid_from"), "valid_to"
        )

    return transform_by_group_size(
        history_df.select(key, time, *tracked_cols),
        [key],
        max_rows,
        small=lambda subset_df: build_periods(subset_df, _with_running_aggregates),
        large=lambda subset_df: build_periods(
            subset_df, _with_chunked_running_aggregates
        ),
    )


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    at: str,
    since: str,
    max_versions: int = MAX_VERSIONS_SCANNED,
) -> DataFrame:
    """Left join each fact to the latest version of its key whose ``since`` is at or before the fact's ``at``.

    There must be one version per key and time. Null keys and times never match. Keys with up to ``max_versions``
    versions use a range join; for hot keys, facts and versions are unioned and versions are forward-filled.
    """
    versions_df = versions_df.dropna(subset=[key, since])
    hot_keys_df = find_hot_keys(versions_df, [key], max_versions)
    if hot_keys_df is None:
        return _as_of_range_join(facts_df, versions_df, key, at, since)
    (regular_facts_df, hot_facts_df), (regular_versions_df, hot_versions_df) = (
        split_by_keys(facts_df, hot_keys_df),
        split_by_keys(versions_df, hot_keys_df),
    )
    range_joined_df = _as_of_range_join(
        regular_facts_df, regular_versions_df, key, at, since
    )
    return range_joined_df.unionByName(
        _as_of_union_join(hot_facts_df, hot_versions_df, key, at, since)
    )


def _as_of_range_join(
    facts_df: DataFrame, versions_df: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    periods_df = versions_df.withColumn(
        "_until", lead(since).over(Window.partitionBy(key).orderBy(since))
    )
    is_effective = (col(since) <= col(at)) & (
        col("_until").isNull() | (col(at) < col("_until"))
    )
    return lookup_join(facts_df, periods_df, key, where=is_effective).drop("_until")


def _as_of_union_join(
    facts_df: DataFrame, versions_df: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    version = struct(
        since, *(name for name in versions_df.columns if name not in (key, since))
    )
    updates_df = versions_df.select(key, col(since).alias(at), version.alias("_saved"))
    timeline_df = updates_df.unionByName(
        facts_df.select(key, at).dropna(), allowMissingColumns=True
    )
    timeline_df = timeline_df.groupBy(key, at).agg(F.max("_saved").alias("_saved"))
    timeline_df = _with_chunked_running_aggregates(
        timeline_df,
        [key],
        at,
        {"_earlier": _RunningAggregate(F.max, greatest, col("_saved"))},
    )
    effective_df = timeline_df.select(
        key, at, coalesce("_saved", "_earlier").alias("_version")
    )
    return lookup_join(facts_df, effective_df, [key, at]).select(
        *facts_df.columns, "_version.*"
    )


def merge_intervals(
    intervals_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``count_cols``.

    An event is a zero-length interval, and merged intervals can be merged again with new ones. Intervals that
    start in the same time bucket of length ``max_gap`` always merge, so they are pre-aggregated before the shuffle,
    and the window sees at most one row per bucket regardless of how many events a key has.
    """

    def merge_groups(df: DataFrame, group_id: Column) -> DataFrame:
        agg_exprs = [
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in count_cols),
        ]
        return (
            df.withColumn("_group", group_id)
            .groupBy(key, "_group")
            .agg(*agg_exprs)
            .drop("_group")
        )

    if max_gap < timedelta(seconds=1):
        raise ValueError("the gap must be at least one second")
    buckets_df = merge_groups(
        intervals_df, time_slot(start_col, int(max_gap.total_seconds()))
    )
    window = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "_opens", col(start_col) - max_previous_end > interval(max_gap)
    )
    return merge_groups(flagged_df, count_if("_opens").over(window))
