"""An exact edit-distance join that avoids pairwise comparisons in oversized buckets.

If a string is split into k + 1 segments, k edits leave one segment intact near its original position (Li et al.,
"Pass-Join", 2011), so strings are bucketed by segment. Common words in names, such as "central", skew the buckets.
Two matching strings that share a segment are still within k edits once it is removed from both, so an oversized
bucket is split again on the remainder of its strings, until one of its sides is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.reshape import union_by_name
from voltmart.operators.skew import split_by_keys
from voltmart.scratch import ScratchDir

MAX_BUCKET_SIDE = 64


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    max_edits: int,
    max_bucket_side: int = MAX_BUCKET_SIDE,
) -> DataFrame:
    """Return all pairs of left and right strings with a Levenshtein distance of at most ``max_edits``.

    Each input must be a single column of distinct, non-null strings. Returns those two columns and ``distance``.
    """
    scratch = ScratchDir(left_df.sparkSession, "edit-distance")
    # "width" is the length of "rest" for the bucket's right strings; a left string probes every width within max_edits.
    widths_sql = (
        f"sequence(greatest(length(text) - {max_edits}, 0), length(text) + {max_edits})"
    )
    probes_df = left_df.toDF("text").selectExpr(
        "text", "true as probe", f"explode({widths_sql}) as width"
    )
    index_df = right_df.toDF("text").selectExpr(
        "text", "false as probe", "length(text) as width"
    )
    entries_df = probes_df.unionByName(index_df).selectExpr(
        "*", "text as rest", "bigint(width) as bucket"
    )

    completed_dfs = []
    while True:
        entries_df = scratch.store(_split_into_segments(entries_df, max_edits))
        oversized_df = broadcast_if_small(
            _find_oversized_buckets(entries_df, max_edits, max_bucket_side),
            scratch=scratch,
        )
        if oversized_df.isEmpty():
            break
        small_buckets_df, entries_df = split_by_keys(entries_df, oversized_df)
        completed_dfs.append(small_buckets_df)

    entries_df = union_by_name([*completed_dfs, entries_df])
    left_entries_df = entries_df.filter("probe").selectExpr(
        "bucket", "text as left_text"
    )
    right_entries_df = entries_df.filter("not probe").selectExpr(
        "bucket", "text as right_text"
    )
    distance = levenshtein("left_text", "right_text", max_edits)
    pairs_df = (
        lookup_join(
            left_entries_df, right_entries_df, "bucket", "inner", where=distance >= 0
        )
        .drop("bucket")
        .distinct()
    )
    return pairs_df.select("*", distance).toDF(
        *left_df.columns, *right_df.columns, "distance"
    )


def _split_into_segments(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into the buckets of its segments, removing that segment from ``rest``."""
    segments_df = entries_df.selectExpr(
        "*",
        "length(rest) - width as excess",
        f"explode(sequence(0, {max_edits})) as segment",
    )
    # Some intact segment i has at most i edits before it and the remaining edits after it, which bounds its shift.
    shifts_sql = f"sequence(greatest(-segment, excess - {max_edits} + segment), least(segment, excess + {max_edits} - segment))"
    positions_df = segments_df.selectExpr(
        "*", f"explode(if(probe, {shifts_sql}, array(0))) as shift"
    ).selectExpr(
        "*",
        f"int(segment * width div {max_edits + 1}) + shift as start",
        f"int((segment + 1) * width div {max_edits + 1} - segment * width div {max_edits + 1}) as size",
    )
    return positions_df.filter(
        "start >= 0 and start + size <= length(rest)"
    ).selectExpr(
        "text",
        "probe",
        "width - size as width",
        "concat(left(rest, start), substring(rest, start + size + 1)) as rest",
        "xxhash64(bucket, segment, substring(rest, start + 1, size)) as bucket",
    )


def _find_oversized_buckets(
    entries_df: DataFrame, max_edits: int, max_bucket_side: int
) -> DataFrame:
    """Return the buckets with more than ``max_bucket_side`` strings on both sides.

    Buckets with at most ``max_edits`` characters remaining are skipped, as the alphabet size bounds their right side.
    """
    buckets = entries_df.filter(col("width") > max_edits).groupBy("bucket")
    buckets = buckets.agg(
        expr("least(count_if(probe), count_if(not probe)) as smaller")
    )
    return buckets.filter(col("smaller") > max_bucket_side).select("bucket")
