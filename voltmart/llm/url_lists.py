"""Classify web page captures against the blocklists and allowlists in effect at fetch time.

Domain ownership changes, so current lists cannot be applied to older crawls. Timestamped list entries are converted to
validity intervals, and an as-of join finds the intervals active at each fetch. The join key is rule and day, which
limits skew from hosts that dominate the crawl and avoids joining a capture to its rule's full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lead,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    trim,
    when,
)

from voltmart.llm.addresses import extract_host, extract_path_segments
from voltmart.llm.rows import left_join_as_struct
from voltmart.operators.joins import lookup_join
from voltmart.scratch import ScratchDir

# Supported entry actions, ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")
_REPORTED_COLUMNS = ("list_name", "rule", "valid_from", "valid_to")


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert list entries to ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to`` (exclusive).

    Each entry has a ``list_name``, a ``pattern`` such as ``example.com`` or ``example.com/ads``, an ``action`` from
    ``ACTIONS``, an ``effective_at`` timestamp and a nullable ``expires_at``. It is valid until it expires or is
    superseded by a later entry for the same list and rule; ``valid_to`` is null if neither happens.

    Entries with the same timestamp are deduplicated by strictest action, then latest expiry. Entries without a host, a
    timestamp or a known action are dropped. A null ``list_name`` is treated like any other list name.
    """
    host = regexp_replace(extract_host(col("pattern")), r"^\*\.", "")
    action = lower(trim("action"))
    events_df = entries_df.select(
        "list_name",
        _build_rule_key(host, extract_path_segments(col("pattern"))).alias("rule"),
        col("effective_at").alias("valid_from"),
        to_date("effective_at").alias("day"),
        array_position(lit(list(ACTIONS)), action).alias("strictness"),
        action.alias("action"),
        "expires_at",
    ).filter("rule is not null and valid_from is not null and strictness > 0")
    strictest_entry = expr(
        "max(struct(strictness, expires_at is null as lasting, expires_at, action)) as winner"
    )
    events_df = events_df.groupBy("list_name", "rule", "day", "valid_from").agg(
        strictest_entry
    )

    # Find the next entry within the day, then across days, so that no task sorts a rule's full history.
    day_keys = ["list_name", "rule", "day"]
    days_df = events_df.groupBy(*day_keys).agg(F.min("valid_from").alias("first"))
    days_df = days_df.select(
        *day_keys,
        lead("first")
        .over(Window.partitionBy(*day_keys[:2]).orderBy("day"))
        .alias("next_day"),
    )
    events_df = events_df.withColumn(
        "same_day",
        lead("valid_from").over(Window.partitionBy(*day_keys).orderBy("valid_from")),
    )
    valid_to = least(coalesce("same_day", "next_day"), "winner.expires_at").alias(
        "valid_to"
    )
    intervals_df = lookup_join(events_df, days_df, day_keys, "inner", nulls_match=True)
    intervals_df = intervals_df.select(
        "list_name", "rule", "winner.action", "valid_from", valid_to
    )
    return intervals_df.filter(
        "action != 'remove' and (valid_to is null or valid_from < valid_to)"
    )


def classify_captures(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each capture from ``url`` and ``fetched_at``, which must have the entries' timestamp type.

    A rule matches its host and all subdomains, and its path and all subpaths, on whole labels and segments. Active
    rules are ranked by longest host, then longest path; ties go to a block, then to the latest rule. The verdict is
    ``blocked``, ``allowed``, ``unlisted``, or ``unknown`` if the capture has no host or timestamp. ``list_name``,
    ``rule``, ``valid_from`` and ``valid_to`` identify the interval that determined the verdict.

    Existing columns with those five names are overwritten and all others pass through. Duplicate captures are kept.
    """
    capture_keys = {"url": col("url"), "fetched_at": col("fetched_at")}
    with ScratchDir(captures_df.sparkSession, "url-lists") as scratch:
        num_labels = size(split(substring_index("rule", "/", 1), r"\."))
        intervals_df = scratch.store(
            intervals_df.withColumns(
                {"labels": num_labels, "depth": size(split("rule", "/")) - 1}
            )
        )
        max_labels, max_depth = intervals_df.agg(
            F.max("labels"), F.max("depth")
        ).first()
        candidates_df = _explode_candidate_rules(
            captures_df.select(*capture_keys).dropna().distinct(),
            max_labels or 1,
            max_depth or 0,
        )

        valid_on_day = expr(
            "to_date(valid_from) <= day and (valid_to is null or day <= to_date(valid_to))"
        )
        daily_intervals_df = lookup_join(
            candidates_df.select("rule", "day").distinct(),
            intervals_df,
            "rule",
            "inner",
            where=valid_on_day,
        )
        valid_at_fetch = expr(
            "valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)"
        )
        matches_df = lookup_join(
            candidates_df,
            daily_intervals_df,
            ["rule", "day"],
            "inner",
            where=valid_at_fetch,
        )
        precedence = struct(
            "labels", "depth", "action", "valid_from", "list_name", "rule", "valid_to"
        )
        best_match_df = (
            matches_df.groupBy(*capture_keys)
            .agg(F.max(precedence).alias("interval"))
            .select(*capture_keys, "interval.*")
        )
        joined_df, struct_name = left_join_as_struct(
            captures_df, best_match_df, capture_keys
        )

    interval = col(struct_name)
    verdict = (
        when(extract_host(col("url")).isNull() | col("fetched_at").isNull(), "unknown")
        .when(interval["action"] == "block", "blocked")
        .when(interval["action"] == "allow", "allowed")
        .otherwise("unlisted")
    )
    return joined_df.withColumns(
        {
            "verdict": verdict,
            **{column: interval[column] for column in _REPORTED_COLUMNS},
        }
    ).drop(struct_name)


def _build_rule_key(host: Column, segments: Column) -> Column:
    return when(host.isNotNull(), concat_ws("/", host, segments))


def _explode_candidate_rules(
    captures_df: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Return one row per capture and candidate ``rule``, with the fetch ``day``, up to the label and depth limits."""
    parsed_df = captures_df.withColumns(
        {
            "host": extract_host(col("url")),
            "segments": extract_path_segments(col("url")),
        }
    )
    host_suffixes = array(
        *(
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    depths = sequence(lit(0), least(size("segments"), lit(max_depth)))
    exploded_df = parsed_df.withColumn(
        "domain", explode(array_distinct(host_suffixes))
    ).withColumn("depth", explode(depths))
    rule = _build_rule_key(col("domain"), F.slice("segments", 1, col("depth")))
    return exploded_df.select(
        "url", "fetched_at", to_date("fetched_at").alias("day"), rule.alias("rule")
    )
