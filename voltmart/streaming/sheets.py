"""Streaming jobs that process technical sheet entries.

Entries can be stored weeks late and must all be counted, so no watermark is used. Each batch is aggregated into a
summary that can be merged in any order, and the stored table is the job's only state.
"""

from __future__ import annotations

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from voltmart.functions.dates import interval, month_index
from voltmart.operators.joins import broadcast_if_small
from voltmart.operators.skew import split_by_keys
from voltmart.operators.timeline import merge_intervals
from voltmart.parallel import run_concurrently
from voltmart.plans.plants.concepts import PROFILE_CONCEPTS
from voltmart.plans.plants.sheets import VALUE_COLUMN
from voltmart.plans.plants.summaries import (
    ATTRIBUTE_KEY,
    SheetEntryMapper,
    combine_summaries,
)
from voltmart.scratch import ScratchDir
from voltmart.sinks.versioned import LayeredTable, VersionedTable
from voltmart.sources.extracts import Sources
from voltmart.streaming.runs import StreamConfig

SESSION_GAP = timedelta(minutes=30)
# The few sessions longer than this go in a dedicated bucket, since they can include entries from any month.
_LONG_SESSION = timedelta(days=1)
_LONG_SESSIONS = 0


def get_summary_table(spark: SparkSession, table_path: str) -> LayeredTable:
    return LayeredTable(spark, table_path, combine_summaries)


def track_attributes(
    spark: SparkSession,
    landing_path: str,
    sources: Sources,
    table_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain the first and latest value of each profile concept per plant in ``table_path``.

    The sheets, installations and catalog in ``sources`` are read once, when the job starts.
    """
    table = get_summary_table(spark, table_path)
    mapper = SheetEntryMapper(sources, PROFILE_CONCEPTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(mapper.summarize(batch_df), batch_id)

    return config.for_each_batch(
        config.read(spark, "ft_aplicada_datos", landing_path), process_batch
    )


def read_attributes(spark: SparkSession, table_path: str) -> DataFrame:
    value_exprs = ("first.value as first_value", "latest.value as latest_value")
    return (
        get_summary_table(spark, table_path)
        .read()
        .selectExpr(*ATTRIBUTE_KEY, "entries", *value_exprs)
    )


def get_session_table(spark: SparkSession, table_path: str) -> VersionedTable:
    is_long = col("last_entry") - col("first_entry") > interval(_LONG_SESSION)
    bucket = when(is_long, _LONG_SESSIONS).otherwise(month_index("last_entry"))
    return VersionedTable(spark, table_path, bucket_by=bucket, buckets=sys.maxsize)


def track_edit_sessions(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    config: StreamConfig,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each sheet's edit sessions in ``table_path``. A late entry between two sessions can merge them.

    Sessions are bucketed by end month. Each batch reads only the buckets its entries can affect, and recomputes
    sessions only for the sheets in that batch.
    """
    table = get_session_table(spark, table_path)
    entries_df = config.read(spark, "ft_aplicada_datos", landing_path).dropna(
        subset=["id_ftaplicada", "fecha_registro"]
    )
    entry_intervals_df = entries_df.selectExpr(
        "id_ftaplicada",
        "fecha_registro as first_entry",
        "fecha_registro as last_entry",
        "1L as entries",
        f"bigint({VALUE_COLUMN} is null) as null_values",
    )

    def sessionize(intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df,
            "id_ftaplicada",
            "first_entry",
            "last_entry",
            gap,
            ["entries", "null_values"],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.version:
            table.commit(sessionize(batch_df), batch_id)
        elif not table.has_merged(batch_id):
            with ScratchDir(spark, "session-batch") as scratch:
                buckets, edited_sheet_ids_df = run_concurrently(
                    spark,
                    lambda: [_LONG_SESSIONS, *_get_candidate_end_months(batch_df, gap)],
                    lambda: broadcast_if_small(
                        batch_df.select("id_ftaplicada").distinct(), scratch=scratch
                    ),
                )
                unaffected_df, affected_df = split_by_keys(
                    table.read(buckets), edited_sheet_ids_df
                )
                recomputed_df = sessionize(affected_df.unionByName(batch_df))
                table.commit(
                    unaffected_df.unionByName(recomputed_df), batch_id, emptied=buckets
                )

    return config.for_each_batch(entry_intervals_df, process_batch)


def _get_candidate_end_months(
    entry_intervals_df: DataFrame, gap: timedelta
) -> list[int]:
    """Return the possible end months of sessions these entries could merge into, excluding long sessions."""
    min_month, max_month = (
        month_index(col("first_entry") + interval(offset))
        for offset in (-gap, gap + _LONG_SESSION)
    )
    return (
        entry_intervals_df.select(
            explode(sequence(min_month, max_month)).alias("month")
        )
        .agg(collect_set("month"))
        .first()[0]
    )


def read_edit_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    return get_session_table(spark, table_path).read()
