"""Stream the fuel registry and append new facilities to the published dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.parallel import parallel_map
from voltmart.plans.fuel.dimensions import (
    FACILITIES,
    FACILITY_SOURCES,
    build_facility_dimension,
)
from voltmart.plans.fuel.job import FuelTargets
from voltmart.scratch import ScratchDir
from voltmart.sinks.audit import append_audit, build_audit_records, count_load_rows
from voltmart.sinks.catalog import Target
from voltmart.sinks.tables import write_table
from voltmart.storage import exists, join_path
from voltmart.streaming.runs import StreamConfig, get_batch_path, write_batch


def ingest_facilities(
    spark: SparkSession, landing: str, targets: FuelTargets, run: StreamConfig
) -> StreamingQuery:
    """Append each distinct facility to the primary and staging dimension tables when it is first seen."""
    stream_df = run.read(spark, "fuel_registry", landing).filter(
        col("dataset").isin(*FACILITY_SOURCES)
    )
    return run.for_each_batch(
        stream_df,
        lambda batch_df, batch_id: append_facilities_batch(
            batch_df, batch_id, targets, run.checkpoint
        ),
    )


def append_facilities_batch(
    batch_df: DataFrame, batch_id: int, targets: FuelTargets, stream_id: str
) -> None:
    """Append a batch's new facilities, after writing an audit record with the dimension's resulting row count.

    The batch is deduplicated against each target separately. This makes replays idempotent, recovers from a failure
    between the two writes, and skips members already published by a full load.
    """
    spark = batch_df.sparkSession
    dimension, (primary, staging) = (
        build_facility_dimension(batch_df),
        targets.tables[FACILITIES],
    )
    write_batch(
        dimension.rejected, join_path(targets.rejects, f"{FACILITIES}_stream"), batch_id
    )

    with ScratchDir(spark, "facility-batch") as scratch:
        members = broadcast_if_small(dimension.rows, scratch=scratch)

        def compare_with_target(target: Target) -> tuple[DataFrame, DataFrame]:
            member_counts = scratch.store(_tally(_stored(members, target), members))
            existing_df = member_counts.filter("member is not null").select("member.*")
            return member_counts, scratch.store(
                lookup_join(
                    members, existing_df, members.columns, "anti", nulls_match=True
                )
            )

        (member_counts, missing_in_primary), (_, missing_in_staging) = parallel_map(
            spark, compare_with_target, [primary, staging]
        )
        row_counts = member_counts.select("count").union(
            missing_in_primary.select(lit(1))
        )
        audit_record = build_audit_records(
            count_load_rows(row_counts, primary, each=col("count"))
        )
        append_audit(
            audit_record, targets.audit, run_id=get_batch_path(stream_id, batch_id)
        )
        write_table(missing_in_primary, primary, "append")
        write_table(missing_in_staging, staging, "append")


def _stored(members: DataFrame, target: Target) -> DataFrame:
    spark = members.sparkSession
    return spark.read.schema(members.schema).parquet(
        *[target.path] if exists(spark, target.path) else []
    )


def _tally(target_df: DataFrame, members: DataFrame) -> DataFrame:
    """Count the target's rows per batch ``member`` in a single scan. Unmatched rows are counted under null."""
    keyed_members = members.withColumn("member", struct(*members.columns))
    return (
        lookup_join(target_df, keyed_members, members.columns, nulls_match=True)
        .groupBy("member")
        .count()
    )
