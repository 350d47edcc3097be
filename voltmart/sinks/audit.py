"""An append-only audit table that records the row count of each load and flags empty loads."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when, zeroifnull

from voltmart.functions.text import token_at
from voltmart.operators.reshape import deduplicate_keep_last
from voltmart.sinks.catalog import Target
from voltmart.sinks.tables import write_table
from voltmart.storage import exists

AUDIT_TABLE = "load_audit"
RECORD_COLUMNS = (
    "database",
    "status",
    "error",
    "row_count",
    "path",
    "table_name",
    "stage",
)
# Monitoring matches on this error message.
EMPTY_LOAD_MESSAGE = "Failed: bucket empty"


def extract_stage(database: Column | str) -> Column:
    """Extract the stage from a database name of the form ``<layer>_<stage>_<subject>``."""
    return token_at(database, 2)


def build_audit_records(counts_df: DataFrame) -> DataFrame:
    """Build audit records from ``database``, ``table_name``, ``path`` and ``row_count``, flagging empty loads."""
    has_rows = col("row_count") >= 1
    audit_columns = {
        "status": has_rows,
        "error": when(~has_rows, EMPTY_LOAD_MESSAGE),
        "stage": extract_stage("database"),
    }
    return counts_df.withColumns(audit_columns).select(*RECORD_COLUMNS)


def count_load_rows(
    df: DataFrame, target: Target, each: Column | None = None
) -> DataFrame:
    """Count the rows of ``df`` for a load into ``target``, as a one-row input to :func:`build_audit_records`.

    If ``each`` is given, it is summed as a per-row weight instead.
    """
    return df.agg(
        lit(target.database).alias("database"),
        lit(target.table).alias("table_name"),
        lit(target.path).alias("path"),
        (count("*") if each is None else zeroifnull(F.sum(each))).alias("row_count"),
    )


def append_audit(
    audit_df: DataFrame, audit_target: Target, run_id: str | None = None
) -> DataFrame:
    """Append records with a ``run_id`` and timestamp, then read them back from the audit table.

    Pass ``run_id`` to make retries idempotent: the write is skipped if that run already has records.
    """
    spark = audit_df.sparkSession
    effective_run_id = run_id or uuid.uuid4().hex
    timestamped_df = audit_df.withColumns(
        {"run_id": lit(effective_run_id), "logged_at": current_timestamp()}
    )

    def read_run_records() -> DataFrame:
        return (
            spark.read.schema(timestamped_df.schema)
            .parquet(audit_target.path)
            .filter(col("run_id") == effective_run_id)
        )

    if (
        run_id is None
        or not exists(spark, audit_target.path)
        or read_run_records().isEmpty()
    ):
        write_table(timestamped_df, audit_target, "append")
    return read_run_records().select(*audit_df.columns)


def get_latest_audit_records(spark: SparkSession, audit_target: Target) -> DataFrame:
    """Return the latest audit record for each table."""
    return deduplicate_keep_last(
        audit_target.read(spark), ["database", "table_name"], ["logged_at"]
    )
