"""Write gzip-compressed Parquet tables and register them in the catalog.

Tables are always written by path. ``insertInto`` and ``saveAsTable`` use the session's partition overwrite
mode, so they can delete partitions that a load should leave untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from voltmart.functions.names import sanitize
from voltmart.operators.columns import sanitize_columns
from voltmart.partitioning import unsorted_writes
from voltmart.scratch import ScratchDir
from voltmart.sinks.catalog import (
    TableConflictError,
    Target,
    find_catalog_entry,
    register_table,
    scratch_target,
)
from voltmart.sinks.ledger import Ledger
from voltmart.sources.parquet import read_dataset
from voltmart.storage import (
    exists,
    join_path,
    list_visible_names,
    move_contents,
    get_parent_path,
)

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")
COMPRESSION = "gzip"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# A callable with the signature of write_table. Jobs accept one so that callers can wrap their writes.
TableWriter = Callable[..., None]


def write_dataset(
    rows: DataFrame, path: str, mode: str, partition_by: Sequence[str] = ()
) -> None:
    """Write gzip Parquet files using one of ``WRITE_MODES``. Existing files are kept if computing ``rows`` fails.

    ``overwrite_partitions`` is a dynamic partition overwrite: it replaces only the partitions present in ``rows``,
    or the whole dataset if there are no partition columns.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    writer = rows.write.partitionBy(*partition_by).option("compression", COMPRESSION)
    with unsorted_writes(rows.sparkSession):
        if mode == "overwrite_partitions" and partition_by:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, "overwrite"
            )
        elif mode == "append" or not exists(rows.sparkSession, path):
            writer.parquet(path, "append")
        else:
            StagedOverwrite(rows, path, partition_by).swap_in()


class StagedOverwrite:
    """An overwrite that first writes all new files to a sibling staging directory hidden from readers.

    Spark's overwrite mode clears the target before computing any rows, so a corrupt source would destroy the table.
    """

    def __init__(self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()):
        self._spark = rows.sparkSession
        self._path = path
        self.schema = rows.schema
        self._scratch = ScratchDir(
            self._spark, "_incoming", parent=get_parent_path(path)
        )
        try:
            write_dataset(rows, self._scratch.path(), "append", partition_by)
        except Exception:
            self.discard()
            raise

    def read(self) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(self._scratch.path())

    def swap_in(self) -> None:
        """Overwrite the target directory with the staged files. They are renamed, not rewritten."""
        begin_overwrite(self._spark, self._path)
        move_contents(self._spark, self._scratch.path(), self._path)
        self.discard()

    def discard(self) -> None:
        self._scratch.discard()


def begin_overwrite(spark: SparkSession, path: str) -> None:
    """Clear ``path`` by overwriting it with an empty DataFrame, before staged files are moved in."""
    if exists(spark, path):
        # The write must be partitioned, or Spark leaves an empty data file behind.
        writer = spark.range(0).withColumn("part", col("id")).write.partitionBy("part")
        writer.options(
            partitionOverwriteMode="static", **{_SUCCESS_MARKER_CONF: "false"}
        ).parquet(path, "overwrite")


def write_table(
    rows: DataFrame,
    target: Target,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    *,
    sanitize_names: bool = False,
) -> None:
    """Write ``rows`` to the target path and register the table.

    Appends and partition overwrites may add, omit or reorder columns, but may not change column types or the
    partitioning. Such changes, and loads during an unfinished compaction, are rejected before anything is written.
    """
    spark = rows.sparkSession
    if partition_by and compaction_ledger(spark, target).unfinished():
        raise TableConflictError(
            f"a compaction of {target.name} is running or was stopped; let it finish first"
        )
    if sanitize_names:
        rows, partition_by = sanitize_columns(rows), [
            sanitize(name) for name in partition_by
        ]
    entry = find_catalog_entry(spark, target)
    schema = rows.schema
    if mode == "append" or (mode == "overwrite_partitions" and partition_by):
        if entry and entry.partition_by != tuple(partition_by):
            raise TableConflictError(
                f"{target.name} is partitioned by {entry.partition_by}, not {tuple(partition_by)}"
            )
        schema = evolve_schema(
            (
                entry.schema
                if entry
                else _read_file_schema(spark, target.path, partition_by)
            ),
            schema,
        )
    write_dataset(rows, target.path, mode, partition_by)
    register_table(spark, target, schema, partition_by, entry)


def publish_scratch_table(rows: DataFrame, database: str, table: str) -> DataFrame:
    """Publish ``rows`` as a table in a new scratch directory and read it back through the catalog."""
    target = scratch_target(ScratchDir(rows.sparkSession, "trial"), database, table)
    write_table(rows, target)
    return target.read(rows.sparkSession)


def register_existing_table(
    spark: SparkSession, target: Target, partition_fields: Sequence[StructField] = ()
) -> None:
    """Register an existing Parquet directory with the given partition columns, unless it is already registered."""
    if find_catalog_entry(spark, target) is None:
        partition_by = [field.name for field in partition_fields]
        data_schema = read_dataset(spark, target.path).drop(*partition_by).schema
        register_table(
            spark,
            target,
            StructType([*data_schema, *partition_fields]),
            partition_by,
            None,
        )


def compaction_ledger(spark: SparkSession, target: Target) -> Ledger:
    """Return the table's compaction ledger, stored in a subdirectory that readers ignore."""
    return Ledger(spark, join_path(target.path, "_compaction"))


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, rejecting type changes. Names are case-insensitive, as in Spark."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    for field in incoming:
        old_type = existing_types.get(field.name.lower())
        new_type = field.dataType.simpleString()
        if old_type not in (None, new_type):
            raise TableConflictError(
                f"column {field.name!r} is stored as {old_type} and can't become {new_type}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    )


def _read_file_schema(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> StructType:
    """Read the non-partition schema of unregistered files, such as those written by an earlier session."""
    if not list_visible_names(spark, path):
        return StructType()
    return read_dataset(spark, path).drop(*partition_by).schema
