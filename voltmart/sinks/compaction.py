"""Crash-safe small-file compaction for partitioned tables.

Each partition is rewritten once, to a staging directory. The catalog points there while the partition directory is
cleared and the new files are renamed into it. A ledger stored with the table tracks in-progress replacements: loads
are rejected until the next compaction completes them, even if the catalog is lost.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, replace, url_decode
from pyspark.sql.types import StructField

from voltmart.parallel import parallel_map
from voltmart.scratch import ScratchDir, materialize
from voltmart.sinks.catalog import (
    TableConflictError,
    Target,
    find_catalog_entry,
    set_partition_location,
)
from voltmart.sinks.tables import begin_overwrite, compaction_ledger, write_dataset
from voltmart.storage import (
    join_path,
    list_visible_names,
    move_contents,
    get_parent_path,
)

TARGET_FILE_BYTES = 128 * 2**20
# Spark's placeholder for a null partition value in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Partition:
    values: dict[str, str | None]
    folder: str
    files: int


def get_partition_file_stats(
    spark: SparkSession, target: Target, partition_by: Sequence[str]
) -> DataFrame:
    """Return each partition's file count (``files``), total ``bytes`` and a ``sample`` path, without opening files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(target.path)
    )

    def parse_partition_value(field: StructField) -> Column:
        escaped = regexp_extract("path", f".*/{re.escape(field.name)}=([^/]*)/", 1)
        decoded = url_decode(
            replace(nullif(escaped, lit(_HIVE_DEFAULT_PARTITION)), lit("+"), lit("%2B"))
        )
        return decoded.cast(field.dataType).alias(field.name)

    return files_df.groupBy(
        *map(parse_partition_value, target.read(spark).select(*partition_by).schema)
    ).agg(
        expr("count(*) as files"),
        expr("sum(length) as bytes"),
        expr("min(path) as sample"),
    )


def compact(
    spark: SparkSession,
    target: Target,
    file_bytes: int = TARGET_FILE_BYTES,
    workers: int = 8,
) -> DataFrame:
    """Compact each multi-file partition whose average file size is below half of ``file_bytes``.

    Up to ``workers`` partitions are rewritten concurrently, with one task per output file and no shuffle.
    Returns the :func:`get_partition_file_stats` result from before compaction.
    """
    resume_interrupted_compaction(spark, target)
    entry = find_catalog_entry(spark, target)
    if entry is None or not entry.partition_by:
        raise TableConflictError(
            f"{target.name} is not a registered, partitioned table"
        )
    partition_depth = len(entry.partition_by)
    ledger = compaction_ledger(spark, target)
    data_schema = entry.schema[:-partition_depth].toDDL()

    def compact_partition(stats: dict) -> None:
        partition_values = {
            name: None if stats[name] is None else str(stats[name])
            for name in entry.partition_by
        }
        partition_dir = "/".join(
            get_parent_path(stats["sample"]).split("/")[-partition_depth:]
        )
        staging_dir = ScratchDir(spark, "spare", parent=ledger.folder)
        df = spark.read.schema(data_schema).parquet(
            join_path(target.path, partition_dir)
        )
        write_dataset(
            df.coalesce(math.ceil(stats["bytes"] / file_bytes)),
            staging_dir.path(),
            "append",
        )
        partition = _Partition(
            partition_values,
            partition_dir,
            len(list_visible_names(spark, staging_dir.path())),
        )
        ledger.begin(staging_dir.name, json.dumps(asdict(partition)))
        _replace_partition_files(
            spark, target, partition, staging_dir.name, is_registered=True
        )
        staging_dir.discard()

    stats_df = materialize(
        get_partition_file_stats(spark, target, entry.partition_by), "file-inventory"
    )
    # Safe to collect: one row per partition, which the catalog also holds in memory.
    partitions_to_compact = stats_df.filter(
        f"files > 1 and bytes / files < {file_bytes / 2}"
    ).collect()
    parallel_map(
        spark,
        compact_partition,
        (row.asDict() for row in partitions_to_compact),
        workers,
    )
    spark.catalog.refreshTable(target.name)
    return stats_df


def resume_interrupted_compaction(spark: SparkSession, target: Target) -> None:
    """Finish an interrupted run's partition replacements. Its staging directories are left for a retention job."""
    for staging_name, payload in compaction_ledger(spark, target).unfinished().items():
        is_registered = find_catalog_entry(spark, target) is not None
        _replace_partition_files(
            spark,
            target,
            _Partition(**json.loads(payload)),
            staging_name,
            is_registered,
        )


def _replace_partition_files(
    spark: SparkSession,
    target: Target,
    partition: _Partition,
    spare: str,
    is_registered: bool,
) -> None:
    """Replace the partition's files with those in the staging directory named by ``spare``."""
    ledger = compaction_ledger(spark, target)
    staging_path = join_path(ledger.folder, spare)
    partition_path = join_path(target.path, partition.folder)
    # If any staged file has already moved, the partition holds only new files and must not be cleared again.
    if len(list_visible_names(spark, staging_path)) == partition.files:
        if is_registered:
            set_partition_location(spark, target, partition.values, staging_path)
        begin_overwrite(spark, partition_path)
    move_contents(spark, staging_path, partition_path)
    if is_registered:
        set_partition_location(spark, target, partition.values, partition_path)
    ledger.add(spare)
