"""Keep the catalog metadata of external Parquet tables in sync with their files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from voltmart.functions.names import quote, sql_text
from voltmart.scratch import ScratchDir, is_scratch
from voltmart.storage import qualify_path


class TableConflictError(ValueError):
    """Raised when an operation conflicts with the target table's definition or state."""


@dataclass(frozen=True)
class Target:
    """A Parquet directory registered in the catalog as the external table ``database.table``."""

    path: str
    database: str
    table: str

    @property
    def name(self) -> str:
        return f"{quote(self.database)}.{quote(self.table)}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


def scratch_target(scratch: ScratchDir, database: str, table: str) -> Target:
    return Target(scratch.path(database, table), database, table)


@dataclass(frozen=True)
class CatalogEntry:
    """A table's schema and partition columns as registered in the catalog."""

    schema: StructType
    partition_by: tuple[str, ...]


def find_catalog_entry(spark: SparkSession, target: Target) -> CatalogEntry | None:
    """Return the target's catalog entry, or None if the table name is available.

    A name that points to an earlier run's scratch directory counts as available. Raises
    :class:`TableConflictError` if the name points to any other location or to a managed table.
    """
    if not spark.catalog.tableExists(target.name):
        return None
    metadata = json.loads(
        spark.sql(f"describe extended {target.name} as json").first()[0]
    )
    location = metadata.get("location")
    if metadata.get("type") == "EXTERNAL":
        if qualify_path(spark, location) == qualify_path(spark, target.path):
            return CatalogEntry(
                target.read(spark).schema, tuple(metadata.get("partition_columns", ()))
            )
        if is_scratch(location):
            return None
    raise TableConflictError(
        f"{target.name} exists, but not as an external table at {target.path}"
    )


def register_table(
    spark: SparkSession,
    target: Target,
    schema: StructType,
    partition_by: Sequence[str],
    entry: CatalogEntry | None,
) -> None:
    """Create or update the target's catalog entry with ``schema`` and sync its partitions.

    ``entry`` is the result of :func:`find_catalog_entry`. Partition column types are declared, not inferred, so a
    year stored as a string stays a string.
    """
    if (
        entry
        and entry.partition_by == tuple(partition_by)
        and _column_types(entry.schema) <= _column_types(schema)
    ):
        new_fields = [field for field in schema if field.name not in entry.schema.names]
        if new_fields:
            spark.sql(f"alter table {target.name} add columns ({_to_ddl(new_fields)})")
        spark.catalog.refreshTable(target.name)
    else:
        _create_table(spark, target, schema, partition_by)
    if partition_by:
        spark.sql(f"repair table {target.name} sync partitions")


def set_partition_location(
    spark: SparkSession,
    target: Target,
    partition_values: dict[str, str | None],
    location: str,
) -> None:
    """Set the catalog location of the partition identified by ``partition_values``."""
    spec = ", ".join(
        f"{quote(name)} = {'null' if value is None else sql_text(value)}"
        for name, value in partition_values.items()
    )
    spark.sql(
        f"alter table {target.name} partition ({spec}) set location {sql_text(qualify_path(spark, location))}"
    )


def _create_table(
    spark: SparkSession, target: Target, schema: StructType, partition_by: Sequence[str]
) -> None:
    db_location_clause = ""
    if is_scratch(target.path):
        db_location_clause = f"location {sql_text(qualify_path(spark, ScratchDir(spark, 'database').path()))}"
    spark.sql(
        f"create database if not exists {quote(target.database)} {db_location_clause}"
    )
    spark.sql(f"drop table if exists {target.name}")
    partition_clause = (
        f"partitioned by ({', '.join(map(quote, partition_by))})"
        if partition_by
        else ""
    )
    location = sql_text(qualify_path(spark, target.path))
    spark.sql(
        f"create table {target.name} ({_to_ddl(schema.fields)}) using parquet {partition_clause} location {location}"
    )


def _column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}


def _to_ddl(fields: Sequence[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()
