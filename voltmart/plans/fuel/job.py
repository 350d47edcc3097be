"""The fuel job: build the dimensions, audit them, and publish each to its primary and its staging table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from voltmart.operators.reshape import union_by_name
from voltmart.parallel import run_concurrently
from voltmart.plans.fuel.dimensions import (
    BUILDERS,
    Dimension,
    build_all,
    build_key_report,
)
from voltmart.scratch import materialize
from voltmart.sinks.audit import (
    AUDIT_TABLE,
    append_audit,
    build_audit_records,
    count_load_rows,
)
from voltmart.sinks.catalog import Target
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.mirrors import Publication
from voltmart.sinks.tables import write_dataset
from voltmart.sources.parameters import FUEL_SOURCE_KEYS, FUEL_TARGET_KEYS, JobRecord
from voltmart.sources.parquet import read_datasets
from voltmart.storage import join_path, get_parent_path

_REJECTS_FOLDER = "rejected_rows"


class EmptyLoadError(RuntimeError):
    """Raised when a dimension is empty. The published tables are left unchanged."""


class RejectedLoadError(RuntimeError):
    """Raised when a strict load skips dimensions that have invalid ids."""


class MirroredTarget(NamedTuple):
    primary: Target
    staging: Target


@dataclass(frozen=True)
class FuelTargets:
    """The job's output locations: two tables per dimension, the audit table, and a folder for rejected rows."""

    tables: Mapping[str, MirroredTarget]
    audit: Target
    rejects: str

    @classmethod
    def from_record(cls, config: JobRecord) -> FuelTargets:
        """Build targets from a job config. Audit and rejects go to ``log_folder`` if set, or beside the first table."""
        tables = {
            table: MirroredTarget(
                Target(config.path(primary_path_key), config.database, table),
                Target(config.path(staging_path_key), config.database_staging, table),
            )
            for table, (primary_path_key, staging_path_key) in FUEL_TARGET_KEYS.items()
        }
        first_target = next(iter(tables.values())).primary
        log_folder = (
            config.path("log_folder")
            if config.params.get("log_folder")
            else get_parent_path(first_target.path)
        )
        return cls._with_logs(tables, log_folder, config.database)

    @classmethod
    def under(cls, root: str, database: str, staging_database: str) -> FuelTargets:
        """Build targets with paths of the form ``<root>/<database>/<table>``."""

        def build_target(database: str, table: str) -> Target:
            return Target(join_path(root, database, table), database, table)

        tables = {
            table: MirroredTarget(
                build_target(database, table), build_target(staging_database, table)
            )
            for table in BUILDERS
        }
        return cls._with_logs(tables, join_path(root, database), database)

    @classmethod
    def _with_logs(
        cls, tables: Mapping[str, MirroredTarget], log_folder: str, database: str
    ) -> FuelTargets:
        audit = Target(join_path(log_folder, AUDIT_TABLE), database, AUDIT_TABLE)
        return cls(tables, audit, join_path(log_folder, _REJECTS_FOLDER))


def publish_dimensions(
    spark: SparkSession,
    dimensions: Mapping[str, Dimension],
    targets: FuelTargets,
    *,
    fail_on_empty: bool = False,
    ledger: Ledger | None = None,
    before_each: Callable[[Target], None] | None = None,
) -> None:
    """Audit the dimensions and publish them in order, each to its primary table and then to its staging table.

    All files are written concurrently and audited before any is published, so a bad source changes no table.
    An empty dimension is audited as failed but still published, unless ``fail_on_empty`` is set. With a ``ledger``,
    an interrupted run resumes: completed targets are skipped, and a stale staging table is copied from its primary.
    ``before_each`` is called with each target just before it is replaced.
    """
    with ExitStack() as stack:
        publications = {
            table: stack.enter_context(
                Publication(spark, targets.tables[table], ledger)
            )
            for table in dimensions
        }
        pending_tables = [table for table in dimensions if publications[table].due]
        compute_tasks = (
            partial(publications[table].compute, dimensions[table].rows)
            for table in pending_tables
        )
        computed = dict(zip(pending_tables, run_concurrently(spark, *compute_tasks)))
        new_loads = {
            table: computed[table]
            for table in computed
            if targets.tables[table].primary in publications[table].due
        }

        copy_tasks = [
            partial(publications[table].copy, df) for table, df in computed.items()
        ]
        write_rejects_tasks = [
            partial(
                write_dataset,
                dimensions[table].rejected,
                join_path(targets.rejects, table),
                "overwrite",
            )
            for table in new_loads
            if dimensions[table].rejected is not None
        ]
        audit_tasks = (
            [partial(_audit_dimensions, new_loads, targets, fail_on_empty)]
            if new_loads
            else []
        )
        run_concurrently(spark, *audit_tasks, *write_rejects_tasks, *copy_tasks)
        for publication in publications.values():
            publication.release(before_each)


def _audit_dimensions(
    prepared: Mapping[str, DataFrame], targets: FuelTargets, fail_on_empty: bool
) -> None:
    row_counts = union_by_name(
        count_load_rows(df, targets.tables[table].primary)
        for table, df in prepared.items()
    )
    audit_records = append_audit(build_audit_records(row_counts), targets.audit)
    empty_tables = (
        [row.table_name for row in audit_records.filter("not status").collect()]
        if fail_on_empty
        else []
    )
    if empty_tables:
        raise EmptyLoadError(
            f"no rows for {sorted(empty_tables)}; nothing was published"
        )


def publish_dimensions_strict(
    spark: SparkSession,
    dimensions: dict[str, Dimension],
    targets: FuelTargets,
    **options,
) -> DataFrame:
    """Publish only the dimensions with no null ids or 32-bit overflows, and return the key validation report.

    ``options`` are passed to :func:`publish_dimensions`.
    """
    report = build_key_report(dimensions).withColumn(
        "published", expr("null_id_rows + overflow_rows = 0")
    )
    report = materialize(report, "key-report")
    rejected_tables = _get_rejected_tables(report)
    valid_dimensions = {
        table: dimension
        for table, dimension in dimensions.items()
        if table not in rejected_tables
    }
    publish_dimensions(spark, valid_dimensions, targets, **options)
    return report


def _get_rejected_tables(report: DataFrame) -> list[str]:
    return sorted(row.table_name for row in report.filter("not published").collect())


def count_published_rows(
    spark: SparkSession,
    tables: Mapping[str, MirroredTarget],
    count_column: str = "row_count",
) -> DataFrame:
    """Count the rows visible through the catalog for each ``table_name``, in its primary and staging ``target``."""
    return union_by_name(
        target.read(spark).selectExpr(
            f"'{table}' as table_name",
            f"'{role}' as target",
            f"count(*) as {count_column}",
        )
        for table, mirrored_target in tables.items()
        for role, target in mirrored_target._asdict().items()
    )


def run_fuel_job(
    spark: SparkSession, config: JobRecord, ledger: Ledger | None = None
) -> FuelTargets:
    """Load all five dimensions, applying the config's optional ``strict_keys`` and ``fail_on_empty`` flags."""
    targets = FuelTargets.from_record(config)
    dimensions = build_all(read_datasets(spark, config.paths(FUEL_SOURCE_KEYS)))
    options = {"fail_on_empty": config.flag("fail_on_empty"), "ledger": ledger}
    if not config.flag("strict_keys"):
        publish_dimensions(spark, dimensions, targets, **options)
    elif rejected_tables := _get_rejected_tables(
        publish_dimensions_strict(spark, dimensions, targets, **options)
    ):
        raise RejectedLoadError(
            f"{rejected_tables} have ids that are null or outside 32 bits; the others were published"
        )
    return targets
