"""Keep a primary table and its mirrors, such as a copy in a staging database, in sync."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltmart.operators.reshape import diff_row_counts
from voltmart.sinks.catalog import (
    CatalogEntry,
    Target,
    find_catalog_entry,
    register_table,
)
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.tables import StagedOverwrite, write_table


class Publication:
    """A staged overwrite of a primary table (the first target) and its mirrors, committed one target at a time.

    Parquet has no transactions across directories. With a ``ledger``, a retry skips committed targets, and the
    mirrors match the primary even if the input has changed between attempts. When used as a context manager, it
    deletes on exit any staged files whose commit never started.
    """

    def __init__(
        self,
        spark: SparkSession,
        targets: Sequence[Target],
        ledger: Ledger | None = None,
    ):
        self._spark = spark
        self._primary = targets[0]
        self._ledger = ledger
        self.due = [
            target
            for target in targets
            if ledger is None or _ledger_step_name(target) not in ledger
        ]
        self._ready: dict[Target, tuple[CatalogEntry | None, StagedOverwrite]] = {}

    def compute(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` for the primary unless it is already committed, and return the data all targets will hold."""
        if self._primary in self.due:
            return self._prepare(df, self._primary).read()
        return self._primary.read(self._spark)

    def copy(self, primary_df: DataFrame) -> None:
        """Stage a copy of ``primary_df`` for each pending mirror."""
        for target in self.due:
            if target != self._primary:
                self._prepare(primary_df, target)

    def release(self, before_each: Callable[[Target], None] | None = None) -> None:
        """Commit the staged files and register each pending target, in order."""
        for target in self.due:
            if before_each is not None:
                before_each(target)
            entry, staged = self._ready.pop(target)
            staged.swap_in()
            register_table(self._spark, target, staged.schema, (), entry)
            if self._ledger is not None:
                self._ledger.add(_ledger_step_name(target))

    def _prepare(self, df: DataFrame, target: Target) -> StagedOverwrite:
        self._ready[target] = find_catalog_entry(self._spark, target), StagedOverwrite(
            df, target.path
        )
        return self._ready[target][1]

    def __enter__(self) -> Publication:
        return self

    def __exit__(self, *error) -> None:
        for _, staged in self._ready.values():
            staged.discard()


def publish(
    df: DataFrame, targets: Sequence[Target], ledger: Ledger | None = None
) -> None:
    """Overwrite the first target with ``df``, then overwrite the remaining targets with copies of it."""
    with Publication(df.sparkSession, targets, ledger) as publication:
        publication.copy(publication.compute(df))
        publication.release()


def _ledger_step_name(target: Target) -> str:
    return f"{target.database}.{target.table}"


def reconcile(
    spark: SparkSession, primary: Target, staging: Target, report_target: Target
) -> DataFrame:
    """Save and return the rows whose counts differ between the two tables, and resync ``staging`` if needed."""

    def compute_diff() -> DataFrame:
        return diff_row_counts(
            primary.read(spark), staging.read(spark), "primary_copies", "staging_copies"
        )

    write_table(compute_diff(), report_target)
    diff_df = report_target.read(spark)
    if not diff_df.isEmpty():
        write_table(primary.read(spark), staging)
        if not compute_diff().isEmpty():
            raise RuntimeError(
                f"{staging.name} still differs from {primary.name}; is another job writing to them?"
            )
    return diff_df
