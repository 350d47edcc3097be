"""Company dimensions updated incrementally from register changes, without full reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators.columns import rename, with_constant_columns
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.reshape import deduplicate_keep_last
from voltmart.operators.timeline import build_validity_periods
from voltmart.plans.fuel.dimensions import IS_ACTIVE
from voltmart.scratch import ScratchDir
from voltmart.sinks.versioned import LayeredTable
from voltmart.storage import join_path

_KEY = "id_empresa"
_TRACKED_COLUMNS = ["nombre_empresa", "register_status"]


def get_company_changes(company_register: DataFrame) -> DataFrame:
    """Return the register rows with a non-null company id, renamed to the dimension's columns."""
    changes = rename(
        company_register.filter("id is not null"),
        {"id": _KEY, "name": "nombre_empresa"},
    )
    return changes.select(_KEY, *_TRACKED_COLUMNS, "updated_at", "row_pos")


def timed_saves(changes: DataFrame) -> DataFrame:
    """Deduplicate :func:`get_company_changes` output by company and non-null timestamp, keeping the last row stored."""
    return deduplicate_keep_last(
        changes.filter("updated_at is not null"), [_KEY, "updated_at"], ["row_pos"]
    )


class CurrentCompanies:
    """SCD Type 1 dimension of the companies that are active as of their latest change.

    Inactive companies stay in the stored table as tombstones, so a late-arriving older change can't reactivate them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = LayeredTable(
            spark,
            path,
            lambda df: deduplicate_keep_last(df, [_KEY], ["updated_at", "row_pos"]),
        )

    def merge(self, company_register: DataFrame) -> None:
        self.table.merge(get_company_changes(company_register))

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter(IS_ACTIVE)
            .select(_KEY, "nombre_empresa", "updated_at")
        )


class CompanyHistory:
    """SCD Type 2 dimension of each company's names and statuses, with their validity periods.

    The change records (``saves``) are stored alongside the periods. A no-op update opens no period, but it does
    once a late-arriving change is inserted just before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.saves = LayeredTable(spark, join_path(path, "saves"), timed_saves)
        self.periods = LayeredTable(
            spark, join_path(path, "periods"), _get_latest_revisions
        )

    def merge(self, company_register: DataFrame) -> None:
        """Merge changes and recompute periods for the affected companies only. If interrupted, retry the same batch."""
        changes = get_company_changes(company_register)
        revision = self.periods.version
        self.saves.merge(changes)
        with ScratchDir(changes.sparkSession, "company-history") as scratch:
            changed_keys = (
                broadcast_if_small(changes.select(_KEY).distinct(), scratch=scratch)
                if revision
                else None
            )
            periods = build_validity_periods(
                self.saves.read(changed_keys), _KEY, "updated_at", _TRACKED_COLUMNS
            )
            self.periods.append(with_constant_columns(periods, revision=revision))

    def read(self) -> DataFrame:
        return (
            self.periods.read()
            .drop("revision")
            .selectExpr("*", "valid_to is null as is_current")
        )


def _get_latest_revisions(periods: DataFrame) -> DataFrame:
    """Return the periods from each company's latest revision."""
    latest_revisions = periods.groupBy(_KEY).agg(F.max("revision").alias("revision"))
    return lookup_join(periods, latest_revisions, latest_revisions.columns, "semi")
