"""Run the load jobs by config key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from voltmart.operators.columns import with_constant_columns
from voltmart.operators.reshape import union_by_name
from voltmart.parallel import parallel_map
from voltmart.plans.demand.fact import run_demand_job
from voltmart.plans.fuel.job import run_fuel_job
from voltmart.plans.plants.profile import run_plant_job
from voltmart.sinks.audit import count_load_rows
from voltmart.sinks.catalog import Target
from voltmart.sinks.ledger import Ledger
from voltmart.sources.parameters import JobRecord, get_job_config

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The result of a job run: its published tables and optional reply on success, or the error on failure."""

    config_key: str
    tables: Sequence[Target] = ()
    reply: Mapping[str, str] | None = None
    error: Exception | None = None

    @property
    def report(self) -> dict[str, object]:
        """The status payload for the scheduler."""
        error = None if self.error is None else str(self.error)
        return {
            "config_key": self.config_key,
            "succeeded": error is None,
            "reply": self.reply,
            "error": error,
        }

    def __str__(self) -> str:
        job, _, environment = self.config_key.partition("_")
        if self.error is not None:
            return f"job {job} failed in environment {environment}: {self.error}"
        return f"job {job} in environment {environment} published {', '.join(table.name for table in self.tables)}"


def run_job(
    spark: SparkSession,
    config: JobRecord,
    as_of: date | None = None,
    ledger: Ledger | None = None,
) -> tuple[list[Target], Mapping[str, str] | None]:
    """Run the job for ``config`` and return its published tables and reply (None except for the demand job)."""
    if config.job == "demanda":
        result = run_demand_job(spark, config, as_of)
        return [result.target], result.reply
    if config.job == "centrales":
        return [run_plant_job(spark, config)], None
    return list(chain(*run_fuel_job(spark, config, ledger).tables.values())), None


def log_failure(outcome: JobResult) -> None:
    _log.error("%s", outcome, exc_info=outcome.error)


def run_jobs(
    config_df: DataFrame,
    config_keys: Iterable[str],
    *,
    root: str | None = None,
    as_of: date | None = None,
    ledger: Ledger | None = None,
    prepare: Callable[[JobRecord], None] | None = None,
    notify: Callable[[JobResult], None] = log_failure,
) -> list[JobResult]:
    """Run the jobs for ``config_keys`` in parallel. Failures are passed to ``notify`` and don't stop other jobs.

    ``root`` is the base directory for relative config paths. Given the ``ledger`` of an interrupted run, the fuel
    job writes only the tables that are still stale. ``prepare`` is called with each config before its job starts,
    for example to fetch its sources.
    """
    spark = config_df.sparkSession

    def try_run_job(config_key: str) -> JobResult:
        try:
            config = get_job_config(config_df, config_key, root)
            if prepare is not None:
                prepare(config)
            return JobResult(config_key, *run_job(spark, config, as_of, ledger))
        except Exception as error:
            failure = JobResult(config_key, error=error)
            notify(failure)
            return failure

    return parallel_map(spark, try_run_job, dict.fromkeys(config_keys))


def build_table_inventory(
    spark: SparkSession, results: Iterable[JobResult]
) -> DataFrame:
    """Return the row and column counts of each published table, read through the catalog."""
    tables = {
        target: target.read(spark) for result in results for target in result.tables
    }
    if not tables:
        return spark.createDataFrame(
            [], "database string, table_name string, row_count bigint, column_count int"
        )
    count_dfs = (
        with_constant_columns(count_load_rows(df, target), column_count=len(df.columns))
        for target, df in tables.items()
    )
    return union_by_name(count_dfs).drop("path")
