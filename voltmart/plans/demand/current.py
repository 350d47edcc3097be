"""Current forecast table: the hourly rows of the latest vintage for each scenario, bus and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from voltmart.functions.numbers import is_finite
from voltmart.operators.columns import with_constant_columns
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.reshape import union_by_name
from voltmart.plans.demand.forecasts import MEASURE_COLUMN
from voltmart.scratch import ScratchDir
from voltmart.sinks.versioned import VersionedTable

_SERIES_KEY = ["escenario", "nombre_barra", "ano"]
_SERIES_VINTAGE_KEY = [*_SERIES_KEY, "vintage"]


class CurrentForecast:
    """Persisted table of the latest forecasts. Merges are idempotent, and vintages may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, bucket_by=col("ano"))

    def merge(self, forecasts: DataFrame) -> None:
        """Upsert each series in ``forecasts``, unless the stored series has a newer vintage.

        Only the forecast years in the batch are rewritten. Rows without a bus or a year are skipped.
        """
        batch = forecasts.dropna(subset=_SERIES_KEY)
        existing = self.table.stored_near(batch)
        with ScratchDir(self.table.spark, "forecast-merge") as scratch:
            exceptions = broadcast_if_small(
                _find_upsert_exceptions(existing, batch), scratch=scratch
            )
            retained_rows = lookup_join(
                existing, exceptions.filter("not is_new"), _SERIES_VINTAGE_KEY, "semi"
            )
            upserted_rows = lookup_join(
                batch, exceptions.filter("is_new"), _SERIES_VINTAGE_KEY, "anti"
            )
            self.table.commit(
                union_by_name([retained_rows, upserted_rows]), regroup=False
            )

    def summary(self) -> DataFrame:
        """Return the vintage, row count and mean of the finite measures for each stored series."""
        return (
            self.table.read()
            .groupBy(*_SERIES_KEY)
            .agg(
                F.max("vintage").alias("vintage"),
                count("*").alias("row_count"),
                avg(when(is_finite(MEASURE_COLUMN), col(MEASURE_COLUMN))).alias(
                    "mean_mw"
                ),
            )
        )


def _find_upsert_exceptions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the keys of existing series to retain and of batch series to discard.

    The newer vintage takes precedence, and ties go to the batch. A new vintage replaces nearly every existing series
    in its years, so the result is small regardless of the series count and the hourly rows need no shuffle.
    """
    candidates = (
        union_by_name(
            [
                with_constant_columns(existing, is_new=False),
                with_constant_columns(batch, is_new=True),
            ]
        )
        .select(*_SERIES_VINTAGE_KEY, "is_new")
        .distinct()
    )
    is_latest = (
        row_number().over(
            Window.partitionBy(*_SERIES_KEY).orderBy(desc("vintage"), desc("is_new"))
        )
        == 1
    )
    return (
        candidates.withColumn("wins", is_latest).filter("wins != is_new").drop("wins")
    )
