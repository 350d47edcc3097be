"""Technical sheet entries in long format, and their change history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    lag,
    lead,
    lit,
    when,
)

from voltmart.functions.dates import month_index, month_start
from voltmart.functions.text import null_if_empty, normalise_text
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.reshape import deduplicate_keep_last
from voltmart.plans.plants.concepts import STATUS
from voltmart.plans.plants.sheets import VALUE_COLUMN, build_field_map
from voltmart.plans.plants.summaries import ATTRIBUTE_KEY, SheetEntryMapper
from voltmart.scratch import ScratchDir
from voltmart.sinks.tables import write_dataset
from voltmart.sinks.versioned import LayeredTable
from voltmart.sources.extracts import Sources
from voltmart.storage import join_path

KNOWN_STATUSES = ("operativa", "en pruebas", "en construcción")
# HyperLogLog sketches with 2**14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14


def sheet_fact(sources: Sources) -> DataFrame:
    """Join each sheet entry to its matching installations, plants and labelled concepts, for all equipment types.

    The parent tables are deduplicated before the joins. ``row_pos`` is unique, so the large result has no
    duplicates and needs no extra shuffle.
    """
    sheets = (
        sources["ft_aplicadas"].select("id_ftaplicada", "id_instalacion").distinct()
    )
    installations = (
        sources["instalaciones"]
        .select("id_instalacion", "id_central", "id_instalaciontipo")
        .distinct()
    )
    sheet_installations = lookup_join(sheets, installations, "id_instalacion", "inner")
    entries = lookup_join(
        sources["ft_aplicada_datos"], sheet_installations, "id_ftaplicada", "inner"
    )
    labelled_entries = lookup_join(
        entries,
        build_field_map(sources, "id_concepto", "conceptonombre"),
        "id_fte_dato",
        "inner",
    )
    return labelled_entries.select(
        "row_pos",
        *sheet_installations.columns,
        "id_concepto",
        "conceptonombre",
        VALUE_COLUMN,
    )


def find_attribute_conflicts(sources: Sources) -> DataFrame:
    """Find plant attributes with conflicting values. Null counts as a distinct value."""
    value_stats = SheetEntryMapper(sources).summarize(
        sources["ft_aplicada_datos"], VALUE_COLUMN
    )
    attribute_stats = value_stats.groupBy(*ATTRIBUTE_KEY).agg(
        expr("sum(entries) as entries"),
        expr("count(*) as distinct_values"),
        expr("min(first).value as first_value"),
        expr("max(latest).value as latest_value"),
    )
    return attribute_stats.filter("distinct_values > 1")


def get_attribute_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table backing :class:`CurrentAttributes`, for maintenance that needs no source data."""
    return LayeredTable(
        spark,
        join_path(folder, "attributes"),
        lambda df: deduplicate_keep_last(df, ATTRIBUTE_KEY, ["latest"]),
    )


class CurrentAttributes:
    """A persisted table of the latest entry for each plant attribute, with a change log for each merge."""

    def __init__(self, spark: SparkSession, sources: Sources, folder: str):
        self.table = get_attribute_table(spark, folder)
        self.changes = join_path(folder, "changes")
        self._router = SheetEntryMapper(sources)

    def merge(self, entries: DataFrame) -> int:
        """Upsert new sheet entries, and return the table version under which their changes are stored.

        The change log is written first and overwrites its version's partition, so a merge interrupted at any point
        can be retried without losing or duplicating changes. Only entries newer than the existing ones are written.
        """
        version = self.table.version + 1
        with ScratchDir(entries.sparkSession, "attribute-merge") as scratch:
            batch = scratch.store(
                self._router.summarize(entries).select(*ATTRIBUTE_KEY, "latest")
            )
            existing = batch.limit(0)
            if version > 1:
                existing = self.table.read(
                    broadcast_if_small(batch.select(*ATTRIBUTE_KEY), scratch=scratch)
                )
            joined = batch.join(
                existing.withColumnRenamed("latest", "old"), ATTRIBUTE_KEY, "left"
            )
            upserts = scratch.store(joined.filter("old is null or latest > old"))
            write_dataset(
                _build_change_log(upserts),
                join_path(self.changes, f"version={version}"),
                "overwrite",
            )
            self.table.append(upserts.drop("old"))
        return version

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *ATTRIBUTE_KEY, f"latest.value as {VALUE_COLUMN}", "latest.fecha_registro"
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the changes from merges committed after ``version``."""
        changes = self.table.spark.read.parquet(self.changes)
        return changes.filter(
            col("version").between(version + 1, self.table.version)
        ).drop("version")


def _build_change_log(upserts: DataFrame) -> DataFrame:
    return upserts.filter("old is null or not latest.value <=> old.value").selectExpr(
        *ATTRIBUTE_KEY,
        "if(old is null, 'insert', 'update') as change_type",
        "old.value as old_value",
        "latest.value as new_value",
    )


def status_by_month(sources: Sources, first_month: date, last_month: date) -> DataFrame:
    """Count plants per status at each month end, and how many of them entered that status during the month."""
    first_index = month_index(lit(first_month))
    last_index = month_index(lit(last_month))
    # Clamp earlier entries to the month before the range, so a plant has at most one row per reported month.
    entries = sources["ft_aplicada_datos"].filter(
        month_index("fecha_registro") <= last_index
    )
    entries = entries.withColumn(
        "since", greatest(month_index("fecha_registro"), first_index - 1)
    )
    status_text = normalise_text("latest.value")
    month_end_statuses = (
        SheetEntryMapper(sources, [STATUS])
        .summarize(entries, "since")
        .withColumn(
            "status",
            when(status_text.isin(*KNOWN_STATUSES), status_text).otherwise("otro"),
        )
    )

    plant_window = Window.partitionBy("id_central").orderBy("since")
    intervals = month_end_statuses.select(
        "status",
        "since",
        coalesce(lead("since").over(plant_window) - 1, last_index).alias("through"),
        (~lag("status").over(plant_window).eqNullSafe(col("status"))).alias("is_new"),
    )
    interval_counts = intervals.groupBy("status", "since", "through").agg(
        expr("count(*) as plants"), expr("count_if(is_new) as new")
    )
    monthly_counts = interval_counts.withColumn(
        "month", expr("explode(sequence(since, through))")
    ).filter(col("month") >= first_index)
    return monthly_counts.groupBy(
        month_start(col("month")).alias("month_start"), "status"
    ).agg(
        expr("sum(plants) as plants"),
        expr("sum(if(month = since, new, 0)) as arrivals"),
    )


def build_yearly_sketches(sources: Sources) -> DataFrame:
    """Count entries and build HyperLogLog sketches of their values and sheet ids, per concept and entry year."""
    entries = lookup_join(
        sources["ft_aplicada_datos"],
        build_field_map(sources, "id_concepto"),
        "id_fte_dato",
        "inner",
    )
    return entries.groupBy(
        "id_concepto", expr("nvl(string(year(fecha_registro)), 'unknown') as period")
    ).agg(
        count("*").alias("entries"),
        hll_sketch_agg(null_if_empty(VALUE_COLUMN), SKETCH_BITS).alias("value_sketch"),
        hll_sketch_agg("id_ftaplicada", SKETCH_BITS).alias("sheet_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from :func:`build_yearly_sketches`, per period and overall (period ``all``)."""
    periods = sketches.withColumn("period", expr("explode(array(period, 'all'))"))
    return periods.groupBy("id_concepto", "period").agg(
        expr("sum(entries) as entries"),
        expr(
            "hll_sketch_estimate(hll_union_agg(value_sketch, true)) as distinct_values"
        ),
        expr(
            "hll_sketch_estimate(hll_union_agg(sheet_sketch, true)) as distinct_sheets"
        ),
    )
