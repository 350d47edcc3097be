"""Stream stock declarations and maintain daily totals per fuel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, to_date, year
from pyspark.sql.streaming import StreamingQuery

from voltmart.functions.dates import month_index
from voltmart.operators.joins import lookup_join
from voltmart.parallel import run_concurrently
from voltmart.plans.stocks.compliance import IS_LATE
from voltmart.scratch import ScratchDir
from voltmart.sinks.versioned import VersionedTable
from voltmart.storage import join_path
from voltmart.streaming.runs import BatchStateStore, StreamConfig, write_batch


def get_totals_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, bucket_by=year("declared_date"))


def track_daily_totals(
    spark: SparkSession,
    landing_path: str,
    totals_path: str,
    late_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Deduplicate declarations and aggregate them by day and fuel. Late rows are written to ``late_path``.

    Files may arrive out of order and clocks may be wrong, so no watermark is used. A resent row keeps its
    ``received_at``, so seen rows are partitioned by received month and each batch is compared only with rows
    received on the same dates.
    """
    table = get_totals_table(spark, totals_path)
    dedup_store = BatchStateStore(join_path(totals_path, "seen"), ["received_month"])
    declarations_df = config.read(spark, "declarations_stocks", landing_path).dropna(
        subset=["declared_at", "received_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            return
        with ScratchDir(spark, "stock-batch") as scratch:
            new_df = scratch.store(
                _deduplicate_batch(batch_df, dedup_store.recall(batch_df, batch_id))
            )
            late_df = new_df.filter(IS_LATE).drop("received_month")
            run_concurrently(
                spark,
                lambda: dedup_store.remember(new_df, batch_id),
                lambda: write_batch(late_df, late_path, batch_id),
            )
            table.merge(
                _compute_contributions(new_df), _aggregate_daily_totals, batch_id
            )

    return config.for_each_batch(
        declarations_df.withColumn("received_month", month_index("received_at")),
        process_batch,
    )


def _deduplicate_batch(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return distinct rows not seen in earlier batches. Duplicates are combined before the shuffle."""
    received_date = to_date("received_at")
    seen_on_batch_dates_df = seen_df.filter(
        received_date.isin(batch_df.agg(collect_set(received_date)).first()[0])
    )
    return lookup_join(
        batch_df.distinct(),
        seen_on_batch_dates_df,
        batch_df.columns,
        "anti",
        nulls_match=True,
    )


def _compute_contributions(declarations_df: DataFrame) -> DataFrame:
    return declarations_df.selectExpr(
        "date(declared_at) as declared_date",
        "fuels_type_id",
        f"bigint(not {IS_LATE}) as declarations",
        f"cast(if({IS_LATE}, null, quantity) as decimal(24,3)) as quantity",
        f"bigint({IS_LATE}) as late_rows",
    )


def _aggregate_daily_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("declared_date", "fuels_type_id").agg(
        expr("sum(declarations) as declarations"),
        expr("cast(sum(quantity) as decimal(24,3)) as quantity"),
        expr("sum(late_rows) as late_rows"),
    )


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return get_totals_table(spark, totals_path).read()
