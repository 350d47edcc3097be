"""Apply corrections to stock declarations, and compute daily balances and monthly movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, expr, lag, lead, least, lit, trunc

from voltmart.functions.dates import month_index
from voltmart.operators.reshape import deduplicate_keep_last
from voltmart.sinks.tables import write_dataset
from voltmart.sinks.versioned import VersionedTable
from voltmart.storage import join_path

SERIES_KEY = ["facility_id", "fuels_type_id", "stocks_type_id"]
DAILY_STOCK_KEY = [*SERIES_KEY, "stock_date"]
FORWARD_FILL_DAYS = 6


def standing_figures(declarations: DataFrame) -> DataFrame:
    """Return the latest declaration per facility, fuel, stock type and day, breaking ties by id, then quantity."""
    return deduplicate_keep_last(
        declarations, DAILY_STOCK_KEY, ["declared_at", "id", "quantity"]
    )


def _drop_null_keys(declarations: DataFrame) -> DataFrame:
    return declarations.dropna(subset=DAILY_STOCK_KEY).select(
        *DAILY_STOCK_KEY, "id", "quantity", "declared_at"
    )


class CorrectedStocks:
    """A versioned table of :func:`standing_figures`. A merge rewrites only the months present in its batch."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = VersionedTable(
            spark, join_path(base_path, "figures"), bucket_by=month_index("stock_date")
        )
        self.quarantine = join_path(base_path, "quarantine")

    def merge(self, declarations: DataFrame, batch: str) -> None:
        """Upsert a batch. Rows with a null key go to the batch's quarantine partition, which is overwritten on replay."""
        null_key_rows = declarations.filter(
            " or ".join(f"{column} is null" for column in DAILY_STOCK_KEY)
        )
        write_dataset(
            null_key_rows, join_path(self.quarantine, f"batch={batch}"), "overwrite"
        )
        self.table.merge(_drop_null_keys(declarations), standing_figures)


def compute_daily_balance(
    declarations: DataFrame, max_fill_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Sum the stock per fuel, stock type and day, forward-filling each series for up to ``max_fill_days`` days.

    Declarations are deduplicated first, so the window sees at most one row per series and day. Rows that cover
    the same date range are then pre-aggregated before being exploded into one row per day.
    """
    stock_levels = standing_figures(
        _drop_null_keys(declarations).filter("quantity is not null")
    )
    days_until_next = datediff(
        lead("stock_date").over(Window.partitionBy(*SERIES_KEY).orderBy("stock_date")),
        "stock_date",
    )
    intervals = stock_levels.withColumn(
        "extra_days", least(days_until_next - 1, lit(max_fill_days))
    )
    interval_totals = intervals.groupBy(
        "fuels_type_id", "stocks_type_id", "stock_date", "extra_days"
    ).agg(expr("sum(quantity) as quantity"), expr("count(*) as facilities"))
    forward_filled = interval_totals.withColumn(
        "age", expr("explode(sequence(0, extra_days))")
    )
    return forward_filled.groupBy(
        "fuels_type_id",
        "stocks_type_id",
        expr("date_add(stock_date, age) as balance_date"),
    ).agg(
        expr("cast(sum(quantity) as decimal(24,3)) as quantity"),
        expr("sum(facilities) as facilities"),
        expr("sum(if(age > 0, facilities, 0)) as carried"),
    )


def compute_monthly_movements(declarations: DataFrame) -> DataFrame:
    """Compute withdrawals, refills, closing stock and days of cover per series and month.

    Each change between consecutive stock levels is attributed to the month of the later one. ``days_of_cover`` is
    the closing stock divided by the mean daily withdrawal, or null if there were no withdrawals. A day whose latest
    declaration has a null or negative quantity has no valid stock level and is treated as missing.
    """
    stock_levels = standing_figures(_drop_null_keys(declarations)).filter(
        "quantity >= 0"
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("stock_date")
    delta_columns = {
        "change": col("quantity") - lag("quantity").over(series_window),
        "days": datediff("stock_date", lag("stock_date").over(series_window)),
    }
    monthly_totals = (
        stock_levels.withColumns(delta_columns)
        .groupBy(*SERIES_KEY, trunc("stock_date", "month").alias("month_start"))
        .agg(
            expr("count(*) as figures"),
            expr("cast(sum(greatest(-change, 0)) as decimal(24,3)) as drawn"),
            expr("cast(sum(greatest(change, 0)) as decimal(24,3)) as refilled"),
            expr("max_by(quantity, stock_date) as closing"),
            expr("sum(days) as days"),
        )
    )
    return monthly_totals.withColumn(
        "days_of_cover", expr("try_divide(double(closing) * days, double(drawn))")
    ).drop("days")
