"""Stock reporting compliance metrics per company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, struct, trunc, when

from voltmart.plans.stocks.balances import DAILY_STOCK_KEY

IS_LATE = "received_at - declared_at > interval 72 hours"


def compute_reporting_compliance(declarations: DataFrame) -> DataFrame:
    """Count days reported and resent, corrected and late declarations per company and reporting month.

    Resent rows are exact duplicates and don't count as declarations. Every declaration after the first for a daily
    stock key is a correction, unless part of the key is null. Rows are aggregated by stock key before the company
    totals are computed, which avoids skew when one company sends most of the rows.
    """
    stock_key = when(
        expr(" and ".join(f"{column} is not null" for column in DAILY_STOCK_KEY)),
        struct(*DAILY_STOCK_KEY),
    )
    valid_declarations = declarations.dropna(subset=["coordinated_id", "stock_date"])
    deduplicated = valid_declarations.groupBy(*valid_declarations.columns).agg(
        expr("count(*) - 1 as resent_rows")
    )
    return deduplicated.groupBy(
        "coordinated_id", trunc("stock_date", "month").alias("month_start")
    ).agg(
        expr("bit_count(bit_or(shiftleft(1L, day(stock_date)))) as days_reported"),
        expr("count(*) as declarations"),
        expr("sum(resent_rows) as resent_rows"),
        (count(stock_key) - count_distinct(stock_key)).alias("corrections"),
        expr(f"count_if({IS_LATE}) as late_declarations"),
    )
