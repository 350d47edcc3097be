from datetime import date, datetime
from decimal import Decimal

from tests.support import assert_rows_equal, make_extract_df
from voltmart.plans.stocks.balances import CorrectedStocks, compute_monthly_movements
from voltmart.plans.stocks.compliance import compute_reporting_compliance

BASE_DECLARATION = {
    "coordinated_id": 1,
    "facility_id": 1,
    "fuels_type_id": 1,
    "stocks_type_id": 1,
    "stock_date": date(2024, 1, 1),
}


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def make_declarations_df(spark, *overrides):
    return make_extract_df(
        spark,
        "declarations_stocks",
        (BASE_DECLARATION | override for override in overrides),
    )


def test_late_arriving_declaration_does_not_overwrite_correction(spark, tmp_path):
    correction_batch = [
        {"id": 2, "declared_at": day(3)},
        {"id": 9, "facility_id": None},
    ]
    original_batch = [
        {"id": 5, "quantity": Decimal(7), "declared_at": day(2)},
        {"id": 6, "stock_date": date(2023, 5, 1)},
    ]
    stocks = CorrectedStocks(spark, str(tmp_path))
    for batch_name, batch in (
        ("first", correction_batch),
        ("second", original_batch),
        ("first", correction_batch),
    ):
        stocks.merge(make_declarations_df(spark, *batch), batch_name)
    assert_rows_equal(
        stocks.table.read().select("id", "quantity"), [(2, None), (6, None)]
    )
    assert_rows_equal(
        spark.read.parquet(stocks.quarantine).select("id", "batch"), [(9, "first")]
    )


def test_movements_span_month_boundaries_and_skip_invalid_quantities(spark):
    quantities = {
        (1, 21): 100,
        (1, 23): 80,
        (1, 24): -5,
        (1, 31): 90,
        (2, 1): None,
        (2, 5): 40,
        (3, 1): 40,
    }
    rows = [
        {"stock_date": date(2024, *month_day), "quantity": qty and Decimal(qty)}
        for month_day, qty in quantities.items()
    ]
    movements_df = compute_monthly_movements(
        make_declarations_df(spark, *rows, rows[0])
    )
    expected = [
        (1, 3, 20, 10, 90, 45.0),
        (2, 1, 50, 0, 40, 4.0),
        (3, 1, 0, 0, 40, None),
    ]
    assert_rows_equal(
        movements_df.selectExpr("month(month_start)", *movements_df.columns[4:]),
        expected,
    )


def test_declarations_with_incomplete_key_are_not_counted_as_corrections(spark):
    df = make_declarations_df(
        spark, {"id": 1, "facility_id": None}, {"id": 2, "facility_id": None}
    )
    assert_rows_equal(
        compute_reporting_compliance(df).select("declarations", "corrections"), [(2, 0)]
    )


def test_duplicate_rows_are_not_counted_as_declarations_or_corrections(spark):
    on_time = {"id": 1, "declared_at": day(1), "received_at": day(4)}
    late_correction = {"id": 2, "declared_at": day(2), "received_at": day(6)}
    null_fuel_type = {"id": 3, "fuels_type_id": None, "stock_date": date(2024, 1, 31)}
    df = make_declarations_df(
        spark,
        on_time,
        on_time,
        late_correction,
        late_correction,
        null_fuel_type,
        {"coordinated_id": None},
    )
    assert_rows_equal(
        compute_reporting_compliance(df), [(1, date(2024, 1, 1), 2, 3, 2, 1, 1)]
    )
