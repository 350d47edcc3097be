import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from tests.support import assert_rows_equal, make_df
from voltmart.functions.dates import month_index, month_number, month_start, time_slot
from voltmart.functions.names import column, sanitize, sql_text
from voltmart.functions.numbers import (
    id_problem,
    is_finite,
    round_to_thousandths,
    strict_int32,
)
from voltmart.functions.text import (
    fold_name,
    parse_date,
    parse_json_object,
    parse_number,
    token_at,
)


def assert_function_results(spark, function, cases, data_type="string"):
    inputs = make_df(spark, f"given {data_type}", [(value,) for value in cases])
    assert_rows_equal(
        inputs.select("given", function("given").alias("result")), cases.items()
    )


def test_parse_number_accepts_only_plain_decimals_with_comma_or_point(spark):
    valid = {
        "12,5": Decimal("12.5"),
        " 12.500 ": Decimal("12.5"),
        "999999999,999": Decimal("999999999.999"),
        "007": 7,
    }
    invalid = [
        "12,5 MW",
        "1.234,50",
        "-1",
        "1,2345",
        "1234567890",
        ",5",
        "5,",
        "12\n",
        "\t1",
        "١٢",
        "1e3",
        "",
        None,
    ]
    assert_function_results(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(
        ["09-05-2013", " 09/05/2013 ", "2013-05-09"], date(2013, 5, 9)
    )
    valid["01-01-1800"] = date(1800, 1, 1)
    invalid = [
        "31-02-2013",
        "2013",
        "9-5-2013",
        "09-05/2013",
        "2013/05/09",
        "1799-12-31",
        "2200-01-01",
        "2013-05-09\n",
        None,
    ]
    assert_function_results(spark, parse_date, valid | dict.fromkeys(invalid))


def test_fold_name_normalizes_case_accents_and_punctuation(spark):
    cases = {
        " Peñón--Nº 2 ": "penon n 2",
        "PEÑÓN": "penon",
        "Güemes": "guemes",
        "à": "",
        None: None,
    }
    assert_function_results(spark, fold_name, cases)


def test_token_at_returns_null_for_missing_token(spark):
    assert_function_results(
        spark,
        lambda text: token_at(text, 2),
        {"dw_dev_fuel": "dev", "dw_": "", "lab": None, None: None},
    )


def test_parse_json_object_accepts_only_single_well_formed_object(spark):
    # The malformed JSON is synthetic test data.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}]',
        '[{"a": 1}]',
        "{'a': 1}",
        "null",
        "7",
        "",
        None,
    ]
    valid = {
        ' {"a": 1, "b": null, "c": "x"}\n': [("a", "1"), ("b", None), ("c", "x")],
        "{}": [],
    }
    assert_function_results(spark, parse_json_object, valid | dict.fromkeys(invalid))


def test_month_number_ignores_case_and_padding(spark):
    assert_function_results(
        spark,
        month_number,
        {
            "Enero": 1,
            " DICIEMBRE ": 12,
            "Ene.": 0,
            "enero,febrero": 0,
            "": 0,
            None: None,
        },
    )


def test_month_index_round_trips_to_month_start(spark):
    cases = {
        date(2023, 12, 31): date(2023, 12, 1),
        date(2024, 1, 1): date(2024, 1, 1),
        None: None,
    }
    assert_function_results(
        spark, lambda day: month_start(month_index(day)), cases, "date"
    )


def test_time_slot_ignores_dst_gap_in_session_time_zone(spark):
    timestamps = [
        datetime(2023, 9, 2, 23, 30),
        datetime(2023, 9, 3, 0, 30),
        datetime(2023, 9, 3, 1, 30, 0, 5),
    ]
    slots = (
        make_df(spark, "at timestamp_ntz", zip(timestamps))
        .select(time_slot("at", 3600))
        .collect()
    )
    assert [row[0] - slots[0][0] for row in slots] == [0, 1, 2]


def test_is_finite_is_false_for_infinity_and_nan(spark):
    assert_function_results(
        spark,
        is_finite,
        {
            -1e308: True,
            0.0: True,
            math.inf: False,
            -math.inf: False,
            math.nan: False,
            None: None,
        },
        "double",
    )


def test_null_id_takes_precedence_over_overflow(spark):
    cases = [
        (2**31 - 1, -(2**31), None),
        (2**31, 1, "overflow"),
        (1, -(2**31) - 1, "overflow"),
        (2**40, None, "null_id"),
    ]
    ids = make_df(spark, "a bigint, b bigint", [case[:2] for case in cases])
    assert_rows_equal(ids.withColumn("problem", id_problem("a", "b")), cases)


@pytest.mark.parametrize("unusable", [None, 3_000_000_000])
def test_strict_int32_raises_on_null_or_overflow(spark, configure, unusable):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(SparkRuntimeException, match="outside 32 bits"):
        make_df(spark, "id bigint", [(1,), (unusable,)]).select(
            strict_int32("id")
        ).collect()


def test_special_characters_are_escaped_in_column_names_and_literals(spark):
    text = "1.2 a`b, it's \\ [ñ]"
    assert (
        spark.range(1)
        .select(expr(sql_text(text)).alias(text))
        .select(column(text))
        .first()[0]
        == text
    )
    assert sanitize("11.1.38 Región: año") == "11_1_38_region_ano"


def test_rounds_half_away_from_zero_and_preserves_large_values(spark):
    cases = {
        0.0625: 0.063,
        -0.0625: -0.063,
        0.3 - 0.1: 0.2,
        -0.0004: 0.0,
        1e300: 1e300,
        None: None,
    }
    rounded = make_df(spark, "x double", zip(cases)).selectExpr(
        round_to_thousandths("x")
    )
    assert [repr(value) for (value,) in rounded.collect()] == list(
        map(repr, cases.values())
    )
