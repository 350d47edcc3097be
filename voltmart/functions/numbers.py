"""Validation and arithmetic helpers for measures and for IDs published as 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from voltmart.functions.names import column

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def ratio_if_positive(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, col(numerator) / col(denominator))


def round_to_thousandths(value: str) -> str:
    """Return SQL that rounds a double to three decimals, half away from zero, avoiding ``round``'s string conversion."""
    return f"if(abs({value}) < 1e12, signum({value}) * floor(abs({value}) * 1000 + 0.5D) / 1000 + 0D, {value})"


def id_problem(*id_columns: str) -> Column:
    """Return why a row's IDs cannot all be cast to int32 (``null_id`` or ``overflow``), or null if all are valid."""
    null_checks = [when(column(name).isNull(), "null_id") for name in id_columns]
    overflow_checks = [
        when(~column(name).between(INT32_MIN, INT32_MAX), "overflow")
        for name in id_columns
    ]
    return coalesce(*null_checks, *overflow_checks)


def strict_int32(name: str) -> Column:
    """Cast an ID column to int32. A null or out-of-range ID fails the job regardless of ANSI mode."""
    error_expr = raise_error(lit(f"{name} holds an id that is null or outside 32 bits"))
    return when(
        column(name).between(INT32_MIN, INT32_MAX), column(name).cast("int")
    ).otherwise(error_expr)
