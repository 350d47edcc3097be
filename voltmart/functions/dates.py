"""Month and timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    day,
    expr,
    find_in_set,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
)

from voltmart.functions.names import quote
from voltmart.functions.text import normalise_text

# Spanish month names in calendar order.
MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)


def month_number(name: Column | str) -> Column:
    """Return 1-12 for a Spanish month name, ignoring case and surrounding spaces, or 0 for other text."""
    return find_in_set(normalise_text(name), lit(",".join(MONTHS)))


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months map to consecutive integers."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for the given :func:`month_index`."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Return the number of days in a month. Supports any year by using the 400-year Gregorian cycle."""
    return day(last_day(make_date(pmod(year, lit(400)) + 2000, month, lit(1))))


def interval(duration: timedelta) -> Column:
    return expr(f"interval {duration.total_seconds():.6f} seconds")


def time_slot(name: str, bucket_seconds: int) -> Column:
    """Return the time bucket index for a ``timestamp_ntz`` column, using buckets ``bucket_seconds`` long."""
    return expr(
        f"cast({quote(name)} - timestamp_ntz'0001-01-01 00:00:00' as bigint) div {bucket_seconds}"
    )
