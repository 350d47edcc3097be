"""Data quality checks on the raw forecasts: invalid rows, missing hours and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    find_in_set,
    lit,
    trim,
    upper,
    when,
    xxhash64,
)

from voltmart.functions.dates import MONTHS, month_number
from voltmart.functions.numbers import is_finite
from voltmart.operators.columns import with_constant_columns
from voltmart.operators.joins import flag_bloom_matches
from voltmart.operators.ranks import with_median_and_mad
from voltmart.operators.reshape import repeat_rows, union_by_name
from voltmart.parallel import parallel_map
from voltmart.plans.demand.forecasts import (
    HOURS,
    MEASURE_COLUMN,
    REGION_NUMERALS,
    SERIES_KEY,
    filter_valid_hours,
    build_typical_days,
)
from voltmart.scratch import ScratchDir
from voltmart.sinks.catalog import Target
from voltmart.sinks.tables import write_table

OUTLIER_DEVIATIONS = 10

_BUS_HOUR_KEY = ["escenario", "vintage", "nombre_barra", "hora"]


def first_failed_check() -> Column:
    """Return the name of the first check a raw row fails, or null. A null value fails its column's check."""
    region_from_numeral = find_in_set(
        upper(trim("reg_rom_")), lit(",".join(REGION_NUMERALS))
    )
    checks = {
        "missing_key": expr(
            "barra_proyeccion is not null and nombre_barra is not null and ano is not null"
        ),
        "bad_month": month_number("tag_mes") > 0,
        "bad_hour": col("hora").between(HOURS[0], HOURS[-1]),
        "bad_measure": is_finite(MEASURE_COLUMN) & (col(MEASURE_COLUMN) >= 0),
        "bad_region": (col("reg_num") > 0) & (col("reg_num") == region_from_numeral),
    }
    return coalesce(
        *(
            when(passed, None).otherwise(check_name)
            for check_name, passed in checks.items()
        )
    )


def quarantine_rows(forecasts: DataFrame, clean: Target, quarantine: Target) -> None:
    """Write deduplicated valid rows to ``clean``, and invalid or duplicate rows with a ``verdict`` to ``quarantine``.

    Duplicates can only occur in days with a repeated hour, so valid rows from other days are written without a shuffle.
    The rest are deduplicated by counting rather than ranking, so heavily duplicated rows are combined before the shuffle.
    """
    spark = forecasts.sparkSession
    columns = forecasts.columns
    with ScratchDir(spark, "row-quarantine") as scratch:
        rows = forecasts.withColumn("_day", xxhash64(*SERIES_KEY, "tag_mes"))
        rows = flag_bloom_matches(
            rows,
            scratch.store(_find_days_with_duplicate_hours(rows)),
            ["_day"],
            "_may_repeat",
        )
        is_quarantine_candidate = col("_may_repeat") | first_failed_check().isNotNull()
        row_counts = (
            rows.filter(is_quarantine_candidate)
            .groupBy(*columns)
            .agg(count("*").alias("copies"))
        )
        checked_rows = scratch.store(
            row_counts.withColumn("verdict", first_failed_check())
        )
        quarantine_columns = {
            "copies": expr("copies - if(verdict is null, 1, 0)"),
            "verdict": expr("nvl(verdict, 'repeat')"),
        }
        outputs = {
            clean: union_by_name(
                valid_rows.select(*columns)
                for valid_rows in (
                    rows.filter(~is_quarantine_candidate),
                    checked_rows.filter("verdict is null"),
                )
            ),
            quarantine: repeat_rows(
                checked_rows.withColumns(quarantine_columns), "copies"
            ),
        }
        parallel_map(
            spark, lambda target: write_table(outputs[target], target), outputs
        )


def _find_days_with_duplicate_hours(df: DataFrame) -> DataFrame:
    """Return each ``_day`` with more rows than distinct hours. Each task holds one row per day, with an hour bitmask."""
    valid_hours = df.filter(col("hora").between(HOURS[0], HOURS[-1]))
    days = valid_hours.groupBy("_day").agg(
        expr("count(*) > bit_count(bit_or(shiftleft(1, int(hora)))) as repeats")
    )
    return days.filter("repeats").select("_day")


def count_verdicts(spark: SparkSession, clean: Target, quarantine: Target) -> DataFrame:
    """Count rows per scenario, vintage and verdict across both tables. The counts sum to the source row count."""
    rows = union_by_name(
        [with_constant_columns(clean.read(spark), verdict="ok"), quarantine.read(spark)]
    )
    return rows.groupBy("escenario", "vintage", "verdict").agg(
        count("*").alias("row_count")
    )


def find_hour_gaps(forecasts: DataFrame) -> DataFrame:
    """Find each series' ranges of consecutive missing slots. Slots run from 1 (January's first hour) to 288.

    Each series is aggregated to a bitmap with one bit per slot, so its rows are neither sorted nor shuffled.
    The bitmap is rendered as the binary string ``pattern``, in which each run of zeros is a gap.
    """
    slot_index = ((month_number("tag_mes") - 1) * len(HOURS) + col("hora") - 1).cast(
        "int"
    )
    filled_slots = (
        filter_valid_hours(forecasts, *SERIES_KEY)
        .select(*SERIES_KEY, slot_index.alias("bit"))
        .filter("bit >= 0")
    )
    bits_per_word = 2 * len(HOURS)
    bitmap_words = (
        f"bit_or(if(bit div {bits_per_word} = {word}, shiftleft(1L, bit % {bits_per_word}), 0L))"
        for word in range(len(MONTHS) * len(HOURS) // bits_per_word)
    )
    bit_strings_sql = ", ".join(
        f"rpad(reverse(bin({word})), {bits_per_word}, '0')" for word in bitmap_words
    )
    bitmaps = filled_slots.groupBy(*SERIES_KEY).agg(
        expr(f"concat({bit_strings_sql}) as pattern")
    )

    # Each segment is a gap plus the filled slots before it, so a gap ends at its segment's end offset.
    segments = bitmaps.selectExpr(
        *SERIES_KEY,
        "regexp_extract_all(trim(trailing '1' from pattern), '1*0+', 0) as pieces",
    )
    gaps = segments.selectExpr(
        "*", "posexplode(pieces) as (earlier, piece)"
    ).selectExpr(
        *SERIES_KEY,
        "length(array_join(slice(pieces, 1, earlier + 1), '')) as last_slot",
        "length(trim(leading '1' from piece)) as missing_slots",
    )
    return gaps.selectExpr(
        *SERIES_KEY,
        "last_slot - missing_slots + 1 as first_slot",
        "last_slot",
        "missing_slots",
    )


def interpolate_missing_hours(forecasts: DataFrame) -> DataFrame:
    """Estimate each missing hour of a typical day by linear interpolation between the nearest known hours.

    A typical day is cyclic, so hour 24 wraps around to hour 1. ``gap_hours`` is the number of consecutive missing
    hours and indicates how reliable the estimate is. Months with no known hours produce no estimates.
    """

    def load_at_offset_sql(offset: str) -> str:
        return f"loads[pmod(at + {offset}, {len(HOURS)})]"

    def nearest_known_offset_sql(direction: int) -> str:
        return f"filter(sequence({direction}, {direction * len(HOURS)}), step -> {load_at_offset_sql('step')} is not null)[0]"

    missing_hours = (
        build_typical_days(forecasts)
        .selectExpr("*", "posexplode(loads) as (at, mw)")
        .filter("mw is null")
    )
    with_offsets = missing_hours.selectExpr(
        "*",
        f"{nearest_known_offset_sql(-1)} as back",
        f"{nearest_known_offset_sql(1)} as ahead",
    )
    return with_offsets.selectExpr(
        *SERIES_KEY,
        "month",
        "bigint(at + 1) as hora",
        f"({load_at_offset_sql('back')} * ahead - {load_at_offset_sql('ahead')} * back) / (ahead - back) as estimated_mw",
        "ahead - back - 1 as gap_hours",
    )


def find_outliers(
    forecasts: DataFrame, threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return rows more than ``threshold`` median absolute deviations (MAD) from the median of their bus and hour.

    Each row includes its group's ``row_count``, ``median_mw`` and ``mad_mw``. Groups with a MAD of 0 have no
    outliers. Medians are used because the errors being detected, such as a tenfold value, would skew a mean.
    """
    with_stats = with_median_and_mad(
        filter_valid_hours(forecasts, "nombre_barra"),
        _BUS_HOUR_KEY,
        MEASURE_COLUMN,
        "median_mw",
        "mad_mw",
    )
    abs_deviation = F.abs(col(MEASURE_COLUMN) - col("median_mw"))
    return with_stats.filter(
        (col("mad_mw") > 0) & (abs_deviation > threshold * col("mad_mw"))
    )


def summarize_outliers(outliers: DataFrame) -> DataFrame:
    """Count the rows from :func:`find_outliers` below and above the median, per bus and hour."""
    return outliers.groupBy(*_BUS_HOUR_KEY, "row_count", "median_mw", "mad_mw").agg(
        count_if(col(MEASURE_COLUMN) < col("median_mw")).alias("low_rows"),
        count_if(col(MEASURE_COLUMN) > col("median_mw")).alias("high_rows"),
    )
