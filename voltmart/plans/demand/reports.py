"""Planning reports over the forecasts of both scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    lag,
    percentile_approx,
)

from voltmart.functions.dates import MONTHS, days_in_month
from voltmart.functions.numbers import ratio_if_positive, round_to_thousandths
from voltmart.operators.ranks import values_at_ranks
from voltmart.operators.reshape import union_by_name
from voltmart.plans.demand.forecasts import (
    HIGH,
    HOURS,
    MEASURE_COLUMN,
    MEDIUM,
    SERIES_KEY,
    filter_valid_measures,
    build_typical_days,
)

DURATION_PERCENTS = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def regional_rollup(forecasts: DataFrame) -> DataFrame:
    """Compute totals per bus (level 3), projection bus (2), region (1) and system (0) for each forecast year.

    The levels are rolled up from the bus totals, so the hourly rows are aggregated only once.
    """
    year_keys = ["escenario", "vintage", "ano"]
    hierarchy = ["reg_num", "barra_proyeccion", "nombre_barra"]
    bus_totals = (
        filter_valid_measures(forecasts)
        .groupBy(*year_keys, *hierarchy)
        .agg(
            count("*").alias("row_count"),
            F.sum(MEASURE_COLUMN).alias("total"),
            F.max(MEASURE_COLUMN).alias("max_mw"),
        )
    )
    grouping_sets = [
        year_keys + hierarchy[:depth] for depth in range(len(hierarchy) + 1)
    ]
    totals = (
        bus_totals.withColumn("bus", col("nombre_barra"))
        .groupingSets(grouping_sets, *year_keys, *hierarchy)
        .agg(
            (len(hierarchy) - bit_count(grouping_id())).alias("level"),
            F.sum("row_count").alias("row_count"),
            count_distinct("bus").alias("buses"),
            F.sum("total").alias("total"),
            F.max("max_mw").alias("max_mw"),
        )
    )
    return totals.select(
        *year_keys, "level", *hierarchy, "row_count", "buses", "total", "max_mw"
    )


def scenario_gap(forecasts: DataFrame) -> DataFrame:
    """Compare the high and medium scenarios hour by hour, per vintage, bus and year.

    Both scenarios are pivoted in a single aggregation, which avoids a full outer join.
    """
    group_keys = ["vintage", "nombre_barra", "ano"]
    scenario_filters = {
        "medio": f"escenario = '{MEDIUM}'",
        "alto": f"escenario = '{HIGH}'",
    }
    hourly_loads = build_typical_days(
        forecasts, group_keys, scenario_filters
    ).selectExpr(*group_keys, "inline(arrays_zip(medio, alto))")
    return (
        hourly_loads.withColumn("gap", expr("alto - medio"))
        .groupBy(*group_keys)
        .agg(
            expr("count(gap) as paired"),
            expr("count(medio) - count(gap) as only_medio"),
            expr("count(alto) - count(gap) as only_alto"),
            expr("count_if(gap < 0) as inverted"),
            expr("avg(abs(gap)) as mean_abs_gap"),
            expr("max(gap) as max_gap"),
        )
    )


def compare_vintages(forecasts: DataFrame) -> DataFrame:
    """Compare each vintage's mean load with that of the previous vintage covering the same bus and year."""
    group_keys = ["escenario", "nombre_barra", "ano"]
    vintage_means = (
        filter_valid_measures(forecasts, *group_keys)
        .groupBy(*group_keys, "vintage")
        .agg(avg(MEASURE_COLUMN).alias("mean_mw"))
    )
    series_window = Window.partitionBy(*group_keys).orderBy("vintage")
    return (
        vintage_means.withColumn("previous_vintage", lag("vintage").over(series_window))
        .withColumn("previous_mean_mw", lag("mean_mw").over(series_window))
        .withColumn("ratio", ratio_if_positive("mean_mw", "previous_mean_mw"))
    )


def coincident_peak(forecasts: DataFrame) -> DataFrame:
    """Find each projection bus's annual peak, its month and hour, and its ratio to the sum of individual bus peaks.

    The coincident and individual peaks derive from the same typical days, so Spark reuses one scan and shuffle.
    """
    group_keys = ["escenario", "vintage", "barra_proyeccion", "ano"]
    typical_days = build_typical_days(forecasts, [*group_keys, "nombre_barra"])
    bus_peaks = typical_days.groupBy(*group_keys, "nombre_barra").agg(
        expr("max(array_max(loads)) as own_peak")
    )
    hourly_sums_sql = ", ".join(f"sum(loads[{hour - 1}])" for hour in HOURS)
    coincident_loads_sql = f"transform(array({hourly_sums_sql}), mw -> {round_to_thousandths('mw')}) as joint"
    monthly_peaks = (
        typical_days.groupBy(*group_keys, "month")
        .agg(expr(coincident_loads_sql))
        .selectExpr(*group_keys, f"{_daily_peak_sql('joint')} as peak")
    )

    annual_peaks = (
        union_by_name([bus_peaks, monthly_peaks])
        .groupBy(*group_keys)
        .agg(expr("max(peak) as peak"), expr("sum(own_peak) as bus_peaks_mw"))
    )
    peaks = annual_peaks.selectExpr(
        *group_keys,
        "peak.value as peak_mw",
        "-peak.month as peak_month",
        "-peak.hour as peak_hour",
        "bus_peaks_mw",
    )
    return peaks.withColumn("coincidence", ratio_if_positive("peak_mw", "bus_peaks_mw"))


def pivot_monthly_loads(forecasts: DataFrame) -> DataFrame:
    """Pivot to one row per series, with a mean-load column per month and a count of non-null hourly ``slots``."""
    hourly_loads = build_typical_days(forecasts).selectExpr(
        *SERIES_KEY, "month", "explode(loads) as load"
    )
    mean_exprs = (
        expr(f"avg(if(month = {month_num}, load, null)) as {month_name}")
        for month_num, month_name in enumerate(MONTHS, 1)
    )
    return hourly_loads.groupBy(*SERIES_KEY).agg(
        count("load").alias("slots"), *mean_exprs
    )


def compute_annual_energy(forecasts: DataFrame) -> DataFrame:
    """Compute each series' energy, peak load and load factor over the ``months`` that have data.

    Monthly energy is the typical day's mean load times the hours in the month, so missing hours don't count as zero.
    """
    hourly_loads = build_typical_days(forecasts).selectExpr(
        *SERIES_KEY, "month", "explode(loads) as mw"
    )
    monthly_stats = hourly_loads.groupBy(*SERIES_KEY, "month").agg(
        expr("avg(mw) as mean_mw"), expr("max(mw) as peak_mw")
    )
    annual_stats = (
        monthly_stats.withColumn("hours", days_in_month("ano", "month") * len(HOURS))
        .groupBy(*SERIES_KEY)
        .agg(
            expr("int(count(*)) as months"),
            expr("sum(mean_mw * hours) / 1000 as energy_gwh"),
            expr("sum(mean_mw * hours) / sum(hours) as mean_mw"),
            expr("max(peak_mw) as peak_mw"),
        )
    )
    return annual_stats.withColumn(
        "load_factor", ratio_if_positive("mean_mw", "peak_mw")
    )


def hourly_ramps(forecasts: DataFrame) -> DataFrame:
    """Find each series' steepest ramp-up and ramp-down between consecutive hours of a typical day."""
    ramps_sql = f"zip_with(loads, array_prepend(loads, null), (mw, before) -> {round_to_thousandths('mw - before')})"
    daily_ramps = build_typical_days(forecasts).selectExpr(
        *SERIES_KEY, "month", f"{ramps_sql} as ramps"
    )
    ramp_stats = daily_ramps.groupBy(*SERIES_KEY).agg(
        expr("sum(array_size(array_compact(ramps))) as ramps"),
        expr(f"max({_daily_peak_sql('ramps')}) as peak"),
        expr("min(array_min(ramps)) as min_ramp"),
    )
    return ramp_stats.filter("ramps > 0").selectExpr(
        *SERIES_KEY,
        "ramps",
        "peak.value as max_ramp",
        "min_ramp",
        "-peak.month as max_month",
        "-peak.hour as max_hour",
    )


def _daily_peak_sql(array_column: str) -> str:
    """Build SQL for the peak of a 24-hour array. Month and hour are negated, so ``max`` picks the earliest on a tie."""
    return f"struct(array_max({array_column}) as value, -month as month, -int(array_position({array_column}, array_max({array_column}))) as hour)"


def compute_duration_curve(
    forecasts: DataFrame, percents: Sequence[int] = DURATION_PERCENTS
) -> DataFrame:
    """Compute the exact load that is met or exceeded in ``pct`` percent of each projection bus's bus-hours."""
    group_keys = ["escenario", "vintage", "barra_proyeccion"]
    rank_exprs = {
        pct: f"row_count + 1 - greatest(1, (row_count * {pct} + 99) div 100)"
        for pct in percents
    }
    curve_points = values_at_ranks(
        filter_valid_measures(forecasts, "barra_proyeccion"),
        group_keys,
        MEASURE_COLUMN,
        rank_exprs,
    )
    return curve_points.toDF(*group_keys, "pct", "row_count", "load_mw")


def estimate_regional_quantiles(forecasts: DataFrame) -> DataFrame:
    """Estimate each region's p50, p95 and p99 load using mergeable, bounded-size quantile sketches."""
    group_keys = ["escenario", "vintage", "reg_num"]
    estimates = (
        filter_valid_measures(forecasts)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(
                MEASURE_COLUMN, [0.5, 0.95, 0.99], QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    return estimates.selectExpr(
        *group_keys, "row_count", "at[0] as p50", "at[1] as p95", "at[2] as p99"
    )
