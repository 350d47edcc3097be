"""Stream the demand forecast files for the medium and high scenarios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from voltmart.functions.text import normalise_text
from voltmart.operators.columns import with_constant_columns
from voltmart.operators.joins import broadcast_if_small, lookup_join, apply_bloom_filter
from voltmart.parallel import run_concurrently
from voltmart.plans.demand.fact import PARTITION_BY, build_demand_fact
from voltmart.plans.demand.forecasts import (
    HIGH,
    HOURS,
    MEASURE_COLUMN,
    SCENARIO_SOURCES,
    union_scenarios,
    filter_valid_measures,
)
from voltmart.scratch import ScratchDir
from voltmart.sinks.tables import COMPRESSION
from voltmart.sources.extracts import SCHEMAS
from voltmart.storage import join_path
from voltmart.streaming.runs import (
    BatchStateStore,
    StreamConfig,
    get_batch_path,
    write_batch,
)

_SERIES_KEYS = ["vintage", "nombre_barra", "ano"]
_DAY_KEYS = [*_SERIES_KEYS, "month_name"]
_HOUR_KEYS = [*_DAY_KEYS, "hora"]


def _read_forecast_stream(
    spark: SparkSession, landings: Mapping[str, str], run: StreamConfig
) -> DataFrame:
    return union_scenarios(
        {table: run.read(spark, table, path) for table, path in landings.items()}
    )


def ingest_fact(
    spark: SparkSession, landings: Mapping[str, str], fact_path: str, run: StreamConfig
) -> StreamingQuery:
    """Append every forecast row to the partitioned fact table exactly once, without a shuffle or any state.

    ``landings`` maps ``demanda_medio`` and ``demanda_alto`` to their landing directories. Spark's file sink logs the
    files that it commits, and :func:`read_ingested_fact` reads only those.
    """
    writer = build_demand_fact(
        _read_forecast_stream(spark, landings, run)
    ).writeStream.format("parquet")
    return run.start(
        writer.partitionBy(*PARTITION_BY).options(
            path=fact_path, compression=COMPRESSION
        )
    )


def read_ingested_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """Read the committed fact rows with an explicit schema, so that ``yearParticion`` remains a string."""
    empty_sources = {
        table: spark.read.schema(SCHEMAS[table]).parquet()
        for table in SCENARIO_SOURCES.values()
    }
    return spark.read.schema(
        build_demand_fact(union_scenarios(empty_sources)).schema
    ).parquet(fact_path)


def alert_on_inversions(
    spark: SparkSession,
    landings: Mapping[str, str],
    state_folder: str,
    alerts_path: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Write one alert per inversion: a pair of readings for the same hour where the high scenario is below the medium.

    A matching reading can arrive arbitrarily late, so no watermark could bound the state of a stream-stream join.
    Instead, readings are stored as Parquet in ``state_folder``, along with an index of the series in each batch,
    partitioned by vintage and year. Each batch looks up only its own series. For those present in both scenarios, it
    rereads the batches that contain them, skipping the files of other vintages and years. Those series are shuffled
    as one row per day, from which the alerts are derived. Individual readings are fetched and joined only for inverted
    hours on days with duplicate hours.
    """
    valid_df = filter_valid_measures(
        _read_forecast_stream(spark, landings, run).withColumn(
            "month_name", normalise_text("tag_mes")
        ),
        *_HOUR_KEYS,
    )
    readings = valid_df.select(
        *_HOUR_KEYS,
        (col("escenario") == HIGH).alias("is_high"),
        col(MEASURE_COLUMN).alias("mw"),
    )

    series_index = BatchStateStore(
        join_path(state_folder, "series"), ["vintage", "ano"]
    )
    readings_path = join_path(state_folder, "readings")

    def read_batches(*batch_ids: int) -> DataFrame:
        reader = spark.read.schema(f"{readings.schema.toDDL()}, batch bigint").option(
            "basePath", readings_path
        )
        return reader.parquet(
            *(get_batch_path(readings_path, batch_id) for batch_id in batch_ids)
        )

    def read_batches_for_series(series_df: DataFrame) -> DataFrame:
        """Read the batches, vintages and years of these series. Literal filters skip Parquet files; a join would not."""
        filters = series_df.agg(
            *(collect_set(name).alias(name) for name in ("batch", "vintage", "ano"))
        ).first()
        return read_batches(*filters.batch).filter(
            col("vintage").isin(filters.vintage) & col("ano").isin(filters.ano)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(
            get_batch_path(readings_path, batch_id)
        )
        with ScratchDir(spark, "inversions") as scratch:
            batch_series = broadcast_if_small(
                read_batches(batch_id).select(*_SERIES_KEYS, "is_high").distinct(),
                scratch=scratch,
            )
            prior_series = series_index.recall(batch_series, batch_id)
            candidate_series, _ = run_concurrently(
                spark,
                lambda: scratch.store(
                    _series_to_compare(
                        _get_series_history(batch_series, prior_series, batch_id)
                    )
                ),
                lambda: series_index.remember(batch_series, batch_id),
            )
            stored_readings = read_batches_for_series(candidate_series)
            # Bloom filter false positives can't trigger alerts: they lack a scenario or have no row in this batch.
            candidate_readings = apply_bloom_filter(
                stored_readings, candidate_series, _SERIES_KEYS
            )
            inverted_hours = broadcast_if_small(
                _inverted_hours(candidate_readings, batch_id), scratch=scratch
            )
            inverted_readings = scratch.store(
                _get_inverted_readings(
                    stored_readings, inverted_hours.filter("day_has_repeats")
                )
            )
            alerts = _build_alerts_for_days_without_duplicates(
                inverted_hours
            ).unionByName(_new_inversions(inverted_readings, batch_id))
            write_batch(alerts, alerts_path, batch_id)

    return run.for_each_batch(readings, process_batch)


def _get_series_history(
    batch_series: DataFrame, prior_series: DataFrame, batch_id: int
) -> DataFrame:
    """Return the prior and current index rows for the series in this batch."""
    return lookup_join(
        prior_series, batch_series.select(*_SERIES_KEYS), _SERIES_KEYS, "semi"
    ).unionByName(with_constant_columns(batch_series, batch=batch_id))


def _series_to_compare(history: DataFrame) -> DataFrame:
    """Return the series present in both scenarios, with the ID of every batch that contains them."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    has_both_scenarios = F.min("is_high").over(series_window) != F.max("is_high").over(
        series_window
    )
    return (
        history.withColumn("has_both", has_both_scenarios)
        .filter("has_both")
        .select(*_SERIES_KEYS, "batch")
    )


def _aggregate_daily_extremes(readings: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate to one row per day, with arrays of each hour's minimum high and maximum medium reading.

    The arrays are indexed by offset from ``first_hour``, and ``arrived`` is a bitmask of the hours in this batch.
    A day's hours are stored together, so partial aggregation cuts the row count about 24-fold before the shuffle. An
    out-of-range hour gets its own row.
    """

    def aggregate_by_hour(agg_function: str, scenario_filter: str) -> Column:
        hourly_aggs = (
            f"{agg_function}(mw) filter (where place = {offset} and {scenario_filter})"
            for offset in range(len(HOURS))
        )
        return expr(f"array({', '.join(hourly_aggs)})")

    first_hour = when(col("hora").between(HOURS[0], HOURS[-1]), HOURS[0]).otherwise(
        col("hora")
    )
    indexed = readings.withColumn("first_hour", first_hour).withColumn(
        "place", expr("int(hora - first_hour)")
    )
    return indexed.groupBy(*_DAY_KEYS, "first_hour").agg(
        aggregate_by_hour("min", "is_high").alias("highs"),
        aggregate_by_hour("max", "not is_high").alias("mediums"),
        expr(f"bit_or(if(batch = {batch_id}, shiftleft(1, place), 0)) as arrived"),
        count("*").alias("reading_count"),
    )


def _inverted_hours(readings: DataFrame, batch_id: int) -> DataFrame:
    """Return the hours in this batch that have an inversion, comparing min and max values instead of joining readings."""
    is_inverted = "bit_get(arrived, place) = 1 and highs[place] < mediums[place]"
    inverted_offsets = expr(
        f"filter(sequence(0, {len(HOURS) - 1}), place -> {is_inverted})"
    )
    has_duplicates = col("reading_count") > size(
        array_compact(concat("highs", "mediums"))
    )
    daily_extremes = _aggregate_daily_extremes(readings, batch_id).withColumn(
        "day_has_repeats", has_duplicates
    )
    return daily_extremes.withColumn("place", explode(inverted_offsets)).selectExpr(
        *_DAY_KEYS,
        "first_hour + place as hora",
        "highs[place] as lowest_high",
        "mediums[place] as highest_medium",
        "day_has_repeats",
    )


def _build_alerts_for_days_without_duplicates(inverted_hours: DataFrame) -> DataFrame:
    """Build the alerts for days without duplicate hours.

    On those days, an hour's min and max values are its only two readings, and at least one of them is new.
    """
    # Adding zero normalises -0.0 to 0.0, matching what groupBy does for days with duplicates.
    measures = ("highest_medium + 0 as medio_mw", "lowest_high + 0 as alto_mw")
    return inverted_hours.filter("not day_has_repeats").selectExpr(
        *_HOUR_KEYS, *measures
    )


def _get_inverted_readings(readings: DataFrame, inverted_hours: DataFrame) -> DataFrame:
    """Return the distinct readings that are part of an inversion, with the first batch containing each as ``since``."""
    is_inverted = expr("if(is_high, mw < highest_medium, mw > lowest_high)")
    inverted_readings = lookup_join(
        apply_bloom_filter(readings, inverted_hours, _HOUR_KEYS),
        inverted_hours,
        _HOUR_KEYS,
        "semi",
        where=is_inverted,
    )
    return inverted_readings.groupBy(*_HOUR_KEYS, "is_high", "mw").agg(
        F.min("batch").alias("since")
    )


def _new_inversions(involved: DataFrame, batch_id: int) -> DataFrame:
    medium_df = involved.filter("not is_high").selectExpr(
        *_HOUR_KEYS, "mw as medio_mw", "since as medio_since"
    )
    high_df = involved.filter("is_high").selectExpr(
        *_HOUR_KEYS, "mw as alto_mw", "since as alto_since"
    )
    is_new = expr(
        f"alto_mw < medio_mw and greatest(medio_since, alto_since) = {batch_id}"
    )
    return lookup_join(medium_df, high_df, _HOUR_KEYS, "inner", where=is_new).select(
        *_HOUR_KEYS, "medio_mw", "alto_mw"
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(alerts_path).drop("batch")
