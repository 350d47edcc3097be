"""Streaming job tests. Each job restarts for every delivery, then replays its last batch to simulate crash recovery."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_extract_df,
    make_df,
    to_tuples,
)
from voltmart.plans.demand.forecasts import (
    HIGH,
    MEASURE_COLUMN,
    MEDIUM,
    SCENARIO_SOURCES,
)
from voltmart.plans.fuel.dimensions import FACILITIES
from voltmart.plans.fuel.job import FuelTargets
from voltmart.sinks.tables import write_table
from voltmart.sources.extracts import SCHEMAS
from voltmart.streaming import demand, facilities, sheets, stocks
from voltmart.streaming.runs import StreamConfig, finish

NOON = datetime(2024, 3, 1, 12)


class StreamHarness:
    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.run = StreamConfig(str(base_dir / "checkpoint"))

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def landing(self, table: str) -> str:
        (self.folder / table).mkdir(exist_ok=True)
        return self.path(table)

    def play(self, start_stream, *deliveries: dict[str, list[dict]]) -> None:
        for index, delivery in enumerate(deliveries):
            for table, rows in delivery.items():
                pq.write_table(
                    make_extract_df(self.spark, table, rows).toArrow(),
                    f"{self.landing(table)}/{index}.parquet",
                )
            finish(start_stream(self.run))
        self.lose_last_commit()
        finish(start_stream(self.run))

    def lose_last_commit(self) -> None:
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def load(mw, **overrides):
    return {
        "vintage": 2023,
        "nombre_barra": "B",
        "ano": 2030,
        "tag_mes": "Enero",
        "hora": 1,
        MEASURE_COLUMN: mw,
    } | overrides


def test_forecast_rows_are_ingested_exactly_once(spark, feed):
    landing_dirs = {table: feed.landing(table) for table in SCENARIO_SOURCES.values()}
    feed.play(
        lambda config: demand.ingest_fact(
            spark, landing_dirs, feed.path("fact"), config
        ),
        {"demanda_medio": [load(1.0), load(1.0)]},
        {
            "demanda_medio": [load(1.0)],
            "demanda_alto": [load(None, vintage=2021, ano=None, nota="n")],
        },
    )
    fact_df = demand.read_ingested_fact(spark, feed.path("fact"))
    expected = [("2023", 2030, 2024, MEDIUM, None)] * 3 + [
        ("2021", None, 2022, HIGH, "n")
    ]
    assert_rows_equal(
        fact_df.select("yearParticion", "year", "fecha_carga", "escenario", "nota"),
        expected,
    )


def test_inversion_alerts_once_regardless_of_arrival_order(spark, feed):
    landing_dirs = {table: feed.landing(table) for table in SCENARIO_SOURCES.values()}
    feed.play(
        lambda config: demand.alert_on_inversions(
            spark, landing_dirs, feed.path("readings"), feed.path("alerts"), config
        ),
        {
            "demanda_medio": [load(10.0), load(9.0, hora=None)],
            "demanda_alto": [load(1.0, hora=2), load(1.0, hora=None)],
        },
        {
            "demanda_alto": [
                load(8.0, tag_mes=" ENERO"),
                load(10.0),
                load(float("-inf")),
                load(1.0, vintage=2022),
            ]
        },
        {
            "demanda_medio": [
                load(10.0),
                load(9.0),
                load(2.0, hora=2),
                load(float("nan")),
            ],
            "demanda_alto": [load(8.0)],
        },
    )
    expected = [(1, 10.0, 8.0), (1, 9.0, 8.0), (2, 2.0, 1.0)]
    assert_rows_equal(
        demand.read_alerts(spark, feed.path("alerts")),
        [(2023, "B", 2030, "enero", *alert) for alert in expected],
    )


def test_batch_reads_history_only_for_its_own_series(spark, feed, monkeypatch):
    landing_dirs = {table: feed.landing(table) for table in SCENARIO_SOURCES.values()}
    history_reads = []
    series_to_compare = demand._series_to_compare

    def capture_history(history_df):
        history_reads.append(
            (
                sorted(to_tuples(history_df.select("nombre_barra", "ano", "batch"))),
                history_df.inputFiles(),
            )
        )
        return series_to_compare(history_df)

    monkeypatch.setattr(demand, "_series_to_compare", capture_history)
    feed.play(
        lambda config: demand.alert_on_inversions(
            spark, landing_dirs, feed.path("readings"), feed.path("alerts"), config
        ),
        {"demanda_medio": [load(5.0), load(5.0, nombre_barra="C")]},
        {"demanda_medio": [load(5.0, ano=2031)]},
        {"demanda_alto": [load(4.0)]},
    )
    rows, files = history_reads[-1]
    assert rows == [("B", 2030, 0), ("B", 2030, 2)] and not any(
        "ano=2031" in file for file in files
    )
    assert demand.read_alerts(spark, feed.path("alerts")).count() == 1


def test_vintage_and_year_filters_are_pushed_down_to_readings_scan(
    spark, feed, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    landing_dirs = {table: feed.landing(table) for table in SCENARIO_SOURCES.values()}
    plans = []
    inverted_hours = demand._inverted_hours

    def capture_plan(readings_df, batch_id):
        plans.append(get_executed_plan(readings_df))
        return inverted_hours(readings_df, batch_id)

    monkeypatch.setattr(demand, "_inverted_hours", capture_plan)
    feed.play(
        lambda config: demand.alert_on_inversions(
            spark, landing_dirs, feed.path("readings"), feed.path("alerts"), config
        ),
        {
            "demanda_medio": [load(5.0)],
            "demanda_alto": [load(1.0, ano=2031), load(1.0, vintage=2022)],
        },
        {"demanda_alto": [load(4.0), load(1.0, ano=2032)]},
    )
    (scan,) = (
        line
        for line in plans[-1].splitlines()
        if "FileScan" in line and "mw:double" in line
    )
    assert "EqualTo(vintage,2023)" in scan and "EqualTo(ano,2030)" in scan
    assert_rows_equal(
        demand.read_alerts(spark, feed.path("alerts")),
        [(2023, "B", 2030, "enero", 1, 5.0, 4.0)],
    )


def test_scenarios_match_on_any_non_null_vintage_and_year(spark, feed):
    landing_dirs = {table: feed.landing(table) for table in SCENARIO_SOURCES.values()}
    vintage_years = [
        (2020 + year % 2, year) for year in (-1, 0, *range(2030, 2042), 2**40)
    ]
    keys = [
        {"vintage": vintage, "ano": year}
        for vintage, year in (*vintage_years, (None, 2030), (2020, None))
    ]
    feed.play(
        lambda config: demand.alert_on_inversions(
            spark, landing_dirs, feed.path("readings"), feed.path("alerts"), config
        ),
        {
            "demanda_medio": [load(5.0, **key) for key in keys] * 2,
            "demanda_alto": [load(1.0, vintage=2021)],
        },
        {"demanda_alto": [load(4.0, **key) for key in keys]},
    )
    expected = [
        (vintage, "B", year, "enero", 1, 5.0, 4.0) for vintage, year in vintage_years
    ]
    assert_rows_equal(demand.read_alerts(spark, feed.path("alerts")), expected)


def test_individual_readings_are_paired_only_on_days_with_duplicate_hours(
    spark, feed, monkeypatch
):
    landing_dirs = {table: feed.landing(table) for table in SCENARIO_SOURCES.values()}
    paired_buses = set()
    new_inversions = demand._new_inversions

    def capture_buses(readings_df, batch_id):
        paired_buses.update(row.nombre_barra for row in readings_df.collect())
        return new_inversions(readings_df, batch_id)

    monkeypatch.setattr(demand, "_new_inversions", capture_buses)
    buses = ("once", "resent", "revised", "extended", None)
    medium_rows, high_rows = (
        [load(mw, nombre_barra=bus) for bus in buses] for mw in (5.0, 4.0)
    )
    feed.play(
        lambda config: demand.alert_on_inversions(
            spark, landing_dirs, feed.path("readings"), feed.path("alerts"), config
        ),
        {
            "demanda_medio": [
                *medium_rows,
                load(1.0, nombre_barra="extended", hora=99),
            ],
            "demanda_alto": high_rows,
        },
        {
            "demanda_medio": [
                load(5.0, nombre_barra="resent"),
                load(6.0, nombre_barra="revised"),
            ],
            "demanda_alto": [
                load(-0.0, nombre_barra="extended", hora=99),
                load(9.0, nombre_barra="extended", hora=2),
            ],
        },
    )
    assert paired_buses == {"resent", "revised"}
    alerts_df = demand.read_alerts(spark, feed.path("alerts"))
    second_batch_alerts = [("revised", 1, 6.0, "4.0"), ("extended", 99, 1.0, "0.0")]
    expected = [*((bus, 1, 5.0, "4.0") for bus in buses if bus), *second_batch_alerts]
    assert_rows_equal(
        alerts_df.selectExpr("nombre_barra", "hora", "medio_mw", "string(alto_mw)"),
        expected,
    )


def test_readings_are_compared_as_one_row_per_day(spark):
    hours = [*range(1, 25), 0, 25, -(2**63), 2**63 - 1]
    medium_rows = [
        (2023, "B", 2030, "enero", hour, False, mw, 0)
        for hour in hours
        for mw in (4.0, 5.0)
    ]
    high_rows = [
        (
            2023,
            "B",
            2030,
            "enero",
            hour,
            True,
            5.0 if hour == 2 else 3.0,
            int(hour != 3),
        )
        for hour in hours
    ]
    key_schema = (
        "vintage int, nombre_barra string, ano bigint, month_name string, hora bigint"
    )
    readings_df = make_df(
        spark,
        f"{key_schema}, is_high boolean, mw double, batch bigint",
        medium_rows + high_rows,
    )
    assert demand._aggregate_daily_extremes(readings_df, 1).count() == 5
    inverted_hours_df = demand._inverted_hours(readings_df, 1).select(
        "hora", "lowest_high", "highest_medium"
    )
    assert_rows_equal(
        inverted_hours_df, [(hour, 3.0, 5.0) for hour in hours if hour not in (2, 3)]
    )


def test_readings_are_prefiltered_before_shuffle_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_exprs = [
        "2023 as vintage",
        "string(id) as nombre_barra",
        "2030L as ano",
        "'enero' as month_name",
        "1L as hora",
    ]
    readings_df = spark.range(1000).selectExpr(
        *key_exprs, "true as is_high", "1.0d as mw", "0L as batch"
    )
    inverted_hours_df = spark.range(10).selectExpr(
        *key_exprs, "1.0d as lowest_high", "2.0d as highest_medium"
    )
    inverted_readings_df = demand._get_inverted_readings(readings_df, inverted_hours_df)
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(inverted_readings_df).partition("SortMergeJoin")[2]
    )
    assert inverted_readings_df.count() == 10


def make_entry(row_pos, offset_minutes, value="v", sheet=1, field=1):
    recorded_at = (
        None if offset_minutes is None else NOON + timedelta(minutes=offset_minutes)
    )
    return {
        "row_pos": row_pos,
        "id_ftaplicada": sheet,
        "id_fte_dato": field,
        "fta_datovalortexto": value,
        "fecha_registro": recorded_at,
    }


def test_first_and_latest_attributes_are_independent_of_arrival_order(spark, feed):
    sources = {
        "ft_aplicadas": make_df(
            spark, SCHEMAS["ft_aplicadas"], [(1, 11), (1, 12), (2, 10), (3, 13)]
        ),
        "instalaciones": make_df(
            spark,
            SCHEMAS["instalaciones"],
            [(10, 7, 3), (11, 7, 3), (12, 7, 3), (13, 7, 4)],
        ),
        "ft_estandar_datos": make_df(
            spark, "id_fte_dato bigint, id_datotecnico bigint", [(1, 1), (1, 1), (2, 2)]
        ),
        "datos_tecnicos": make_df(
            spark, "id_datotecnico bigint, id_concepto bigint", [(1, 311), (2, 999)]
        ),
    }
    feed.play(
        lambda config: sheets.track_attributes(
            spark,
            feed.landing("ft_aplicada_datos"),
            sources,
            feed.path("table"),
            config,
        ),
        {
            "ft_aplicada_datos": [
                make_entry(1, 0, "early"),
                make_entry(2, 50, None),
                make_entry(3, 99, sheet=3),
                make_entry(4, 99, field=2),
            ]
        },
        {
            "ft_aplicada_datos": [
                make_entry(5, None, "first", sheet=2),
                make_entry(6, -90_000, "stale"),
            ]
        },
    )
    assert_rows_equal(
        sheets.read_attributes(spark, feed.path("table")), [(7, 311, 4, "first", None)]
    )


def test_late_entry_merges_two_sessions(spark, feed):
    feed.play(
        lambda config: sheets.track_edit_sessions(
            spark, feed.landing("ft_aplicada_datos"), feed.path("table"), config
        ),
        {
            "ft_aplicada_datos": [
                make_entry(1, 0),
                make_entry(2, 60, None),
                make_entry(3, 91),
                make_entry(4, None),
                make_entry(5, 0, sheet=None),
            ]
        },
        {
            "ft_aplicada_datos": [
                make_entry(6, 30),
                make_entry(7, 30),
                make_entry(8, 30, sheet=2**20),
            ]
        },
    )
    expected = [(1, 0, 60, 4, 1), (1, 91, 91, 1, 0), (2**20, 30, 30, 1, 0)]
    assert_rows_equal(
        sheets.read_edit_sessions(spark, feed.path("table")),
        [
            (
                sheet,
                NOON + timedelta(minutes=start),
                NOON + timedelta(minutes=end),
                *counts,
            )
            for sheet, start, end, *counts in expected
        ],
    )


def test_session_extends_into_next_month_without_rewriting_older_months(spark, feed):
    def start_stream(config):
        return sheets.track_edit_sessions(
            spark, feed.landing("ft_aplicada_datos"), feed.path("table"), config
        )

    midnight, last_year = -12 * 60, -600_000
    feed.play(
        start_stream,
        {"ft_aplicada_datos": [make_entry(1, last_year), make_entry(2, midnight - 20)]},
        {"ft_aplicada_datos": [make_entry(3, None)]},
        {"ft_aplicada_datos": [make_entry(4, midnight + 10)]},
        {"ft_aplicada_datos": [make_entry(5, midnight - 50)]},
    )
    expected = [(last_year, last_year, 1), (midnight - 50, midnight + 10, 3)]
    assert_rows_equal(
        sheets.read_edit_sessions(spark, feed.path("table")),
        [
            (
                1,
                NOON + timedelta(minutes=start),
                NOON + timedelta(minutes=end),
                count,
                0,
            )
            for start, end, count in expected
        ],
    )
    assert len(list(Path(feed.path("table")).glob(f"data/*/bucket={2023 * 12}"))) == 1


def test_late_entry_merges_into_long_session_without_rewriting_later_months(
    spark, feed
):
    def start_stream(config):
        landing_dir = feed.landing("ft_aplicada_datos")
        return sheets.track_edit_sessions(
            spark, landing_dir, feed.path("table"), config, gap=timedelta(days=2)
        )

    minutes_per_day = 24 * 60
    long_session_entries = [make_entry(i, -i * minutes_per_day) for i in range(200)]
    feed.play(
        start_stream,
        {
            "ft_aplicada_datos": [
                *long_session_entries,
                make_entry(200, 10 * minutes_per_day, sheet=2),
            ]
        },
        {
            "ft_aplicada_datos": [
                make_entry(201, -190 * minutes_per_day),
                make_entry(202, -190 * minutes_per_day, sheet=2),
            ]
        },
    )
    sessions_df = sheets.read_edit_sessions(spark, feed.path("table"))
    assert_rows_equal(
        sessions_df.select("id_ftaplicada", "entries"), [(1, 201), (2, 1), (2, 1)]
    )
    assert (
        len(list(Path(feed.path("table")).glob(f"data/*/bucket={2024 * 12 + 2}"))) == 1
    )


def test_missing_facilities_are_inserted_into_each_target(
    spark, feed, database, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)
    read_stored = facilities._stored

    def count_scans(batches):
        for batch in batches:
            scan_count.add(batch["nombre_central"].to_pylist().count("a"))
            yield batch

    def read_with_scan_count(df, target):
        return read_stored(df, target).mapInArrow(count_scans, df.schema)

    monkeypatch.setattr(facilities, "_stored", read_with_scan_count)

    def make_record(facility_id, name, dataset="power_stations"):
        return {"row_pos": 0, "dataset": dataset, "id": facility_id, "name": name}

    targets = FuelTargets.under(feed.path("tables"), database, f"{database}_staging")
    write_table(
        make_df(spark, "id_central int, nombre_central string", [(1, "a")]),
        targets.tables[FACILITIES].primary,
    )
    feed.play(
        lambda config: facilities.ingest_facilities(
            spark, feed.landing("fuel_registry"), targets, config
        ),
        {
            "fuel_registry": [
                make_record(1, "a"),
                make_record(2, None),
                make_record(2**31, "wide"),
                make_record(3, "c", "coordinated"),
            ]
        },
        {
            "fuel_registry": [
                make_record(2, None, "gnl_terminals"),
                make_record(1, "A"),
                make_record(None, "none"),
            ]
        },
    )
    for target in targets.tables[FACILITIES]:
        assert_rows_equal(target.read(spark), [(1, "a"), (1, "A"), (2, None)])
    # All three batches scan the primary table once. The first creates the staging table, so only the last two scan it.
    assert scan_count.value == 5
    assert_rows_equal(targets.audit.read(spark).select("row_count"), [(2,), (3,)])
    assert_rows_equal(
        spark.read.parquet(f"{targets.rejects}/{FACILITIES}_stream").select("reason"),
        [("overflow",), ("null_id",)],
    )


def make_declaration(
    declaration_id, offset_hours, quantity=None, fuel=1, declared_at=NOON
):
    timestamps = {
        "declared_at": declared_at,
        "received_at": NOON + timedelta(hours=offset_hours),
    }
    return {
        "id": declaration_id,
        "fuels_type_id": fuel,
        "quantity": quantity and Decimal(quantity),
    } | timestamps


def make_daily_totals_runner(feed):
    landing_dir = feed.landing("declarations_stocks")
    return lambda config: stocks.track_daily_totals(
        feed.spark, landing_dir, feed.path("totals"), feed.path("late"), config
    )


def test_declarations_are_deduplicated_and_late_arrivals_stored_separately(spark, feed):
    first_batch = [
        make_declaration(1, 1, 5),
        make_declaration(1, 1, 5),
        make_declaration(2, 2, fuel=None),
        make_declaration(3, 72, 7),
    ]
    second_batch = [
        make_declaration(3, 72, 7),
        make_declaration(4, 72.001, 100),
        make_declaration(5, 80, 100, declared_at=None),
    ]
    third_batch = [make_declaration(6, 900, 100), make_declaration(6, 900, 100)]
    feed.play(
        make_daily_totals_runner(feed),
        *(
            {"declarations_stocks": rows}
            for rows in (first_batch, second_batch, third_batch)
        ),
    )
    expected = [
        (date(2024, 3, 1), 1, 2, Decimal(12), 2),
        (date(2024, 3, 1), None, 1, None, 0),
    ]
    assert_rows_equal(stocks.read_daily_totals(spark, feed.path("totals")), expected)
    assert_rows_equal(spark.read.parquet(feed.path("late")).select("id"), [(4,), (6,)])


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    duplicates_df = make_extract_df(
        spark, "declarations_stocks", [make_declaration(1, 1, 5)] * 1000
    )
    deduplicated_df = stocks._deduplicate_batch(duplicates_df, duplicates_df.limit(0))
    _, pre_shuffle_plan = get_executed_plan(deduplicated_df).split("Exchange")
    assert "HashAggregate" in pre_shuffle_plan and deduplicated_df.count() == 1


def test_daily_totals_include_pre_epoch_declarations(spark, feed):
    timestamps = [datetime(1900, 1, 1), datetime(1970, 1, 1)]
    feed.play(
        make_daily_totals_runner(feed),
        *(
            {"declarations_stocks": [{"declared_at": ts, "received_at": ts}]}
            for ts in timestamps
        ),
    )
    assert_rows_equal(
        stocks.read_daily_totals(spark, feed.path("totals")),
        [(ts.date(), None, 1, None, 0) for ts in timestamps],
    )


def test_future_timestamps_and_files_30_days_late_do_not_drop_rows(spark, feed):
    month_ago = NOON - timedelta(days=30)
    deliveries = [
        [make_declaration(1, 1, 5), make_declaration(2, 20 * 24, 100)],
        [make_declaration(3, 2, 7), make_declaration(4, 3, 1)],
        [
            make_declaration(5, -30 * 24, 9, declared_at=month_ago),
            make_declaration(1, 1, 5),
        ],
    ]
    feed.play(
        make_daily_totals_runner(feed),
        *({"declarations_stocks": rows} for rows in deliveries),
    )
    expected = [
        (NOON.date(), 1, 3, Decimal(13), 1),
        (month_ago.date(), 1, 1, Decimal(9), 0),
    ]
    assert_rows_equal(stocks.read_daily_totals(spark, feed.path("totals")), expected)
