from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_rows_equal,
    data_dir,
    make_extract_df,
    make_df,
    list_parquet_files,
    to_tuples,
)
from voltmart.operators.columns import with_constant_columns
from voltmart.plans.demand import buses, models, quality, queries, reports
from voltmart.plans.demand.current import CurrentForecast
from voltmart.plans.demand.fact import (
    PARTITION_BY,
    backfill,
    compact_fact,
    build_demand_fact,
    run_demand_job,
)
from voltmart.plans.demand.forecasts import (
    HIGH,
    HOURS,
    MEASURE_COLUMN,
    MEDIUM,
    union_scenarios,
    filter_valid_measures,
)
from voltmart.scratch import ScratchDir
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.tables import write_table
from voltmart.sources.extracts import Extracts
from voltmart.sources.parameters import JobRecord

VALID_ROW = {
    "barra_proyeccion": "P1",
    "nombre_barra": "B1",
    "ano": 2030,
    "tag_mes": "Enero",
    "hora": 1,
    MEASURE_COLUMN: 1.0,
    "reg_rom_": "VII",
    "reg_num": 7,
    "vintage": 2023,
}


def make_forecasts_df(spark, *overrides):
    return with_constant_columns(
        make_extract_df(
            spark, "demanda_medio", (VALID_ROW | override for override in overrides)
        ),
        escenario=MEDIUM,
    )


class TestDemandJob:
    @pytest.fixture
    def record(self, spark, tmp_path, database):
        schema = "barra_proyeccion string, ano bigint, MedidaHoraria2 double"
        medium_rows = [("P1", 2030, 10.5)] * 2 + [("P1", None, 1.0)]
        make_df(spark, schema, medium_rows).write.parquet(f"{tmp_path}/medio/year=2023")
        make_df(spark, schema, [("P1", 2030, 99.0)]).write.parquet(
            f"{tmp_path}/medio/year=2022"
        )
        make_df(
            spark, f"nota string, {schema}", [("x", "P1", 2031, 12.0)]
        ).write.parquet(f"{tmp_path}/alto/year=2023")
        params = {
            "ruta_origen_medio": "medio/",
            "ruta_origen_alto": "alto/",
            "ruta_destino": "fact/",
            "table": "fact_demanda_proyectada",
            "write_mode": "overwrite_partitions",
            "database_analytics": database,
        }
        return JobRecord("demanda", params, root=str(tmp_path))

    def test_loads_previous_year_vintage_idempotently(self, spark, record, tmp_path):
        for _ in range(2):
            result = run_demand_job(spark, record, date(2024, 6, 1))
        assert result.reply == {
            "table": "fact_demanda_proyectada",
            "type_charge": "full",
            "path": f"{tmp_path}/fact",
        }
        columns = [
            "nombre_barra_proyeccion",
            "year",
            "anio",
            "medida_horaria",
            "escenario",
            "nota",
        ]
        expected = [("P1", 2030, "2030", 10.5, MEDIUM, None)] * 2
        expected += [
            ("P1", None, None, 1.0, MEDIUM, None),
            ("P1", 2031, "2031", 12.0, HIGH, "x"),
        ]
        fact_df = result.target.read(spark)
        assert_rows_equal(
            fact_df.select(*columns, "yearParticion", "fecha_carga"),
            [(*row, "2023", 2024) for row in expected],
        )
        assert (tmp_path / "fact" / "yearParticion=2023" / "year=2031").is_dir()

    def test_missing_vintage_fails_before_any_write(self, spark, record):
        with pytest.raises(AnalysisException, match="alto/year=2022"):
            run_demand_job(spark, record, date(2023, 1, 1))
        assert not Path(record.path("ruta_destino")).exists()


def test_interrupted_backfill_reprocesses_only_incomplete_vintages(
    spark, new_target, tmp_path
):
    forecasts_df = make_forecasts_df(
        spark,
        *(
            {"vintage": vintage, "ano": year}
            for vintage in (2021, 2022, 2023)
            for year in (2030, 2030, None)
        ),
    )
    target = new_target("fact")
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def fail_during_2022_write(batch_df, *args):
        if batch_df.first().yearParticion == "2022":
            write_table(batch_df.limit(1), *args)
            raise InterruptedError
        write_table(batch_df, *args)

    with pytest.raises(InterruptedError):
        backfill(forecasts_df, target, ledger, fail_during_2022_write)
    completed_files = list_parquet_files(f"{target.path}/yearParticion=2021")
    assert target.read(spark).count() == 4

    assert backfill(forecasts_df, target, ledger) == [2022, 2023]
    assert completed_files < list_parquet_files(target.path)
    expected_df = build_demand_fact(forecasts_df)
    assert_rows_equal(
        target.read(spark).select(*expected_df.columns), to_tuples(expected_df)
    )


def test_compaction_reports_unchanged_totals(spark, new_target):
    target = new_target("fact")
    for _ in range(3):
        forecasts_df = make_forecasts_df(
            spark, {MEASURE_COLUMN: 2.0}, {"ano": None, MEASURE_COLUMN: float("nan")}
        )
        write_table(build_demand_fact(forecasts_df), target, "append", PARTITION_BY)
    assert_rows_equal(
        compact_fact(spark, target),
        [("2023", 2030, 3, 6.0, 3, 1), ("2023", None, 3, None, 3, 1)],
    )


@pytest.mark.parametrize("order", [(2021, 2022, 2022), (2022, 2021, 2021)])
def test_merge_keeps_latest_vintage_per_series_regardless_of_order(
    spark, tmp_path, order
):
    batches = {
        2021: [
            {MEASURE_COLUMN: 1.0},
            {"hora": 2},
            {"nombre_barra": "B2"},
            {"nombre_barra": "B2"},
            {"ano": 2029},
        ],
        2022: [
            {MEASURE_COLUMN: 5.0},
            {MEASURE_COLUMN: 5.0},
            {MEASURE_COLUMN: None},
            {"ano": None},
            {"nombre_barra": None},
        ],
    }
    current_forecast = CurrentForecast(spark, str(tmp_path))
    for vintage in order:
        current_forecast.merge(
            make_forecasts_df(
                spark, *(row | {"vintage": vintage} for row in batches[vintage])
            )
        )
    expected = [
        ("B1", 2030, 2022, 3, 5.0),
        ("B2", 2030, 2021, 2, 1.0),
        ("B1", 2029, 2021, 1, 1.0),
    ]
    assert_rows_equal(current_forecast.summary().drop("escenario"), expected)


def test_quarantine_preserves_rows_and_records_first_failed_check(spark, new_target):
    format_variant = {"tag_mes": " ENERO", "reg_rom_": "vii "}
    rejected_cases = [
        ({}, "repeat"),
        ({}, "repeat"),
        ({"ano": None, "hora": 25}, "missing_key"),
        ({"tag_mes": "Ene."}, "bad_month"),
        ({"hora": None}, "bad_hour"),
        ({"hora": None}, "bad_hour"),
        ({MEASURE_COLUMN: -1.0, "reg_num": 8}, "bad_measure"),
        ({"reg_num": 0, "reg_rom_": "?"}, "bad_region"),
    ]
    clean = new_target("clean")
    quarantine = new_target("quarantine")
    quality.quarantine_rows(
        make_forecasts_df(
            spark, {}, format_variant, *(override for override, _ in rejected_cases)
        ),
        clean,
        quarantine,
    )

    assert_rows_equal(
        clean.read(spark), to_tuples(make_forecasts_df(spark, {}, format_variant))
    )
    assert_rows_equal(
        quarantine.read(spark),
        [
            (*(VALID_ROW | override).values(), MEDIUM, verdict)
            for override, verdict in rejected_cases
        ],
    )


def test_quarantine_groups_only_invalid_rows_and_days_with_duplicate_hours(
    spark, new_target, monkeypatch
):
    valid_rows = [
        {"nombre_barra": f"B{bus}", "hora": hour} for bus in range(20) for hour in HOURS
    ]
    row_counts, original_store = [], ScratchDir.store

    def count_and_store(scratch, df):
        row_counts.append(df.count())
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchDir, "store", count_and_store)
    clean = new_target("clean")
    quarantine = new_target("quarantine")
    forecasts_df = make_forecasts_df(
        spark, *valid_rows, {"hora": 24}, {"nombre_barra": "B2", "hora": 33}
    )
    quality.quarantine_rows(forecasts_df.repartition(5), clean, quarantine)

    assert max(row_counts) == len(HOURS) + 1
    assert_rows_equal(
        clean.read(spark), to_tuples(make_forecasts_df(spark, *valid_rows))
    )
    rejected_df = quarantine.read(spark).select("nombre_barra", "hora", "verdict")
    assert_rows_equal(rejected_df, [("B1", 24, "repeat"), ("B2", 33, "bad_hour")])


@pytest.mark.parametrize(
    ("changes", "verdicts"),
    [
        ([], {}),
        ([{}, {"hora": 2}], {"ok": 2}),
        (
            [
                {},
                {MEASURE_COLUMN: 2.0},
                {"barra_proyeccion": "P2"},
                {"tag_mes": "enero"},
            ],
            {"ok": 4},
        ),
        (
            [
                {MEASURE_COLUMN: 0.0},
                {MEASURE_COLUMN: -0.0},
                {"vintage": None},
                {"vintage": None},
            ],
            {"ok": 2, "repeat": 2},
        ),
        (
            [
                {},
                {MEASURE_COLUMN: None},
                {MEASURE_COLUMN: None},
                {MEASURE_COLUMN: float("nan")},
            ],
            {"ok": 1, "bad_measure": 3},
        ),
        (
            [dict.fromkeys(VALID_ROW)] * 2 + [{"hora": -(2**63)}, {"hora": 2**63 - 1}],
            {"missing_key": 2, "bad_hour": 2},
        ),
    ],
)
def test_only_identical_valid_rows_are_flagged_as_duplicates(
    spark, new_target, changes, verdicts
):
    clean = new_target("clean")
    quarantine = new_target("quarantine")
    quality.quarantine_rows(make_forecasts_df(spark, *changes), clean, quarantine)
    counts_df = (
        quality.count_verdicts(spark, clean, quarantine)
        .groupBy("verdict")
        .sum("row_count")
    )
    assert dict(to_tuples(counts_df)) == verdicts


def test_detects_gaps_at_year_boundaries_and_across_months(spark):
    present_slots = [
        ("Enero", 3),
        ("Febrero", 24),
        ("Marzo", 1),
        ("Marzo", 3),
        ("Diciembre", 23),
    ]
    gaps_df = quality.find_hour_gaps(
        make_forecasts_df(
            spark, *({"tag_mes": month, "hora": hour} for month, hour in present_slots)
        )
    )
    expected = [(1, 2, 2), (4, 47, 44), (50, 50, 1), (52, 286, 235), (288, 288, 1)]
    assert_rows_equal(
        gaps_df.select("first_slot", "last_slot", "missing_slots"), expected
    )


def test_missing_hours_are_interpolated_across_midnight(spark):
    hourly_rows = [
        {"hora": hour, MEASURE_COLUMN: float(hour)}
        for hour in range(2, 24)
        if hour != 7
    ]
    interpolated_df = quality.interpolate_missing_hours(
        make_forecasts_df(
            spark, *hourly_rows, {"hora": 7, MEASURE_COLUMN: float("nan")}
        )
    )
    assert_rows_equal(
        interpolated_df.select("hora", "estimated_mw", "gap_hours"),
        [(7, 7.0, 1), (24, 16.0, 2), (1, 9.0, 2)],
    )


def test_annual_energy_accounts_for_days_in_month(spark):
    february_rows = [
        {"ano": year, "tag_mes": "Febrero", MEASURE_COLUMN: 1000.0}
        for year in (2028, 2100, 2**40)
    ]
    energy_df = reports.compute_annual_energy(
        make_forecasts_df(spark, *february_rows, {"ano": 2028, MEASURE_COLUMN: 0.0})
    )
    expected = [
        (2028, 2, 29 * 24.0, 29 / 60),
        (2100, 1, 28 * 24.0, 1.0),
        (2**40, 1, 29 * 24.0, 1.0),
    ]
    assert_rows_equal(
        energy_df.select("ano", "months", "energy_gwh", "load_factor"), expected
    )


def test_bus_dimension_versions_location_changes_and_ignores_minority_values(spark):
    locations_by_vintage = {
        2020: ["P1"],
        2021: ["P1", "P1", "P0", None, None, None],
        2022: ["P2"],
        2024: ["P1", "P3"],
    }
    rows = [
        {"vintage": vintage, "barra_proyeccion": name}
        for vintage, names in locations_by_vintage.items()
        for name in names
    ]
    expected = [
        (1, "P1", 7, 2020, 2021, False),
        (2, "P2", 7, 2022, 2022, False),
        (3, "P1", 7, 2024, 2024, True),
    ]
    assert_rows_equal(
        buses.build_bus_dimension(make_forecasts_df(spark, *rows)).drop("nombre_barra"),
        expected,
    )


def test_outlier_detection_returns_full_rows_and_requires_nonzero_mad(spark):
    varied_rows = [{MEASURE_COLUMN: mw} for mw in (9.0, 10.0, 10.0, 11.0, 20.0)] + [
        {MEASURE_COLUMN: 20.5, "ano": 2031},
        {MEASURE_COLUMN: 10.0},
    ]
    zero_mad_rows = [{"hora": 2, MEASURE_COLUMN: mw} for mw in (5.0, 5.0, 5.0, 500.0)]
    outliers_df = quality.find_outliers(
        make_forecasts_df(spark, *varied_rows, *zero_mad_rows)
    )
    assert_rows_equal(
        outliers_df.select("ano", MEASURE_COLUMN, "row_count", "median_mw", "mad_mw"),
        [(2031, 20.5, 7, 10.0, 1.0)],
    )


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark):
    source_dir = data_dir("sf0.1")
    values_by_group = defaultdict(list)
    measures_df = filter_valid_measures(
        union_scenarios(Extracts(spark, source_dir))
    ).select("escenario", "vintage", "reg_num", MEASURE_COLUMN)
    for *group, value in to_tuples(measures_df):
        values_by_group[tuple(group)].append(value)

    estimates = to_tuples(queries.demand_quantiles_approx(spark, source_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(values) for group, values in values_by_group.items()
    }
    for row in estimates:
        values = np.array(values_by_group[row[:3]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


class TestLoadShapeClusters:
    def test_load_shape_requires_all_hours_and_positive_mean(self, spark, tmp_path):
        hours_by_bus = {
            "whole": range(1, 25),
            "short": range(1, 24),
            "negative": range(1, 25),
        }
        rows = [
            {
                "nombre_barra": bus,
                "hora": hour,
                MEASURE_COLUMN: -1.0 if bus == "negative" else float(hour),
            }
            for bus, hours in hours_by_bus.items()
            for hour in hours
        ]
        shapes_df = models.compute_load_shapes(
            make_forecasts_df(
                spark, *rows, {"nombre_barra": "whole", MEASURE_COLUMN: float("inf")}
            )
        )
        assert_rows_equal(
            models.cluster_shapes(shapes_df, str(tmp_path / "one")),
            [("whole", 0, 0.0, 24 / 12.5)],
        )
        assert models.cluster_shapes(
            shapes_df.limit(0), str(tmp_path / "none")
        ).isEmpty()

    @pytest.mark.parametrize("levels", [[1, 1, 1], [1, 2], [1, 2, 2, 3]])
    def test_fewer_shapes_than_clusters(self, spark, tmp_path, levels):
        rows = [(f"bus {i}", [float(level)] * 24) for i, level in enumerate(levels)]
        shapes_df = make_df(spark, "nombre_barra string, shape array<double>", rows)
        clustered_df = models.cluster_shapes(shapes_df, str(tmp_path / "centres"))
        assert_rows_equal(clustered_df.select("distance"), [(0.0,)] * len(levels))

    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
    def test_clusters_have_low_inertia_and_assign_buses_to_nearest_centroid(
        self, spark, tmp_path, scale
    ):
        shapes_df = models.compute_load_shapes(
            Extracts(spark, data_dir(scale))["demanda_medio"]
        )
        bus_names, clusters, distances, _ = zip(
            *to_tuples(models.cluster_shapes(shapes_df, str(tmp_path / "centres")))
        )
        shapes_by_bus = dict(to_tuples(shapes_df))
        points = np.array([shapes_by_bus[bus] for bus in bus_names])
        clusters = np.array(clusters)
        centroids = {
            row.cluster: row.centre
            for row in spark.read.parquet(str(tmp_path / "centres")).collect()
        }

        assert set(centroids) == set(clusters) <= set(range(5))
        for cluster, centroid in centroids.items():
            assert centroid == pytest.approx(points[clusters == cluster].mean(axis=0))
        min_distances = np.min(
            [
                np.linalg.norm(points - centroid, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )
        assert distances == pytest.approx(min_distances)
        assert (
            np.square(distances).sum()
            <= 0.3 * np.square(points - points.mean(axis=0)).sum()
        )


def test_backfill_writes_vintages_without_sorting(
    spark, new_target, tmp_path, write_sorts
):
    partitions = [(2022, 2031), (2023, 2030), (2022, None), (2022, 2031)]
    forecasts_df = make_extract_df(
        spark,
        "demanda_medio",
        [VALID_ROW | {"vintage": vintage, "ano": year} for vintage, year in partitions],
    )
    target = new_target("fact")
    backfill(
        with_constant_columns(forecasts_df, escenario=MEDIUM),
        target,
        Ledger(spark, str(tmp_path / "ledger")),
    )
    assert_rows_equal(
        target.read(spark).selectExpr("int(yearParticion)", "year"), partitions
    )
    assert write_sorts == [False, False]
