import statistics
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, upper

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_extract_df,
    make_df,
    list_parquet_files,
    to_tuples,
)
from voltmart.functions.names import sanitize
from voltmart.operators.columns import select_columns, rename
from voltmart.operators.pivot import MAX_PARENTS
from voltmart.plans.plants import attributes, models, profile, quality, queries
from voltmart.plans.plants.concepts import (
    MASTER_COLUMNS,
    PROFILE_CONCEPTS,
    PROFILE_LABELS,
    STATUS,
)
from voltmart.plans.specification import load_sql
from voltmart.sources.extracts import SCHEMAS, Extracts
from voltmart.sources.parameters import (
    PLANT_SOURCE_KEYS,
    JobRecord,
    build_raw_source_paths,
)

COMPARED_COLUMNS = [
    "id_central",
    "centralnombre",
    "empresanombre",
    "propietario",
    "cantidad_unidades",
    "Distribuidora",
    "11.1.38 Región",
]
EXPECTED = [
    (1, "Alfa", "Costa", "Andes", 2, "Z-first", "Maule"),
    (2, "Beta", None, "Andes", 1, None, None),
    (3, "Gama", "Costa", "Costa", 3, None, "Biobío"),
    (4, "Gama", "Andes", "Andes", 3, None, "Biobío"),
]


def make_entries_df(spark, *rows):
    """Build a sheet entries DataFrame from (row_pos, sheet, field, value) tuples with an optional timestamp."""
    columns = (
        "row_pos",
        "id_ftaplicada",
        "id_fte_dato",
        "fta_datovalortexto",
        "fecha_registro",
    )
    return make_extract_df(
        spark, "ft_aplicada_datos", (dict(zip(columns, row)) for row in rows)
    )


@pytest.fixture
def sources(spark):
    plants = [
        (1, "Alfa", "A", "a", 10, 11, 20, 30, 40),
        (2, "Beta", "B", "b", 10, 99, 20, 30, 40),
        (3, "Gama", "G", "g", 11, 11, 20, 30, 40),
        (4, "Gama", "H", "h", 10, 10, None, 30, 40),
        (5, "Delta", "D", "d", 10, 10, 20, 30, 40),
        (6, None, "N", "n", 10, 10, 20, 30, 40),
    ]
    equipment = [
        (101, 1, 3),
        (102, 1, 4),
        (103, 1, 4),
        (201, 2, 3),
        (301, 3, 3),
        (302, 3, 4),
        (303, 3, 4),
        (501, 5, 3),
        (601, 6, 3),
    ]
    values = [
        (1, 1, "Z-first"),
        (1, 1, "A-second"),
        (1, 2, "Maule"),
        (2, 1, None),
        (2, 1, "late"),
        (3, 2, "Biobío"),
    ]
    values += [(5, 3, "x"), (6, 1, "anon"), (7, 1, "unit-level")]
    tables = {
        "centrales": (SCHEMAS["centrales"], plants),
        "empresas": (SCHEMAS["empresas"], [(10, "Andes"), (11, "Costa")]),
        "grupos": (
            "id_grupo bigint, gruponombre string",
            [(20, "Sur"), (None, "Sin grupo")],
        ),
        "comunas": ("id_comuna bigint, comunanombre string", [(30, "Talca")]),
        "centrales_tipos": (
            "id_centraltipo bigint, centraltiponombre string",
            [(40, "Solar")],
        ),
        "instalaciones": (SCHEMAS["instalaciones"], equipment),
        "ft_aplicadas": (
            SCHEMAS["ft_aplicadas"],
            [(1, 101), (2, 201), (3, 301), (5, 501), (6, 601), (7, 302)],
        ),
        "ft_estandar_datos": (
            "id_fte_dato bigint, id_datotecnico bigint",
            [(1, 11), (2, 12), (3, 13), (4, 14)],
        ),
        "datos_tecnicos": (
            "id_datotecnico bigint, id_concepto bigint",
            [(11, 311), (12, 312), (13, 999), (14, STATUS)],
        ),
        "conceptos": (
            "id_concepto bigint, conceptonombre string",
            [(311, "Distribuidora"), (312, "11.1.38 Región"), (999, "Otro")],
        ),
    }
    sheet_entries = make_entries_df(
        spark, *((position, *value) for position, value in enumerate(values))
    )
    return {name: make_df(spark, *table) for name, table in tables.items()} | {
        "ft_aplicada_datos": sheet_entries
    }


def append_source_rows(spark, sources, name, *rows):
    return sources | {
        name: sources[name].union(make_df(spark, sources[name].schema.toDDL(), rows))
    }


class TestProfile:
    def test_job_publishes_39_columns_and_takes_first_values_in_file_order(
        self, spark, sources, tmp_path, database
    ):
        for name, df in sources.items():
            df.drop("row_pos", "fecha_registro").coalesce(1).write.parquet(
                f"{tmp_path}/raw/{name}"
            )
        params = {
            "ruta_destino": "out",
            "table": "perfil",
            "write_mode": "overwrite",
            "database": database,
        }
        config = JobRecord(
            "centrales",
            build_raw_source_paths(PLANT_SOURCE_KEYS) | params,
            root=str(tmp_path),
        )
        published = profile.run_plant_job(spark, config).read(spark)

        assert len(published.columns) == 39
        assert published.columns[9:] == [
            PROFILE_LABELS[0],
            "cantidad_unidades",
            *PROFILE_LABELS[1:],
        ]
        assert_rows_equal(select_columns(published, COMPARED_COLUMNS), EXPECTED)

    @pytest.mark.parametrize(
        ("stored_order", "expected"), [("false", "Z-first"), ("true", "stored first")]
    )
    def test_stored_order_ranks_parent_rows_by_file_position(
        self, spark, sources, tmp_path, database, stored_order, expected
    ):
        sources = append_source_rows(
            spark, sources, "ft_aplicada_datos", (99, 9, 1, "stored first", None)
        )
        for name, df in sources.items():
            (tmp_path / "raw" / name).mkdir(parents=True)
            pq.write_table(df.toArrow(), tmp_path / "raw" / name / "2.parquet")
        pq.write_table(
            make_arrow_table(SCHEMAS["ft_aplicadas"], [(9, 101)]),
            tmp_path / "raw/ft_aplicadas/1.parquet",
        )
        params = {
            "ruta_destino": "out",
            "table": "perfil",
            "write_mode": "overwrite",
            "database": database,
        }
        params |= build_raw_source_paths(PLANT_SOURCE_KEYS) | {
            "stored_order": stored_order
        }
        published = profile.run_plant_job(
            spark, JobRecord("centrales", params, root=str(tmp_path))
        ).read(spark)
        assert_rows_equal(
            published.filter("id_central = 1").select("Distribuidora"), [(expected,)]
        )

    def test_duplicate_lookup_key_duplicates_plant_without_inflating_unit_count(
        self, spark, sources
    ):
        profile_df = profile.plant_profile(
            append_source_rows(spark, sources, "comunas", (30, "Talca"))
        )
        assert_rows_equal(select_columns(profile_df, COMPARED_COLUMNS), EXPECTED * 2)

    def test_null_safe_joins_and_grouping_by_name_can_be_disabled(self, spark, sources):
        columns = ["id_central", "cantidad_unidades", "gruponombre"]
        assert (4, 3, "Sin grupo") in to_tuples(
            profile.plant_profile(sources).select(*columns)
        )
        assert (4, 3, None) in to_tuples(
            profile.plant_profile(sources, nulls_match=False).select(*columns)
        )
        profile_by_id = profile.plant_profile(
            sources, pool_by="id_central", true_unit_counts=True
        )
        assert_rows_equal(
            profile_by_id.select(*columns),
            [(1, 2, "Sur"), (2, 0, "Sur"), (3, 2, "Sur"), (6, 0, "Sur")],
        )

    def test_retains_plant_with_listed_concept_and_unlisted_label(self, sources):
        assert_rows_equal(
            profile.plant_profile(sources, concepts=[999]).select(
                "centralnombre", "Distribuidora"
            ),
            [("Delta", None)],
        )

    def test_plants_missing_from_profile_are_reported_as_dropped(self, sources):
        assert_rows_equal(
            quality.find_dropped_plants(sources),
            [(5, "Delta", "no_listed_concept"), (6, None, "null_name")],
        )


def test_corrected_profile_has_per_plant_values_and_sanitized_column_names(
    spark, rough_dir
):
    published = queries.plant_profile_corrected_load(spark, rough_dir)
    labels = {sanitize(label): label for label in PROFILE_LABELS}
    assert (
        set(published.columns) == {*MASTER_COLUMNS, "cantidad_unidades", *labels}
        and "11_1_38_region" in labels
    )

    wide_df = rename(published, labels).drop(*MASTER_COLUMNS[1:]).distinct()
    long_df = wide_df.unpivot(
        ["id_central", "cantidad_unidades"], None, "label", "text"
    ).dropna()
    entries_sql, units_sql = (
        load_sql("voltmart.plans.plants", name)
        for name in ("plant_entries", "true_units")
    )
    first_values_sql = f"""
        select id_central, coalesce(true_units, 0) as cantidad_unidades, conceptonombre as label,
               first(text order by id_instalacion, id_ftaplicada, row_pos) as text
        from ({entries_sql})
        join (select id_concepto, conceptonombre from plant_catalog where dataset = 'conceptos') using (id_concepto)
        left join ({units_sql}) as units(id_central, true_units) using (id_central)
        semi join centrales using (id_central)
        where id_concepto in {PROFILE_CONCEPTS} and conceptonombre in {PROFILE_LABELS}
        group by all"""
    assert_matches_sql(
        long_df, f"from ({first_values_sql}) where text is not null", rough_dir
    )


def test_all_labels_schema_evolution_only_adds_columns(spark, sources, new_target):
    target = new_target("all_labels")
    profile.publish_all_labels(sources, target)
    initial_columns = ["id_central", "11.1.38 Región", "Distribuidora", "Otro"]
    assert target.read(spark).columns == initial_columns

    relabelled = sources | {
        "conceptos": sources["conceptos"].filter("id_concepto != 999")
    }
    relabelled = append_source_rows(
        spark,
        relabelled,
        "conceptos",
        (999, "OTRO"),
        (999, "id_central"),
        (999, "A`b"),
        (999, None),
    )
    for _ in range(2):
        profile.publish_all_labels(relabelled, target)
    published = target.read(spark)
    assert [name.split(" [")[0] for name in published.columns] == [
        *initial_columns,
        "A`b",
        "OTRO",
        "id_central",
    ]
    expected = [
        (1, "Maule", "Z-first", None, None, None, None),
        (5, None, None, None, "x", "x", "x"),
    ]
    assert_rows_equal(published.filter("id_central in (1, 5)"), expected)
    assert published.count() == 6


def test_publishes_thousands_of_label_columns(spark, sources, new_target):
    target = new_target("all_labels")
    profile.publish_all_labels(
        append_source_rows(
            spark, sources, "conceptos", *((999, f"n{n}") for n in range(3998))
        ),
        target,
    )
    published = target.read(spark)
    assert len(published.columns) == 1 + 4001
    assert_rows_equal(
        published.filter("id_central = 5").select("n0", "n3997"), [("x", "x")]
    )


def test_variable_substitution_is_not_applied_to_labels(spark, sources, new_target):
    target = new_target("all_labels")
    profile.publish_all_labels(
        append_source_rows(spark, sources, "conceptos", (999, "$${spark.app.name}")),
        target,
    )
    (name,) = (name for name in target.read(spark).columns if "spark.app.name" in name)
    assert_rows_equal(
        select_columns(target.read(spark), ["id_central", name]).filter(
            "id_central = 5"
        ),
        [(5, "x")],
    )


def test_merging_entries_emits_only_inserts_and_value_changes(spark, sources, tmp_path):
    old = datetime(2023, 1, 1)
    new = datetime(2024, 1, 1)
    table = attributes.CurrentAttributes(spark, sources, str(tmp_path))
    base_version = table.merge(
        make_entries_df(
            spark,
            (1, 1, 1, "a", old),
            (2, 1, 2, "same", old),
            (3, 2, 1, "kept", new),
            (4, 3, 1, "b", None),
        )
    )
    second_batch = make_entries_df(
        spark,
        (5, 1, 1, None, new),
        (6, 1, 2, "same", new),
        (7, 2, 1, "stale", old),
        (8, 3, 1, "c", old),
        (9, 3, 2, None, new),
    )
    table.merge(second_batch)
    files_before_replay = list_parquet_files(str(tmp_path))
    table.merge(second_batch)
    assert not any(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(str(tmp_path)) - files_before_replay
    )

    changes = [
        (1, 311, "update", "a", None),
        (3, 311, "update", "b", "c"),
        (3, 312, "insert", None, None),
    ]
    assert_rows_equal(table.changes_since(base_version), changes)
    current_df = table.read().drop("fecha_registro")
    assert_rows_equal(
        current_df,
        [
            (1, 311, None),
            (1, 312, "same"),
            (2, 311, "kept"),
            (3, 311, "c"),
            (3, 312, None),
        ],
    )


@pytest.mark.parametrize("sharers", [2, MAX_PARENTS + 1])
def test_shared_sheet_entries_are_counted_for_every_plant(spark, sources, sharers):
    plant_ids = range(100, 100 + sharers)
    shared_sources = append_source_rows(
        spark, sources, "instalaciones", *((101, plant_id, 3) for plant_id in plant_ids)
    )
    old = datetime(2023, 1, 1)
    new = datetime(2024, 1, 1)
    shared_sources["ft_aplicada_datos"] = make_entries_df(
        spark,
        (1, 1, 1, "a", old),
        (2, 1, 1, None, new),
        (3, 1, 1, "a", None),
        (4, 1, 1, "a", old),
        (5, 1, 2, "b", old),
    )
    assert_rows_equal(
        attributes.find_attribute_conflicts(shared_sources),
        [(plant_id, 311, 4, 2, "a", None) for plant_id in (1, *plant_ids)],
    )


def test_status_set_before_first_month_is_not_counted_as_transition(spark, sources):
    sources["ft_aplicada_datos"] = make_entries_df(
        spark,
        (1, 1, 4, " Operativa", datetime(2019, 5, 1)),
        (2, 2, 4, "en pruebas", datetime(2021, 1, 31, 23, 59)),
        (3, 2, 4, None, datetime(2021, 3, 1)),
        (4, 2, 4, "operativa", datetime(2021, 3, 1)),
        (5, 1, 4, "retirada", datetime(2021, 4, 1)),
        (6, 3, 4, "operativa", None),
    )
    expected = [
        (1, "operativa", 1, 0),
        (1, "en pruebas", 1, 1),
        (2, "operativa", 1, 0),
        (2, "en pruebas", 1, 0),
        (3, "operativa", 2, 1),
    ]
    snapshot = attributes.status_by_month(sources, date(2021, 1, 1), date(2021, 3, 31))
    assert_rows_equal(
        snapshot, [(date(2021, month, 1), *rest) for month, *rest in expected]
    )


def test_reports_each_rule_violation_and_ignores_nulls(spark):
    def make_plant(plant_id, status, start_day, *measures):
        return (
            plant_id,
            status,
            date(2024, 6, start_day),
            *(measure and Decimal(measure) for measure in measures),
        )

    measures_ddl = ", ".join(
        f"{name} decimal(12,3)"
        for name in ("gross_mw", "own_use_pct", "net_mw", "minimum_mw")
    )
    plants = [
        make_plant(1, "operativa", 1, 100, 10, 85, 100),
        make_plant(2, "operativa", 2, 100, 2, 101, None),
        make_plant(3, "en construcción", 1, 100, 100, 6, 101),
        make_plant(4, None, 2, None, 5, 500, 500),
    ]
    violations = quality.find_rule_violations(
        make_df(
            spark,
            f"id_central bigint, status string, start_date date, {measures_ddl}",
            plants,
        ),
        date(2024, 6, 1),
    )
    expected = {
        2: ["net_above_gross", "operating_before_start"],
        3: [
            "minimum_above_gross",
            "own_use_takes_all",
            "net_not_gross_less_own_use",
            "unbuilt_after_start",
        ],
    }
    assert_rows_equal(
        violations.select("id_central", "rule"),
        [(plant_id, rule) for plant_id in expected for rule in expected[plant_id]],
    )


def test_distinct_estimates_are_close_to_exact_counts(spark):
    values = [
        (row, row % 40_000, 1, f"v{row % 25_000}", datetime(2021 + row % 3, 1, 1))
        for row in range(60_000)
    ]
    values += [(-1, None, 2, "", None), (-2, None, 2, None, None)]
    sources = {
        "ft_aplicada_datos": make_entries_df(spark, *values),
        "ft_estandar_datos": make_df(
            spark, "id_fte_dato bigint, id_datotecnico bigint", [(1, 1), (1, 3), (2, 2)]
        ),
        "datos_tecnicos": make_df(
            spark, "id_datotecnico bigint, id_concepto bigint", [(1, 7), (3, 7), (2, 8)]
        ),
    }
    estimates = {
        row[:3]: row[3:]
        for row in to_tuples(
            attributes.estimate_distinct_counts(
                attributes.build_yearly_sketches(sources)
            )
        )
    }
    exact_counts = {
        (7, year, 20_000): (20_000, 20_000) for year in ("2021", "2022", "2023")
    }
    exact_counts |= {
        (7, "all", 60_000): (25_000, 40_000),
        (8, "unknown", 2): (0, 0),
        (8, "all", 2): (0, 0),
    }
    assert estimates == {
        key: pytest.approx(counts, rel=0.05) for key, counts in exact_counts.items()
    }


class TestTypeClassifier:
    @pytest.mark.parametrize(
        ("scale", "least_accuracy"), [("sf0.01", 0.60), ("sf0.1", 0.75)]
    )
    def test_accuracy_on_held_out_plants(self, spark, scale, least_accuracy):
        plants = queries.plant_type_classifier(spark, data_dir(scale)).collect()
        is_correct = [
            plant.predicted_type == plant.known_type
            for plant in plants
            if plant.held_out and plant.known_type
        ]
        assert statistics.mean(is_correct) >= least_accuracy
        training_labels = {
            plant.known_type for plant in plants if not plant.held_out
        } - {None}
        assert {plant.predicted_type for plant in plants} <= training_labels

    def test_predictions_ignore_text_case_and_held_out_labels(
        self, spark, rough_dir, tmp_path
    ):
        def predict_types(sources, model_name):
            predictions = models.classify_types(
                models.build_description_features(sources), str(tmp_path / model_name)
            )
            return predictions.select("id_central", "predicted_type")

        modified_sources = Extracts(spark, rough_dir)
        modified_sources["centrales"] = modified_sources["centrales"].withColumns(
            {
                "centraldescripcion": upper("centraldescripcion"),
                "id_centraltipo": expr("if(id_central % 5 = 0, 1, id_centraltipo)"),
            }
        )
        assert_rows_equal(
            predict_types(modified_sources, "changed"),
            to_tuples(predict_types(Extracts(spark, rough_dir), "plain")),
        )

    @pytest.mark.parametrize(
        ("known_type", "expected"), [(None, None), (99, None), (40, 40)]
    )
    def test_handles_missing_description_or_empty_training_set(
        self, spark, sources, tmp_path, known_type, expected
    ):
        plants = [
            {"id_central": 1, "id_centraltipo": known_type},
            {"id_central": 5, "id_centraltipo": 40, "centraldescripcion": "sol"},
        ]
        features = models.build_description_features(
            sources | {"centrales": make_extract_df(spark, "centrales", plants)}
        )
        predictions = models.classify_types(features, str(tmp_path / "model"))
        assert_rows_equal(
            predictions.select("id_central", "held_out", "predicted_type"),
            [(1, False, expected), (5, True, expected)],
        )


class TestNetCapacityImputation:
    SCHEMA = "id_central bigint, id_centraltipo bigint, gross_mw decimal(12,3), net_mw decimal(12,3), held_out boolean"

    @pytest.mark.parametrize(
        ("scale", "largest_error"), [("sf0.01", 0.05), ("sf0.1", 0.03)]
    )
    def test_error_on_held_out_plants(self, spark, scale, largest_error):
        plants = queries.plant_net_capacity_imputation(spark, data_dir(scale)).collect()
        errors = [
            abs(plant.predicted_mw / float(plant.net_mw) - 1)
            for plant in plants
            if plant.held_out and plant.net_mw
        ]
        assert statistics.median(errors) <= largest_error
        assert all(plant.predicted_mw >= 0 for plant in plants)

    def test_ignores_outlier_and_falls_back_to_global_ratio_for_rare_type(
        self, spark, tmp_path
    ):
        samples = [(1, 90, False)] * 4 + [(1, 9000, False)] + [(2, 50, False)] * 3
        samples += [(1, 1, True), (3, None, False), (None, 0, False)]
        rows = [
            (i, type_id, Decimal(100), net and Decimal(net), held_out)
            for i, (type_id, net, held_out) in enumerate(samples)
        ]
        predictions = models.impute_net_capacity(
            make_df(spark, self.SCHEMA, rows), str(tmp_path / "model")
        )
        assert_rows_equal(
            predictions.select("id_central", "predicted_mw"),
            [(row[0], 50.0 if row[1] == 2 else 90.0) for row in rows],
        )

    def test_predicts_null_for_empty_training_set(self, spark, tmp_path):
        plants = make_df(spark, self.SCHEMA, [(5, 1, Decimal(100), Decimal(90), True)])
        assert_rows_equal(
            models.impute_net_capacity(plants, str(tmp_path / "model")).select(
                "predicted_mw"
            ),
            [(None,)],
        )
