from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_extract_df,
    make_df,
    list_parquet_files,
)
from voltmart.plans.entities.stations import build_crosswalk
from voltmart.plans.fuel import queries
from voltmart.plans.fuel.companies import CompanyHistory, CurrentCompanies
from voltmart.plans.fuel.dimensions import (
    COMPANIES,
    FACILITIES,
    FUEL_TYPES,
    GENERATING_UNITS,
    STOCK_TYPES,
    build_all,
)
from voltmart.plans.fuel.job import (
    EmptyLoadError,
    FuelTargets,
    publish_dimensions,
    publish_dimensions_strict,
)
from voltmart.plans.fuel.keys import extend_key_map
from voltmart.plans.specification import load_sql
from voltmart.plans.warehouse.maintenance import compact_merged_table
from voltmart.sinks.ledger import Ledger

ID_NAME_SCHEMA = "id bigint, name string"
EXPECTED = {
    COMPANIES: [(1, "Andes"), (1, "Andes SA")],
    FACILITIES: [(1, "Alfa"), (1, "Ducto"), (2, "Beta"), (3, "Puerto")],
    FUEL_TYPES: [(1, "Gas"), (2, None)],
    STOCK_TYPES: [(1, "Líquidos", "20", "Inicial")] * 2
    + [(4, "Sin grupo", "20", "Inicial")],
    GENERATING_UNITS: [(1, 7, "U1", "U1-gas"), (2, 7, "U1", "U1-diésel")],
}


@pytest.fixture
def sources(spark):
    tables = {
        "coordinated": (
            f"{ID_NAME_SCHEMA}, register_status string",
            [(1, "Andes", "A")] * 2
            + [
                (1, "Andes SA", "A"),
                (2, "Costa", "I"),
                (None, "Valle", None),
                (4, "Lago", "a"),
            ],
        ),
        "power_stations": (ID_NAME_SCHEMA, [(1, "Alfa"), (2, "Beta")]),
        "gas_pipelines": (ID_NAME_SCHEMA, [(1, "Ducto")]),
        "gnl_terminals": (ID_NAME_SCHEMA, [(2, "Beta"), (3, "Puerto")]),
        "fuels_types": (
            ID_NAME_SCHEMA,
            [(1, "Gas"), (2, None), (None, "Leña"), (3_000_000_000, "Carbón")] * 2,
        ),
        "declarations_stocks_types": (
            "id bigint, declarations_groups_type_id bigint, titles_stocks_report_id bigint",
            [(1, 10, 20), (1, 10, 20), (2, 99, 20), (3, 10, 99), (4, None, 20)],
        ),
        "declarations_groups": (
            ID_NAME_SCHEMA,
            [(10, "Líquidos"), (None, "Sin grupo")],
        ),
        "titles_stocks_reports": (ID_NAME_SCHEMA, [(20, "Inicial")]),
        "configurations": (
            f"{ID_NAME_SCHEMA}, power_plant_id bigint",
            [(1, "U1-gas", 7), (2, "U1-diésel", 7), (None, "Suelta", 99)],
        ),
        "power_plant": (ID_NAME_SCHEMA, [(7, "U1"), (8, "U2")]),
    }
    return {name: make_df(spark, *table) for name, table in tables.items()}


@pytest.fixture
def targets(tmp_path, database):
    return FuelTargets.under(str(tmp_path), database, f"{database}_staging")


def assert_published(spark, targets, expected):
    for table, rows in expected.items():
        for target in targets.tables[table]:
            assert_rows_equal(target.read(spark), rows)


def test_publish_is_idempotent_for_primary_and_staging_targets(spark, sources, targets):
    for _ in range(2):
        publish_dimensions(spark, build_all(sources), targets)
    assert_published(spark, targets, EXPECTED)
    assert_rows_equal(
        spark.read.parquet(f"{targets.rejects}/{FUEL_TYPES}"),
        [(None, "Leña", "null_id"), (3_000_000_000, "Carbón", "overflow")],
    )
    records = [
        (table, len(rows), True, "test", targets.tables[table].primary.path)
        for table, rows in EXPECTED.items()
    ]
    assert_rows_equal(
        targets.audit.read(spark).select(
            "table_name", "row_count", "status", "stage", "path"
        ),
        records * 2,
    )


def test_full_load_audits_actual_row_counts(spark, rough_dir):
    audit_df = queries.fuel_dimensions_load(spark, rough_dir)
    assert_matches_sql(
        audit_df.select("table_name", "row_count"),
        load_sql("voltmart.plans.fuel", "dimension_sizes"),
        rough_dir,
    )
    assert_rows_equal(
        audit_df.select("database", "status", "error", "stage"),
        [("dw_dev_fuel", True, None, "dev")] * 5,
    )


def test_strict_load_does_not_write_rejected_dimension(spark, sources, targets):
    report = publish_dimensions_strict(spark, build_all(sources), targets)
    assert_rows_equal(report.filter("not published"), [(FUEL_TYPES, 4, 1, 1, False)])
    assert not any(Path(target.path).exists() for target in targets.tables[FUEL_TYPES])
    assert_published(
        spark,
        targets,
        {table: rows for table, rows in EXPECTED.items() if table != FUEL_TYPES},
    )


def test_empty_load_is_audited_and_published_only_if_allowed(spark, sources, targets):
    publish_dimensions(spark, {COMPANIES: build_all(sources)[COMPANIES]}, targets)
    empty = {
        COMPANIES: build_all(
            sources | {"coordinated": sources["coordinated"].limit(0)}
        )[COMPANIES]
    }
    with pytest.raises(EmptyLoadError, match=COMPANIES):
        publish_dimensions(spark, empty, targets, fail_on_empty=True)
    assert_published(spark, targets, {COMPANIES: EXPECTED[COMPANIES]})

    publish_dimensions(spark, empty, targets)
    assert_published(spark, targets, {COMPANIES: []})
    assert spark.read.parquet(targets.tables[COMPANIES].staging.path).columns == [
        "id_empresa",
        "nombre_empresa",
    ]
    assert_rows_equal(
        targets.audit.read(spark).select("status", "error"),
        [(True, None)] + [(False, "Failed: bucket empty")] * 2,
    )


def test_targets_are_published_in_order(spark, sources, targets):
    tables = (COMPANIES, FACILITIES, FUEL_TYPES, STOCK_TYPES, GENERATING_UNITS)
    expected_order = [target for table in tables for target in targets.tables[table]]
    catalog_snapshots = []

    def snapshot_catalog(_):
        catalog_snapshots.append(
            [
                target
                for target in expected_order
                if spark.catalog.tableExists(target.name)
            ]
        )

    publish_dimensions(spark, build_all(sources), targets, before_each=snapshot_catalog)
    assert catalog_snapshots == [expected_order[:count] for count in range(10)]


def test_restart_writes_pending_targets_and_skips_completed_targets(
    spark, sources, targets, tmp_path
):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    facilities = targets.tables[FACILITIES]

    def fail_before_staging_write(target):
        if target == facilities.staging:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_dimensions(
            spark,
            build_all(sources),
            targets,
            ledger=ledger,
            before_each=fail_before_staging_write,
        )
    assert [
        target
        for pair in targets.tables.values()
        for target in pair
        if Path(target.path).exists()
    ] == [
        *targets.tables[COMPANIES],
        facilities.primary,
    ]
    files_before_restart = list_parquet_files(facilities.primary.path)

    publish_dimensions(spark, build_all(sources), targets, ledger=ledger)
    assert_published(spark, targets, EXPECTED)
    assert list_parquet_files(facilities.primary.path) == files_before_restart
    assert_rows_equal(
        targets.audit.read(spark).groupBy("run_id").count().select("count"),
        [(5,), (3,)],
    )


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def changes(spark, *rows):
    return make_df(
        spark,
        "row_pos bigint, id bigint, name string, register_status string, updated_at timestamp_ntz",
        rows,
    )


def test_late_change_does_not_overwrite_newer_record_or_reactivate_company(
    spark, tmp_path
):
    first_batch = changes(
        spark,
        (1, 1, "new", "A", day(5)),
        (2, 2, "closed", "I", day(5)),
        (3, 3, "tie", "A", day(1)),
    )
    late_batch = changes(
        spark,
        (4, 1, "old", "A", day(1)),
        (5, 2, "open", "A", None),
        (6, 3, None, "A", day(1)),
        (7, 2**40, "wide", "A", None),
        (8, None, "nobody", "A", day(1)),
    )
    companies = CurrentCompanies(spark, str(tmp_path))
    for batch in (first_batch, late_batch, first_batch):
        companies.merge(batch)
    assert_rows_equal(
        companies.read(), [(1, "new", day(5)), (3, None, day(1)), (2**40, "wide", None)]
    )


def test_late_changes_split_and_correct_validity_periods(spark, tmp_path):
    history = CompanyHistory(spark, str(tmp_path))
    history.merge(
        changes(
            spark,
            (1, 1, "a", "A", day(1)),
            (2, 1, "a", "A", day(9)),
            (3, 2, "x", "A", day(1)),
            (4, 2, "y", "A", day(2)),
        ),
    )
    assert history.read().count() == 3

    history.merge(
        changes(
            spark,
            (5, 1, "a", None, day(5)),
            (6, 2, "x", "A", day(2)),
            (7, 2, "undated", "A", None),
        )
    )
    expected = [
        (1, 1, "a", "A", day(1), day(5), False),
        (1, 2, "a", None, day(5), day(9), False),
        (1, 3, "a", "A", day(9), None, True),
        (2, 1, "x", "A", day(1), None, True),
    ]
    assert_rows_equal(history.read(), expected)


@pytest.mark.parametrize(
    ("kind", "name", "rows_per_change"),
    [
        (CurrentCompanies, "current_companies", 1),
        (CompanyHistory, "company_history", 3),
    ],
)
def test_merge_writes_only_rows_affected_by_batch(
    spark, tmp_path, kind, name, rows_per_change
):
    def make_batch(step, version):
        columns = (
            f"{version}L as row_pos",
            "id",
            f"'v{version}' as name",
            "'A' as register_status",
        )
        return spark.range(0, 100_000, step).selectExpr(
            *columns, f"timestamp_ntz'{day(version)}' as updated_at"
        )

    def merge_and_count_written_rows(batch):
        files_before = list_parquet_files(str(tmp_path))
        table.merge(batch)
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(str(tmp_path)) - files_before
        )

    table = kind(spark, str(tmp_path))
    table.merge(make_batch(1, 1))
    initial_files = set(table.read().inputFiles())
    assert [merge_and_count_written_rows(make_batch(1000, 2)) for _ in range(2)] == [
        100 * rows_per_change
    ] * 2
    assert initial_files < set(table.read().inputFiles())

    obsolete_dirs = compact_merged_table(spark, name, str(tmp_path))
    assert all(
        any(directory in file for directory in obsolete_dirs) for file in initial_files
    )
    assert not any(
        directory in file
        for directory in obsolete_dirs
        for file in table.read().inputFiles()
    )
    totals = table.read().selectExpr(
        "count(distinct id_empresa)", "count_if(nombre_empresa = 'v2')"
    )
    assert_rows_equal(totals, [(100_000, 100)])


def test_surrogate_keys_are_stable_and_contiguous(spark, new_target, configure):
    def make_registry(*natural_keys):
        return make_extract_df(
            spark,
            "fuel_registry",
            (
                {"dataset": dataset, "id": source_id}
                for dataset, source_id in natural_keys
            ),
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    units = [("power_plant", source_id) for source_id in range(50)]
    target = new_target("keys")
    loads = {
        1: make_registry(
            *units[::-1],
            ("power_stations", 5),
            ("gas_pipelines", 5),
            ("gas_pipelines", 5),
            ("other", 1),
        ),
        2: make_registry(
            ("power_stations", 5),
            ("gas_pipelines", 2**40),
            ("gas_pipelines", -1),
            ("coordinated", None),
        ),
    }
    for load_id in (1, 2, 1):
        extend_key_map(loads[load_id], target, load_id)
    facilities = [
        ("gas_pipelines", 5, 1, 1),
        ("power_stations", 5, 2, 1),
        ("gas_pipelines", -1, 3, 2),
    ]
    expected = [
        ("facility", *row) for row in [*facilities, ("gas_pipelines", 2**40, 4, 2)]
    ]
    assert_rows_equal(
        target.read(spark),
        expected + [("unit", *unit, unit[1] + 1, 1) for unit in units],
    )


def test_plant_matched_by_multiple_names_counts_as_one_candidate(spark):
    plants = [
        (1, "Alfa"),
        (1, "Beta"),
        (1, "Gama"),
        (2, "Delta"),
        (2, "Eco"),
        (3, "Delta"),
        (3, "Zeta"),
        (4, "Eco"),
        (4, "Jota"),
    ]
    plants += [(5, "Eco"), (6, " - "), (None, "Kilo")]
    stations = [
        (10, "ALFA"),
        (10, "béta"),
        (10, "gama"),
        (11, "Delta"),
        (11, "Eco"),
        (11, "Jota"),
        (12, "?"),
        (12, None),
        (12, "Kilo"),
    ]
    crosswalk = build_crosswalk(
        make_df(spark, ID_NAME_SCHEMA, stations),
        make_df(spark, "id_central bigint, centralnombre string", plants),
    )
    assert_rows_equal(
        crosswalk,
        [(10, 1, "matched", 1), (11, 4, "ambiguous", None), (12, 0, "unmatched", None)],
    )
