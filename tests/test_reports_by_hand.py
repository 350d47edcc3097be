"""Test reports against hand-computed results on a small synthetic delivery that covers ties and boundary cases."""

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.deliveries import write_empty_delivery
from tests.support import make_arrow_table, assert_rows_equal
from voltmart.cli import QUERIES
from voltmart.plans.demand.forecasts import HIGH, MEASURE_COLUMN, MEDIUM
from voltmart.sources.extracts import SCHEMAS


def make_row_dicts(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def make_demand_rows(*rows, **overrides):
    defaults = {
        "barra_proyeccion": "P",
        "reg_num": 1,
        "ano": 2030,
        "vintage": 2023,
    } | overrides
    return make_row_dicts(
        f"nombre_barra tag_mes hora {MEASURE_COLUMN} ano", *rows, **defaults
    )


CONCEPTS = (312, 744, 783, 803, 844, 846, 847)
# Sheets 1 and 2 belong to plants 1 and 2, sheets 3 and 4 to the units of plant 1, and sheet 5 to the unit of plant 2.
ENTRIES = [
    *[
        (1, 844, "100"),
        (1, 846, "90,5"),
        (1, 846, "1"),
        (1, 803, "29/02/2020"),
        (1, 312, " Maule"),
    ],
    *[(1, 783, "A; B;A;"), (1, 744, " Operativa")],
    *[
        (2, 844, "100"),
        (2, 846, " 90.5 "),
        (2, 803, "2022-01-31"),
        (2, 312, None),
        (2, 312, "late"),
        (2, 744, " "),
    ],
    *[
        (2, 847, "1.234,5"),
        (3, 844, "60"),
        (4, 844, "45"),
        (5, 844, "105,001"),
        (None, 744, "lost"),
    ],
]
DELIVERY = {
    "demanda_medio": [
        *make_demand_rows(
            ("A", "Enero", 1, 10),
            ("A", "Enero", 1, 8),
            ("A", "Enero", 2, 14),
            ("A", "Enero", 4, 20),
        ),
        *make_demand_rows(
            ("A", "Enero", 5, math.nan),
            ("A", "Febrero", 1, 16),
            ("A", "FEBRERO ", 2, 20),
        ),
        *make_demand_rows(("B", "Enero", 2, 6), ("B", "Enero", 25, 2)),
        *make_demand_rows((None, "Enero", 1, 4), reg_num=None),
        *make_demand_rows(
            ("A", "Enero", 1, 11, 2030),
            ("A", "Enero", 1, 9, 2031),
            ("A", "Enero", 1, 5, 2033),
            vintage=2021,
        ),
    ],
    "demanda_alto": make_demand_rows(
        ("A", "Enero", 1, 9), ("A", "Enero", 2, 17), ("A", "Enero", 3, 1)
    ),
    "centrales": make_row_dicts(
        "id_central centralnombre centralnemotecnico id_propietario id_centrocontrol id_coordinado id_comuna "
        "id_centraltipo",
        *[(1, "Alfa", "A", 10, 11, 20, 30, 40)] * 2,
        (2, "Alfa", None, 11, 99, None, 30, 40),
        (3,),
        (None, "Nula"),
    ),
    "empresas": make_row_dicts(
        "id_empresa empresanombre", (10, "Ándes"), (10, "Andes"), (11, "Costa")
    ),
    "instalaciones": make_row_dicts(
        "id_instalacion id_central id_instalaciontipo",
        *[
            (101, 1, 3),
            (102, 1, 4),
            (102, 1, 4),
            (103, 1, 4),
            (201, 2, 3),
            (202, 2, 4),
            (401, 4, 4),
            (900, None, 1),
        ],
    ),
    "ft_aplicadas": make_row_dicts(
        "id_ftaplicada id_instalacion",
        (1, 101),
        (2, 201),
        (3, 102),
        (4, 103),
        (5, 202),
        (6, None),
    ),
    "ft_aplicada_datos": make_row_dicts(
        "row_pos id_ftaplicada id_fte_dato fta_datovalortexto",
        *((pos, *entry) for pos, entry in enumerate(ENTRIES)),
    ),
    "plant_catalog": [
        *make_row_dicts(
            "id_grupo gruponombre", (20, "Sur"), (None, "Sin grupo"), dataset="grupos"
        ),
        *make_row_dicts("id_comuna comunanombre", (30, "Talca"), dataset="comunas"),
        *make_row_dicts(
            "id_centraltipo centraltiponombre", (40, "Solar"), dataset="centrales_tipos"
        ),
        *make_row_dicts(
            "id_fte_dato id_datotecnico",
            *zip(CONCEPTS, CONCEPTS),
            dataset="ft_estandar_datos",
        ),
        *make_row_dicts(
            "id_datotecnico id_concepto",
            *zip(CONCEPTS, CONCEPTS),
            dataset="datos_tecnicos",
        ),
        *make_row_dicts(
            "id_concepto conceptonombre",
            (744, "Estado"),
            (744, "Status"),
            dataset="conceptos",
        ),
    ],
    "fuel_registry": make_row_dicts(
        "dataset id name register_status power_plant_id",
        *[
            ("power_stations", 1, "x"),
            ("gas_pipelines", 1, "x"),
            ("power_stations", 2, "a"),
            ("power_stations", 2),
        ],
        *[
            ("gnl_terminals", 3, "b"),
            ("gas_pipelines", 3, "B"),
            ("gas_pipelines", None, "no id"),
        ],
        *[("power_stations", 4, "same")] * 2,
        *[("coordinated", 1, "Zeta", "A"), ("coordinated", 1, "Alfa", "I")],
        *[("power_plant", 7, "U"), ("configurations", 5, "c", None, 7)],
    ),
    "fuel_catalog": make_row_dicts(
        "dataset id name declarations_groups_type_id titles_stocks_report_id",
        *[
            ("fuels_types", 1, "Gas"),
            ("declarations_groups", 1, "G"),
            ("titles_stocks_reports", 1, "T"),
        ],
        *[
            ("declarations_stocks_types", 1, None, 1, 1),
            ("declarations_stocks_types", 2, None, 1, 9),
        ],
    ),
    "declarations_stocks": make_row_dicts(
        "id stock_date quantity coordinated_id facility_id configuration_id stocks_type_id",
        *[(1, date(2024, 1, 1), 10, 1, 3, 5, 1)] * 2,
        (2, date(2024, 1, 1), 7, 1, 3, 5, 1),
        (3, date(2024, 1, 3), -1, 1, 3, 5, 1),
        (4, date(2024, 1, 1), 5, 8, None, None, 2),
        fuels_type_id=1,
        declared_at=datetime(2024, 1, 4),
    ),
}

NET_POWER = Decimal("90.5")
# Filter condition and selected columns for reports that are only partially compared.
REPORT_SELECTIONS = {
    "demand_regional_rollup": (
        f"vintage = 2023 and escenario = '{MEDIUM}'",
        "* except (escenario, vintage, ano)",
    ),
    "demand_scenario_gap": ("vintage = 2023", "*"),
    "demand_vintage_revision": (
        "nombre_barra = 'A' and ano = 2030",
        "* except (nombre_barra, ano)",
    ),
    "demand_coincident_peak": ("vintage = 2023", "*"),
    "demand_monthly_matrix": (
        "vintage = 2023",
        "escenario",
        "nombre_barra",
        "slots",
        "enero",
        "febrero",
        "marzo",
    ),
    "plant_profile_by_id": (
        "true",
        "id_central",
        "cantidad_unidades",
        "c311",
        "c312",
        "c846",
    ),
    "plant_attribute_coverage": ("id_concepto in (311, 312, 744)", "*"),
}
EXPECTED = {
    "demand_regional_rollup": [
        *[
            (3, 1, "P", "A", 6, 1, 88.0, 20.0),
            (3, 1, "P", "B", 2, 1, 8.0, 6.0),
            (3, None, "P", None, 1, 0, 4.0, 4.0),
        ],
        *[(2, 1, "P", None, 8, 2, 96.0, 20.0), (2, None, "P", None, 1, 0, 4.0, 4.0)],
        *[(1, 1, None, None, 8, 2, 96.0, 20.0), (1, None, None, None, 1, 0, 4.0, 4.0)],
        (0, None, None, None, 9, 2, 100.0, 20.0),
    ],
    "demand_scenario_gap": [
        (2023, "A", 2030, 2, 3, 1, 1, 2.0, 3.0),
        (2023, "B", 2030, 0, 1, 0, 0, None, None),
    ],
    "demand_vintage_revision": [
        (MEDIUM, 2021, 11.0, None, None, None),
        (MEDIUM, 2023, 88 / 6, 2021, 11.0, 8 / 6),
        (HIGH, 2023, 9.0, None, None, None),
    ],
    # Three hours tie at a combined load of 20; the earliest is selected.
    "demand_coincident_peak": [
        (MEDIUM, 2023, "P", 2030, 20.0, 1, 2, 26.0, 20 / 26),
        (HIGH, 2023, "P", 2030, 17.0, 1, 2, 17.0, 1.0),
    ],
    "demand_monthly_matrix": [
        (MEDIUM, "A", 5, 44 / 3, 18.0, None),
        (MEDIUM, "B", 1, 6.0, None, None),
        (HIGH, "A", 3, 9.0, None, None),
    ],
    # The increase of 6 from hour 2 to hour 4 is not a ramp because hour 3 is missing.
    "demand_hourly_ramps": [
        (MEDIUM, 2023, "A", 2030, 2, 4.0, 4.0, 1, 2),
        (HIGH, 2023, "A", 2030, 2, 8.0, -16.0, 1, 2),
    ],
    "demand_trend_extension": [
        (MEDIUM, 2021, "A", 2034 + step, 3, -2.0, 3.0 - 2 * step) for step in range(5)
    ],
    "plant_master_dimension": [
        (1, "Alfa", "A", "Costa", "Andes", "Sur", "Talca", "Solar"),
        (2, "Alfa", None, None, "Costa", None, "Talca", "Solar"),
        (3, *[None] * 7),
    ],
    "plant_profile_by_id": [
        (1, 2, None, " Maule", "90,5"),
        (2, 1, None, None, " 90.5 "),
        (3, 0, None, None, None),
    ],
    "technical_sheet_fact": [
        (*ids, 3, 744, label, text)
        for *ids, text in [(6, 1, 101, 1, " Operativa"), (12, 2, 201, 2, " ")]
        for label in ("Estado", "Status")
    ],
    "plant_reference_integrity": [
        ("centrales.id_centrocontrol", 5, 2, 1, 0, 2),
        ("centrales.id_propietario", 5, 2, 0, 2, 5),
        ("centrales.id_coordinado", 5, 3, 0, 0, 5),
        ("centrales.id_comuna", 5, 2, 0, 0, 3),
        ("centrales.id_centraltipo", 5, 2, 0, 0, 3),
        ("instalaciones.id_central", 8, 1, 1, 4, 11),
        ("ft_aplicadas.id_instalacion", 6, 1, 0, 1, 6),
        ("ft_aplicada_datos.id_ftaplicada", 18, 1, 0, 0, 17),
        ("ft_aplicada_datos.id_fte_dato", 18, 0, 0, 0, 18),
        ("ft_estandar_datos.id_datotecnico", 7, 0, 0, 0, 7),
        ("datos_tecnicos.id_concepto", 7, 0, 6, 1, 2),
    ],
    "plant_unit_count_check": [(1, "Alfa", 2, 7, 1), (2, "Alfa", 1, 7, 1)],
    "plant_attribute_coverage": [
        *[(40, 311, 2, 0, 0, 0.0), (40, 312, 2, 2, 1, 0.5), (40, 744, 2, 2, 1, 0.5)],
        *((None, concept, 1, 0, 0, 0.0) for concept in (311, 312, 744)),
    ],
    # A difference of exactly 5% is within tolerance; one more kilowatt is a mismatch.
    "plant_unit_capacity_check": [
        (1, 2, 2, 105, 100, "match"),
        (2, 1, 1, Decimal("105.001"), 100, "mismatch"),
        (4, 1, 0, None, None, "incomplete"),
    ],
    "plant_typed_attributes": [
        (1, "operativa", 100, None, NET_POWER, None, date(2020, 2, 29), 0),
        (2, None, 100, None, NET_POWER, None, date(2022, 1, 31), 1),
        (3, *[None] * 6, 0),
    ],
    "capacity_cube": [
        *[
            (0, "maule", 40, 1, 1, NET_POWER),
            (0, None, 40, 1, 1, NET_POWER),
            (0, None, None, 1, 0, None),
        ],
        *[(1, "maule", None, 1, 1, NET_POWER), (1, None, None, 2, 1, NET_POWER)],
        *[
            (2, None, 40, 2, 2, 181),
            (2, None, None, 1, 0, None),
            (3, None, None, 3, 2, 181),
        ],
    ],
    "owner_capacity_ranking": [
        (40, 1, 10, 1, NET_POWER, 0.5),
        (40, 2, 11, 1, NET_POWER, 0.5),
    ],
    "capacity_timeline": [
        (40, 2020, 1, NET_POWER, NET_POWER),
        (40, 2022, 1, NET_POWER, 181),
    ],
    "bus_supply_margin": [
        (scenario, bus, 2030, peak, 1, 45.25, 45.25 / peak)
        for scenario, bus, peak in [
            (MEDIUM, "A", 20.0),
            (MEDIUM, "B", 6.0),
            (HIGH, "A", 17.0),
        ]
    ],
    "facility_id_collisions": [
        (1, "gas_pipelines,power_stations", 1, "shared"),
        (2, "power_stations", 2, "renamed"),
        (3, "gas_pipelines,gnl_terminals", 2, "collision"),
    ],
    "stock_fact_load": [
        (1, date(2024, 1, 1), 10, "Zeta", "B", "Gas", "G", "T", "U"),
        (2, date(2024, 1, 1), 7, "Zeta", "B", "Gas", "G", "T", "U"),
        (3, date(2024, 1, 3), -1, "Zeta", "B", "Gas", "G", "T", "U"),
        (4, date(2024, 1, 1), 5, None, None, "Gas", None, None, None),
    ],
    # The January 3 balance is forward-filled for six days, through January 9.
    "stock_daily_balance": [
        (1, 1, date(2024, 1, day), 7 if day < 3 else -1, 1, int(day not in (1, 3)))
        for day in range(1, 10)
    ],
    "dimension_usage_audit": [
        ("company", 8, "unknown", 1),
        *(("facility", key, "unused", 2) for key in (1, 2, 4)),
    ],
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    delivery_dir = write_empty_delivery(tmp_path_factory.mktemp("by-hand"))
    for table, rows in DELIVERY.items():
        columns = make_arrow_table(SCHEMAS[table], []).column_names
        arrow_table = make_arrow_table(
            SCHEMAS[table], ([row.get(column) for column in columns] for row in rows)
        )
        pq.write_table(arrow_table, f"{delivery_dir}/{table}.parquet")
    return delivery_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, delivery, name):
    condition, *columns = REPORT_SELECTIONS.get(name, ("true", "*"))
    assert_rows_equal(
        QUERIES[name](spark, delivery).filter(condition).selectExpr(*columns),
        EXPECTED[name],
    )
