"""Tests for physical plan structure, which determines how the jobs perform on a large cluster."""

import re

import pytest

from tests.support import data_dir, get_executed_plan
from voltmart.plans.demand import quality, reports
from voltmart.plans.demand.fact import build_demand_fact
from voltmart.plans.demand.forecasts import union_scenarios
from voltmart.plans.fuel import dimensions
from voltmart.plans.plants import attributes, capacity, profile
from voltmart.plans.stocks import fact
from voltmart.sources.extracts import Extracts


@pytest.fixture
def extracts(spark, configure):
    """Return the extracts with automatic broadcast joins disabled to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Extracts(spark, data_dir("sf0.001"))


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_demand_fact_requires_no_shuffle(extracts):
    plan = get_executed_plan(
        build_demand_fact(union_scenarios(extracts).filter("vintage = 2023"))
    )
    assert "Exchange" not in plan and plan.count("EqualTo(vintage,2023)") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(extracts):
    (scan,) = find_file_scans(
        get_executed_plan(dimensions.companies(extracts).rows), "fuel_registry"
    )
    assert (
        "EqualTo(dataset,coordinated)" in scan and "EqualTo(register_status,A)" in scan
    )
    assert "updated_at" not in scan


@pytest.mark.parametrize(
    "report",
    [
        reports.scenario_gap,
        reports.coincident_peak,
        reports.regional_rollup,
        reports.hourly_ramps,
    ],
)
def test_demand_reports_scan_once_without_joins(extracts, report):
    plan = get_executed_plan(report(union_scenarios(extracts)))
    (scan,) = find_file_scans(plan, "demanda_alto")
    assert "nota" not in scan and "Join" not in plan


@pytest.mark.parametrize(
    "build", [profile.plant_profile, capacity.typed_attributes, attributes.sheet_fact]
)
def test_sheet_entries_are_scanned_once_and_only_size_checked_catalog_is_broadcast(
    extracts, build
):
    plan = get_executed_plan(build(extracts))
    (scan,) = find_file_scans(plan, "ft_aplicada_datos")
    assert "fecha_registro" not in scan
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Window|SinglePartition", plan)


def test_declarations_are_shuffled_once_when_dimensions_are_small(extracts):
    assert (
        get_executed_plan(fact.build_stock_fact(extracts)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_find_outliers_sorts_groups_once_for_median_and_once_for_deviation(extracts):
    plan = get_executed_plan(quality.find_outliers(union_scenarios(extracts)))
    assert plan.count("sort_array(") == 2 and plan.count("Exchange") == 1
