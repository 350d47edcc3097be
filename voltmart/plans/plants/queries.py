"""Plant jobs and reports that run on the source extracts in ``data_dir``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from voltmart.operators.columns import drop_columns
from voltmart.plans.demand.forecasts import union_scenarios
from voltmart.plans.plants import attributes, capacity, models, profile, quality
from voltmart.scratch import ScratchDir
from voltmart.sinks.tables import publish_scratch_table, write_dataset
from voltmart.sources.extracts import DELIVERY_DATE, Extracts
from voltmart.sources.parameters import (
    PLANT_SOURCE_KEYS,
    get_job_config,
    create_config_record,
    build_raw_source_paths,
)
from voltmart.sources.parquet import read_dataset

DATABASE = "dw_dev_plants"
FIRST_SHEET_MONTH = date(2021, 1, 1)
# Columns excluded from an export by default.
EXPORT_EXCLUSIONS = (
    "centraldescripcion",
    "id_centrocontrol",
    "CentralNombre",
    "ID_Concepto2",
    "ConceptoNombre",
    "FTA_DatoValorTexto",
)


def _load_profile(
    spark: SparkSession, data_dir: str, table: str, **flags: bool
) -> DataFrame:
    target_params = {
        "ruta_destino": f"dev/{table}",
        "table": table,
        "write_mode": "overwrite",
        "database": DATABASE,
    }
    config_records = create_config_record(
        spark,
        "centrales_dev",
        build_raw_source_paths(PLANT_SOURCE_KEYS) | target_params | flags,
    )
    config = get_job_config(
        config_records, "centrales_dev", ScratchDir(spark, "plants").path()
    )
    Extracts(spark, data_dir).unpack(config.paths(PLANT_SOURCE_KEYS))
    return profile.run_plant_job(spark, config).read(spark)


def plant_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plant job from its eleven source folders, and read the 39-column profile back."""
    return _load_profile(spark, data_dir, "perfil_centrales")


def plant_profile_corrected_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plant job grouped by id instead of name, with column names sanitized for any catalog."""
    return _load_profile(
        spark,
        data_dir,
        "perfil_centrales_corregido",
        corrected_rules=True,
        sanitize_columns=True,
    )


def plant_master_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plant dimension with exactly one row per plant id."""
    return profile.build_master_dimension(Extracts(spark, data_dir))


def plant_profile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile attributes and distinct unit counts per plant id, keeping plants with the same name separate."""
    return profile.build_profile_by_id(Extracts(spark, data_dir))


def plant_export_excluding_columns(
    spark: SparkSession, data_dir: str, excluded: Collection[str] = EXPORT_EXCLUSIONS
) -> DataFrame:
    """Export the plant extract without the ``excluded`` columns (matched by exact name), and read the files back."""
    path = ScratchDir(spark, "plants").path("export")
    write_dataset(
        drop_columns(Extracts(spark, data_dir)["centrales"], excluded),
        path,
        "overwrite",
    )
    return read_dataset(spark, path)


def technical_sheet_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every sheet value with its installation, plant and labelled concept as a long-format fact table."""
    return publish_scratch_table(
        attributes.sheet_fact(Extracts(spark, data_dir)), DATABASE, "fact_ficha_tecnica"
    )


def plant_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values, where keeping the first discards a later entry."""
    return attributes.find_attribute_conflicts(Extracts(spark, data_dir))


def plant_status_monthly(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_DATE
) -> DataFrame:
    """Report plants by month-end operating status for each complete month before ``as_of``."""
    last_month_end = as_of.replace(day=1) - timedelta(days=1)
    return attributes.status_by_month(
        Extracts(spark, data_dir), FIRST_SHEET_MONTH, last_month_end
    )


def attribute_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly sketches per concept, and estimate distinct value and sheet counts from the sketches alone."""
    sketches = publish_scratch_table(
        attributes.build_yearly_sketches(Extracts(spark, data_dir)),
        DATABASE,
        "resumen_anual_conceptos",
    )
    return attributes.estimate_distinct_counts(sketches)


def plant_reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null-key, orphaned and fanned-out rows for every join in the plant job."""
    return quality.check_join_integrity(Extracts(spark, data_dir))


def plant_profile_dropped_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants missing from the profile, with the reason each was dropped."""
    return quality.find_dropped_plants(Extracts(spark, data_dir))


def plant_unit_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants whose distinct unit count differs from the profile's count for their name."""
    return quality.find_unit_count_mismatches(Extracts(spark, data_dir))


def plant_attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each profile attribute per plant type."""
    return quality.compute_attribute_coverage(Extracts(spark, data_dir))


def plant_unit_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each plant's gross capacity with the sum over its units."""
    return quality.check_unit_capacity(Extracts(spark, data_dir))


def plant_typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's status, capacities and start date as typed columns."""
    return capacity.typed_attributes(Extracts(spark, data_dir))


def plant_sheet_contradictions(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_DATE
) -> DataFrame:
    """Find plants with inconsistent sheet values, such as net capacity above gross capacity."""
    return quality.find_rule_violations(plant_typed_attributes(spark, data_dir), as_of)


def capacity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plant counts and net capacity by region and plant type, with all subtotals."""
    return capacity.capacity_by_region_and_type(Extracts(spark, data_dir))


def owner_capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten owners by capacity for each plant type, with their market shares."""
    return capacity.top_owners_by_capacity(Extracts(spark, data_dir))


def capacity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute added and cumulative net capacity per year and plant type."""
    return capacity.capacity_by_year(Extracts(spark, data_dir))


def bus_supply_margin(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_DATE
) -> DataFrame:
    """Compare the net capacity at each bus with its peak demand in last year's forecasts."""
    sources = Extracts(spark, data_dir)
    return capacity.compute_supply_margin(
        sources, union_scenarios(sources), as_of.year - 1
    )


def plant_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's neighbours within two kilometres, to detect shared sites and duplicate registrations."""
    return capacity.find_nearby_plants(Extracts(spark, data_dir))


def plant_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each plant's type from its description, and return it alongside the registered type."""
    scratch = ScratchDir(spark, "plants")
    features = scratch.store(
        models.build_description_features(Extracts(spark, data_dir))
    )
    return models.classify_types(features, scratch.path("type_model"))


def plant_net_capacity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each plant's net capacity from its gross capacity and type, and return it alongside the reported value."""
    scratch = ScratchDir(spark, "plants")
    features = scratch.store(models.build_capacity_features(Extracts(spark, data_dir)))
    return models.impute_net_capacity(features, scratch.path("net_capacity_model"))
