"""Entry points that match and group companies and plants from the source extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.entities import companies, stations
from voltmart.sources.extracts import Extracts


def company_operating_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of companies connected by operating each other's plants."""
    return companies.find_operating_clusters(Extracts(spark, data_dir)["centrales"])


def company_control_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hierarchy dimension of the control centres above each company."""
    return companies.build_control_hierarchy(Extracts(spark, data_dir)["centrales"])


def company_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable key to all ids that refer to the same company."""
    return companies.resolve_identities(Extracts(spark, data_dir)["coordinated"])


def plant_facility_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each power station to the registered plant with the same normalized name, if the match is unique."""
    sources = Extracts(spark, data_dir)
    return stations.build_crosswalk(sources["power_stations"], sources["centrales"])


def plant_facility_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of station and plant names within an edit distance of two."""
    sources = Extracts(spark, data_dir)
    return stations.fuzzy_match_names(sources["power_stations"], sources["centrales"])
