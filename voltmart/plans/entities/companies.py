"""Company graph analysis: operating clusters, control hierarchy and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from voltmart.functions.text import fold_name
from voltmart.operators.graph import connected_components, find_roots_and_depths
from voltmart.operators.joins import lookup_join
from voltmart.operators.reshape import deduplicate_keep_first


def _distinct_company_ids(plants: DataFrame) -> DataFrame:
    return (
        plants.selectExpr(
            "explode(array(id_propietario, id_centrocontrol)) as id_empresa"
        )
        .dropna()
        .distinct()
    )


def find_operating_clusters(plants: DataFrame) -> DataFrame:
    """Group companies into connected components, with an edge between each plant's owner and its control centre."""
    clusters = connected_components(
        _distinct_company_ids(plants),
        plants.select("id_propietario", "id_centrocontrol"),
    )
    return clusters.toDF("id_empresa", "cluster_id", "cluster_size")


def build_control_hierarchy(plants: DataFrame) -> DataFrame:
    """Return each company's parent, root and depth. The parent is the other company controlling the most of its plants."""
    externally_controlled = plants.filter(
        "id_central is not null and id_propietario != id_centrocontrol"
    )
    candidates = externally_controlled.groupBy(
        col("id_propietario").alias("id_empresa"), "id_centrocontrol"
    )
    candidates = candidates.agg(
        (-count_distinct("id_central")).alias("most_plants_first")
    )
    parents = deduplicate_keep_first(
        candidates, ["id_empresa"], ["most_plants_first", "id_centrocontrol"]
    )
    companies = _distinct_company_ids(plants).join(parents, "id_empresa", "left")
    hierarchy = find_roots_and_depths(
        companies.select("id_empresa", "id_centrocontrol")
    )
    return hierarchy.toDF("id_empresa", "parent_id", "root_id", "depth")


def resolve_identities(company_register: DataFrame) -> DataFrame:
    """Assign one ``entity_id`` to company ids that are transitively connected by shared normalized names.

    Each id is linked to the smallest id for each of its names, which yields the same components as linking all pairs.
    """
    records = company_register.filter("id is not null")
    names = (
        records.select("id", fold_name("name").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    edges = lookup_join(
        names, names.groupBy("name").agg(F.min("id").alias("first_id")), "name", "inner"
    )
    entities = connected_components(
        records.select("id").distinct(), edges.select("id", "first_id")
    )
    return entities.toDF("id", "entity_id", "entity_size")
