"""Match the fuel system's power stations to the plant register by name, since their ids are unrelated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from voltmart.functions.text import fold_name
from voltmart.operators.joins import with_child_count, lookup_join
from voltmart.operators.similarity import edit_distance_join
from voltmart.scratch import ScratchDir

MAX_EDIT_DISTANCE = 2


def build_crosswalk(stations: DataFrame, plants: DataFrame) -> DataFrame:
    """Count the plants that share a normalized name with each station, and return the plant id for unique matches.

    Many stations and plants can share a placeholder name, so a many-to-many join is avoided. Single-name plants and
    plants matching a station's most common name can't be double-counted, so they are pre-aggregated by name.
    Only multi-name plants that match one of a station's less common names are joined row by row.
    """
    scratch = ScratchDir(plants.sparkSession, "crosswalk")
    plant_names = plants.select("id_central", fold_name("centralnombre").alias("name"))
    plant_names = plant_names.filter("id_central is not null and name != ''").distinct()
    plant_names = scratch.store(
        with_child_count(plant_names, plant_names, "id_central", "names")
    )
    counts_by_name = plant_names.groupBy("name").agg(
        expr("count_if(names = 1) as sole"),
        expr("count_if(names > 1) as shared"),
        expr("min(id_central) as first"),
    )

    station_names = stations.filter("id is not null").select(
        col("id").alias("station_id"), fold_name("name").alias("name")
    )
    station_names = scratch.store(
        lookup_join(station_names.distinct(), counts_by_name, "name")
    )
    base_counts = station_names.groupBy("station_id").agg(
        expr("zeroifnull(sum(sole) + max(shared)) as counted"),
        expr("max(struct(shared, name)).name as commonest"),
        expr("min(first) as first"),
    )

    multi_name_plants = plant_names.filter("names > 1").select("name", "id_central")
    less_common_names = lookup_join(
        station_names,
        base_counts.select("station_id", "commonest"),
        "station_id",
        "inner",
    ).filter("name != commonest")
    matches = lookup_join(less_common_names, multi_name_plants, "name", "inner")
    additional_matches = lookup_join(
        matches,
        multi_name_plants.toDF("commonest", "id_central"),
        ["commonest", "id_central"],
        "anti",
    )
    additional_counts = additional_matches.groupBy("station_id").agg(
        count_distinct("id_central").alias("others")
    )

    totals = base_counts.join(additional_counts, "station_id", "left").withColumn(
        "candidates", expr("counted + zeroifnull(others)")
    )
    return totals.selectExpr(
        "station_id",
        "candidates",
        "case candidates when 0 then 'unmatched' when 1 then 'matched' else 'ambiguous' end as verdict",
        "if(candidates = 1, first, null) as id_central",
    )


def fuzzy_match_names(
    stations: DataFrame, plants: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return all pairs of normalized station and plant names within an edit distance of ``max_distance``."""

    def get_normalized_names(df: DataFrame, column: str, alias: str) -> DataFrame:
        return (
            df.select(fold_name(column).alias(alias))
            .filter(col(alias) != "")
            .distinct()
        )

    station_names = get_normalized_names(stations, "name", "station_name")
    plant_names = get_normalized_names(plants, "centralnombre", "plant_name")
    return edit_distance_join(station_names, plant_names, max_distance)
