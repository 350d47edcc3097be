"""Stable 32-bit surrogate keys for the members of the fuel registers.

Each register assigns its own ids, and some are wider than 32 bits. Surrogate keys keep facilities that share
an id distinct, and no member is dropped because its id overflows.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, try_element_at, zeroifnull

from voltmart.functions.numbers import strict_int32
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.ranks import with_row_numbers
from voltmart.plans.fuel.dimensions import FACILITY_SOURCES
from voltmart.scratch import ScratchDir
from voltmart.sinks.catalog import Target
from voltmart.sinks.tables import write_table
from voltmart.storage import exists

# Maps each source register to its dimension.
DIMENSIONS = {
    "coordinated": "company",
    **dict.fromkeys(FACILITY_SOURCES, "facility"),
    "power_plant": "unit",
    "configurations": "configuration",
}
KEY_MAP_SCHEMA = (
    "dimension string, dataset string, id bigint, surrogate_key int, first_load int"
)
_NATURAL_KEY = ["dataset", "id"]


def extend_key_map(registry: DataFrame, target: Target, load_id: int) -> None:
    """Append new ``registry`` members to the key map, assigning each dimension's next keys in dataset and id order.

    Existing rows are never rewritten, so keys are stable and rerunning a load is idempotent.
    """
    spark = registry.sparkSession
    existing_keys = spark.read.schema(KEY_MAP_SCHEMA).parquet(
        *[target.path] if exists(spark, target.path) else []
    )
    dimension = try_element_at(
        create_map(*map(lit, chain(*DIMENSIONS.items()))), "dataset"
    )
    members = (
        registry.select(dimension.alias("dimension"), *_NATURAL_KEY).dropna().distinct()
    )
    with ScratchDir(spark, "key-map") as scratch:
        new_members = with_row_numbers(
            members.join(existing_keys, _NATURAL_KEY, "anti"),
            "dimension",
            _NATURAL_KEY,
            "number",
            scratch,
        )
        max_keys = existing_keys.groupBy("dimension").agg(
            F.max("surrogate_key").alias("taken")
        )
        key_offsets = broadcast_if_small(max_keys, scratch=scratch)
        new_keys = lookup_join(new_members, key_offsets, "dimension").withColumn(
            "key", zeroifnull("taken") + col("number")
        )
        surrogate_key = strict_int32("key").alias("surrogate_key")
        write_table(
            new_keys.select(
                "dimension",
                *_NATURAL_KEY,
                surrogate_key,
                lit(load_id).alias("first_load"),
            ),
            target,
            "append",
        )
