"""Read Parquet extracts by path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.parallel import parallel_map
from voltmart.storage import join_path

VINTAGE_PARTITION_KEY = "year"


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path``, merging schemas by column name. Columns missing from a file are read as null."""
    return spark.read.option("mergeSchema", True).parquet(path)


def read_datasets(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Open all of a job's sources up front, so that a missing source fails the job before anything is written."""
    return dict(
        zip(
            paths,
            parallel_map(spark, lambda path: read_dataset(spark, path), paths.values()),
        )
    )


def get_vintage_path(root: str, vintage: int) -> str:
    """Return a vintage's partition path. Reading a missing path fails, whereas a filter would return no rows."""
    return join_path(root, f"{VINTAGE_PARTITION_KEY}={vintage}")


def read_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Read all vintage partitions under ``root``, renaming the partition column to ``vintage``."""
    return read_dataset(spark, root).withColumnRenamed(VINTAGE_PARTITION_KEY, "vintage")


def with_file_row_order(scan_df: DataFrame, col_name: str) -> DataFrame:
    """Add a column that numbers the rows of a Parquet scan in file order, unless the column already exists.

    The value is the row's index within its file, offset by the row count of all files whose paths sort earlier. Using
    the path itself would add a column several times as wide as the rest of the row to every downstream join and sort.
    """
    if col_name in scan_df.columns:
        return scan_df
    indexed = scan_df.withColumns(
        {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )
    row_counts = indexed.groupBy("_file").agg((F.max("_row") + 1).alias("rows"))
    offsets = row_counts.select(
        "_file",
        (F.sum("rows").over(Window.orderBy("_file")) - col("rows")).alias("_start"),
    )
    numbered = lookup_join(indexed, broadcast_if_small(offsets), "_file").withColumn(
        col_name, col("_start") + col("_row")
    )
    return numbered.drop("_file", "_row", "_start")
