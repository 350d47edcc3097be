"""Helpers that build extract deliveries for tests. All injected data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import make_arrow_table
from voltmart.scratch import ScratchDir
from voltmart.sources.extracts import SCHEMAS, Extracts
from voltmart.sources.parameters import SOURCE_KEYS
from voltmart.storage import join_path

NEVER_NULL = {"vintage", "row_pos", "dataset"}
SKEWED_COLUMNS = {
    "demanda_medio": ["nombre_barra", "barra_proyeccion"],
    "demanda_alto": ["nombre_barra"],
    "centrales": ["centralnombre", "id_propietario"],
    "instalaciones": ["id_central"],
    "ft_aplicadas": ["id_instalacion"],
    "ft_aplicada_datos": ["id_ftaplicada"],
    "fuel_registry": ["id", "name"],
    "declarations_stocks": ["facility_id", "coordinated_id"],
}
EDGE_CASE_VALUES = {
    "medidahoraria2": [math.nan, math.inf, -math.inf, -0.0, 0.0],
    "tag_mes": ["", " marzo ", "Enero\n", "enero,febrero"],
    "hora": [0, -1, 2**40],
    "reg_num": [0, 13, -1],
    "reg_rom_": ["", "I,II", " iv "],
    "fta_datovalortexto": [
        "12,5\n",
        "٣",
        "1234567890",
        "-4",
        "29-02-2023",
        "29/02/2024",
        "01-02/2013",
        "1799-12-31",
    ],
    "name": ["", " - ", "Ñandú", "ñandú"],
    "centralnombre": ["", "ÑANDÚ", "nandu."],
    "id": [2**31 - 1, 2**31, -(2**31), -(2**31) - 1],
}


def create_warehouse_for_job(spark: SparkSession, extracts: Extracts, job: str) -> str:
    """Create a warehouse root with the job's sources at the paths the delivery's parameter records expect."""
    root = ScratchDir(spark, "test-warehouse").path()
    extracts.unpack(
        {source: join_path(root, "raw", source) for source in SOURCE_KEYS[job]}
    )
    return root


def write_empty_delivery(output_dir: Path) -> str:
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, []), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def write_dirty_delivery(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy a delivery, injecting nulls, duplicates, edge-case values, and hot keys that cover a third of a table."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name != "job_params":
            table = pa.Table.from_pylist(
                _inject_dirty_data(
                    table.to_pylist(), SKEWED_COLUMNS.get(table_name, []), rng
                ),
                table.schema,
            )
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _inject_dirty_data(
    rows: list[dict], skewed_columns: list[str], rng: random.Random
) -> list[dict]:
    hot_keys = {
        column: next(row[column] for row in rows if row[column] is not None)
        for column in skewed_columns
    }
    for row in rows:
        for column in [column for column in row if column not in NEVER_NULL]:
            if rng.random() < 0.03:
                row[column] = None
            elif column in EDGE_CASE_VALUES and rng.random() < 0.05:
                row[column] = rng.choice(EDGE_CASE_VALUES[column])
            elif column in hot_keys and rng.random() < 1 / 3:
                row[column] = hot_keys[column]
    rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
    if "row_pos" in rows[0]:
        for position, row in enumerate(rows):
            row["row_pos"] = 3 * position
    rng.shuffle(rows)
    return rows
