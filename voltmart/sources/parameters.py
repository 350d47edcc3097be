"""Job parameter records: one row per ``<job>_<stage>`` key, with the job's settings as a JSON object."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from voltmart.functions.names import sql_text
from voltmart.functions.text import parse_json_object, token_at
from voltmart.sinks.audit import extract_stage
from voltmart.sinks.tables import WRITE_MODES
from voltmart.sources.extracts import SCHEMAS
from voltmart.storage import resolve_under_root

# Config keys that hold the path of each source and each fuel dimension.
DEMAND_SOURCE_KEYS = {
    "demanda_medio": "ruta_origen_medio",
    "demanda_alto": "ruta_origen_alto",
}
PLANT_SOURCE_KEYS = {
    source.lower(): f"S3_origin_{source}"
    for source in (
        "comunas",
        "Datos_Tecnicos",
        "FT_Aplicada_Datos",
        "FT_Aplicadas",
        "FT_Estandar_Datos",
        "Centrales",
        "Centrales_Tipos",
        "Conceptos",
        "Empresas",
        "Grupos",
        "Instalaciones",
    )
}
FUEL_SOURCE_KEYS = {
    source: f"S3_origin_{source}"
    for source in (
        "coordinated",
        "power_stations",
        "gas_pipelines",
        "gnl_terminals",
        "power_plant",
        "configurations",
        "fuels_types",
        "declarations_groups",
        "titles_stocks_reports",
        "declarations_stocks_types",
    )
}
UNUSED_FUEL_SOURCE_KEYS = {
    source: f"S3_origin_{source}"
    for source in ("declarations_stocks", "supplies_fuels_groups")
}
FUEL_TARGET_KEYS = {
    table: (key, f"{key}_staging")
    for table, key in (
        ("dim_scvic_empresas", "S3_dest_dim_empresas_combustibles"),
        ("dim_scvic_centrales", "S3_dest_dim_centrales_combustibles"),
        ("dim_scvic_combustibles", "S3_dest_dim_tipos_combustibles"),
        ("dim_scvic_tipos_stock", "S3_dest_dim_tipos_stock"),
        ("dim_scvic_unidad_generadora", "S3_dest_dim_Unidad_Generadora"),
    )
}
SOURCE_KEYS = {
    "demanda": DEMAND_SOURCE_KEYS,
    "centrales": PLANT_SOURCE_KEYS,
    "combustible": FUEL_SOURCE_KEYS,
}
REQUIRED_KEYS = {
    "demanda": (
        *DEMAND_SOURCE_KEYS.values(),
        "ruta_destino",
        "table",
        "write_mode",
        "database_analytics",
    ),
    "centrales": (
        *PLANT_SOURCE_KEYS.values(),
        "ruta_destino",
        "table",
        "write_mode",
        "database",
    ),
    "combustible": (
        *FUEL_SOURCE_KEYS.values(),
        *UNUSED_FUEL_SOURCE_KEYS.values(),
        *chain(*FUEL_TARGET_KEYS.values()),
    ),
}


class InvalidJobConfigError(ValueError):
    """A job's config record is missing, duplicated or invalid."""


@dataclass(frozen=True)
class JobRecord:
    """A parsed config record. If ``root`` is set, paths are relative to it and must stay within it."""

    job: str
    params: Mapping[str, str | None]
    database: str | None = None
    database_staging: str | None = None
    root: str | None = None

    def path(self, key: str) -> str:
        return (
            self.params[key]
            if self.root is None
            else resolve_under_root(self.root, self.params[key])
        )

    def paths(self, keys: Mapping[str, str]) -> dict[str, str]:
        return {name: self.path(key) for name, key in keys.items()}

    def flag(self, key: str) -> bool:
        """Return whether an optional setting is JSON ``true``."""
        return self.params.get(key) == "true"

    def require(self, expected_job: str) -> None:
        if self.job != expected_job:
            raise InvalidJobConfigError(
                f"this needs a record of job {expected_job!r}, not of {self.job!r}"
            )


def parse_config_records(config_df: DataFrame) -> DataFrame:
    """Add the columns ``job``, ``settings``, ``stage``, ``absent`` (missing keys) and ``verdict`` (validation status)."""
    required_sql = ", ".join(
        f"'{job}', array({', '.join(map(sql_text, keys))})"
        for job, keys in REQUIRED_KEYS.items()
    )
    status_sql = f"""case
        when required is null then 'unknown_job'
        when settings is null then 'bad_json'
        when array_size(absent) > 0 then 'missing_key'
        when array_contains(required, 'write_mode') and settings['write_mode'] not in {WRITE_MODES}
            then 'bad_write_mode'
        when job = 'combustible' and (stage is null or database_staging is null) then 'bad_database'
        else 'ok' end"""
    parsed_cols = {
        "job": token_at("config_key", 1),
        "settings": parse_json_object("params"),
        "stage": extract_stage("database"),
    }
    return (
        config_df.withColumns(parsed_cols)
        .withColumn("required", expr(f"map({required_sql})[job]"))
        .withColumn(
            "absent",
            expr(
                "if(settings is null, null, filter(required, key -> settings[key] is null))"
            ),
        )
        .withColumn("verdict", expr(status_sql))
        .drop("required")
    )


def validate_config_records(config_df: DataFrame) -> DataFrame:
    """Return the validation status of each config record. Invalid records are reported without raising an error."""
    return parse_config_records(config_df).selectExpr(
        "config_key",
        "job",
        "settings['table'] as table_name",
        "settings['write_mode'] as write_mode",
        "stage",
        "array_size(absent) as missing_keys",
        "verdict",
    )


def get_job_config(
    config_df: DataFrame, config_key: str, root: str | None = None
) -> JobRecord:
    """Return the config for ``config_key``. Its record must be unique and pass :func:`validate_config_records`."""
    matches = parse_config_records(
        config_df.filter(col("config_key") == config_key)
    ).take(2)
    if len(matches) != 1:
        raise InvalidJobConfigError(
            f"{'several records have' if matches else 'no record has'} the key {config_key!r}"
        )
    (record,) = matches
    if record.verdict != "ok":
        raise InvalidJobConfigError(
            " ".join(
                [f"record {config_key!r}: {record.verdict}", *(record.absent or [])]
            )
        )
    return JobRecord(
        record.job, record.settings, record.database, record.database_staging, root
    )


def build_raw_source_paths(source_keys: Mapping[str, str]) -> dict[str, str]:
    """Build the path settings for the standard layout, with each source under ``raw/<source>``."""
    return {key: f"raw/{source}" for source, key in source_keys.items()}


def create_config_record(
    spark: SparkSession,
    config_key: str,
    params: Mapping[str, str | bool],
    database: str | None = None,
    database_staging: str | None = None,
) -> DataFrame:
    """Create a single-row config DataFrame, for running a job or appending to the stored config table."""
    record = {
        "config_key": config_key,
        "params": json.dumps(params),
        "catalog_id": None,
        "database": database,
        "database_staging": database_staging,
    }
    return spark.createDataFrame(pa.Table.from_pylist([record]), SCHEMAS["job_params"])
