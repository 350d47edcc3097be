"""Read a delivery of extracts: a directory containing one ``<table>.parquet`` for each table declared below."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from voltmart.parallel import parallel_map
from voltmart.partitioning import unsorted_writes
from voltmart.sources.parquet import VINTAGE_PARTITION_KEY, read_dataset
from voltmart.storage import join_path

# Default as-of date for a delivery.
DELIVERY_DATE = date(2024, 6, 1)

SCHEMAS = {
    "demanda_medio": """barra_proyeccion string, nombre_barra string, ano bigint, tag_mes string, hora bigint,
        medidahoraria2 double, reg_rom_ string, reg_num bigint, vintage int""",
    "demanda_alto": """barra_proyeccion string, nombre_barra string, ano bigint, tag_mes string,
        medidahoraria2 double, reg_rom_ string, reg_num bigint, hora bigint, nota string, vintage int""",
    "centrales": """id_central bigint, centralnombre string, centralnemotecnico string, centraldescripcion string,
        id_propietario bigint, id_centrocontrol bigint, id_coordinado bigint, id_comuna bigint,
        id_centraltipo bigint""",
    "empresas": "id_empresa bigint, empresanombre string",
    "instalaciones": "id_instalacion bigint, id_central bigint, id_instalaciontipo bigint",
    "ft_aplicadas": "id_ftaplicada bigint, id_instalacion bigint",
    "ft_aplicada_datos": """row_pos bigint, id_ftaplicada bigint, id_fte_dato bigint, fta_datovalortexto string,
        fecha_registro timestamp_ntz""",
    "plant_catalog": """dataset string, id_grupo bigint, gruponombre string, id_comuna bigint, comunanombre string,
        id_centraltipo bigint, centraltiponombre string, id_fte_dato bigint, id_datotecnico bigint,
        id_concepto bigint, conceptonombre string""",
    "fuel_registry": """row_pos bigint, dataset string, id bigint, name string, register_status string,
        power_plant_id bigint, updated_at timestamp_ntz""",
    "fuel_catalog": """dataset string, id bigint, name string, declarations_groups_type_id bigint,
        titles_stocks_report_id bigint""",
    "declarations_stocks": """id bigint, coordinated_id bigint, facility_id bigint, configuration_id bigint,
        fuels_type_id bigint, stocks_type_id bigint, stock_date date, quantity decimal(14,3),
        declared_at timestamp_ntz, received_at timestamp_ntz""",
    "job_params": "config_key string, params string, catalog_id string, database string, database_staging string",
}

_VERSION_COLUMNS = ("row_pos", "id", "name", "updated_at")

# Three tables each hold a union of small datasets. Map each dataset to its source table and columns.
DATASETS = {
    "grupos": ("plant_catalog", ("id_grupo", "gruponombre")),
    "comunas": ("plant_catalog", ("id_comuna", "comunanombre")),
    "centrales_tipos": ("plant_catalog", ("id_centraltipo", "centraltiponombre")),
    "ft_estandar_datos": ("plant_catalog", ("id_fte_dato", "id_datotecnico")),
    "datos_tecnicos": ("plant_catalog", ("id_datotecnico", "id_concepto")),
    "conceptos": ("plant_catalog", ("id_concepto", "conceptonombre")),
    "coordinated": ("fuel_registry", (*_VERSION_COLUMNS, "register_status")),
    "power_stations": ("fuel_registry", _VERSION_COLUMNS),
    "gas_pipelines": ("fuel_registry", _VERSION_COLUMNS),
    "gnl_terminals": ("fuel_registry", _VERSION_COLUMNS),
    "power_plant": ("fuel_registry", _VERSION_COLUMNS),
    "configurations": ("fuel_registry", (*_VERSION_COLUMNS, "power_plant_id")),
    "fuels_types": ("fuel_catalog", ("id", "name")),
    "declarations_groups": ("fuel_catalog", ("id", "name")),
    "titles_stocks_reports": ("fuel_catalog", ("id", "name")),
    "declarations_stocks_types": (
        "fuel_catalog",
        ("id", "declarations_groups_type_id", "titles_stocks_report_id"),
    ),
    "supplies_fuels_groups": ("fuel_catalog", ("id", "name")),
}

# Job inputs: DataFrames keyed by table or dataset name.
Sources = Mapping[str, DataFrame]


class MissingColumnError(ValueError):
    """An extract is missing a declared column. Reading it as null would, for instance, deactivate every company."""


class Extracts(dict[str, DataFrame]):
    """A delivery's tables and datasets, keyed by name and loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._folder = data_dir

    def __missing__(self, name: str) -> DataFrame:
        if name in DATASETS:
            table, columns = DATASETS[name]
            self[name] = self[table].filter(col("dataset") == name).select(*columns)
        else:
            self[name] = self._open(name)
        return self[name]

    def _open(self, table: str) -> DataFrame:
        """Read a table with its declared schema, followed by any extra columns found in the files."""
        declared_schema = StructType.fromDDL(SCHEMAS[table])
        actual_fields = {
            field.name.lower(): field
            for field in read_dataset(self._spark, self.path(table)).schema
        }
        if missing_columns := [
            name for name in declared_schema.names if name not in actual_fields
        ]:
            raise MissingColumnError(
                f"{self.path(table)} lacks the columns {missing_columns}"
            )
        extra_fields = [
            field
            for name, field in actual_fields.items()
            if name not in declared_schema.names
        ]
        return self._spark.read.schema(
            StructType([*declared_schema, *extra_fields])
        ).parquet(self.path(table))

    def path(self, table: str) -> str:
        return join_path(self._folder, f"{table}.parquet")

    def unpack(self, paths: Mapping[str, str]) -> None:
        """Copy each source in ``paths`` to its own new directory, where the load jobs expect it.

        Forecasts are partitioned by vintage. The write fails if a destination already exists.
        """

        def copy_source(name: str) -> None:
            df = self[name]
            partition_cols = [VINTAGE_PARTITION_KEY] if "vintage" in df.columns else []
            df.withColumnRenamed("vintage", VINTAGE_PARTITION_KEY).write.partitionBy(
                *partition_cols
            ).parquet(paths[name])

        with unsorted_writes(self._spark):
            parallel_map(self._spark, copy_source, paths)
