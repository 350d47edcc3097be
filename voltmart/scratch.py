"""Scratch directories under the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects them from
executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from voltmart.storage import join_path, get_filesystem_and_path

_SCRATCH_DIR = "voltmart-scratch"
_INTERMEDIATE_DIR = "intermediate"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltmart-"))
    return sc.getCheckpointDir()


def is_scratch(path: str) -> bool:
    return f"/{_SCRATCH_DIR}/" in path


class ScratchDir:
    """A unique scratch directory for a single run. When used as a context manager, it is deleted on exit.

    It is located under the shared checkpoint directory unless ``parent`` is given.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._spark = spark
        self._root = join_path(
            parent or join_path(get_checkpoint_root(spark), _SCRATCH_DIR), self.name
        )

    def path(self, *parts: str) -> str:
        return join_path(self._root, *parts)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The files are deleted when the application exits."""
        path = self.path(_INTERMEDIATE_DIR, uuid.uuid4().hex)
        df.write.parquet(path)
        fs, intermediate_dir = get_filesystem_and_path(
            self._spark, self.path(_INTERMEDIATE_DIR)
        )
        fs.deleteOnExit(intermediate_dir)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory. Call this only after all reads from it have finished."""
        fs, intermediate_dir = get_filesystem_and_path(
            self._spark, self.path(_INTERMEDIATE_DIR)
        )
        fs.cancelDeleteOnExit(intermediate_dir)
        fs.delete(get_filesystem_and_path(self._spark, self._root)[1], True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *error) -> None:
        self.discard()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` to avoid recomputing it in a plan that reads it several times."""
    return ScratchDir(df.sparkSession, prefix).store(df)
