"""Merge batches into Parquet tables without ever overwriting a file.

A merge writes to a new directory and then commits a small manifest listing the active directories, so an interrupted
merge leaves the table unchanged. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, zeroifnull

from voltmart.operators.joins import lookup_join
from voltmart.storage import (
    get_folder_size_bytes,
    join_path,
    list_visible_names,
    read_marker,
    write_marker,
)

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``folders`` maps each part (bucket or layer) to the directory containing it."""

    version: int = 0
    last_batch: int = -1
    schema: str = ""
    folders: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True, eq=False)
class _ManifestTable:
    spark: SparkSession
    root: str

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest().version

    def has_merged(self, batch_id: int | None) -> bool:
        """Return whether the batch was already merged. Use increasing batch IDs if a replay would double-count rows."""
        return batch_id is not None and batch_id <= self._manifest().last_batch

    def superseded_folders(self) -> list[str]:
        """List the directories the table no longer references, for a retention job to delete between merges."""
        active_folders = self._manifest().folders
        data_path = join_path(self.root, "data")
        return [
            join_path(data_path, folder, part)
            for folder in list_visible_names(self.spark, data_path)
            for part in list_visible_names(self.spark, join_path(data_path, folder))
            if active_folders.get(part) != folder
        ]

    def _manifest(self) -> _Manifest:
        versions = list_visible_names(self.spark, join_path(self.root, "versions"))
        if not versions:
            return _Manifest()
        return _Manifest(
            **json.loads(
                read_marker(self.spark, join_path(self.root, "versions", versions[-1]))
            )
        )

    def _path(self, *names: str) -> str:
        return join_path(self.root, "data", *names)

    def _read(self, parts: Collection[str] | None = None) -> DataFrame:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"nothing was merged into {self.root} yet")
        selected_parts = (
            part for part in manifest.folders if parts is None or part in parts
        )
        paths = [self._path(manifest.folders[part], part) for part in selected_parts]
        return self.spark.read.schema(manifest.schema).parquet(*paths)

    def _commit(
        self,
        folder: str,
        df: DataFrame,
        batch_id: int | None,
        dropped_parts: Collection[str],
    ) -> None:
        """Commit a manifest that points to the parts in ``folder`` and removes ``dropped_parts``."""
        previous = self._manifest()
        retained_folders = {
            part: location
            for part, location in previous.folders.items()
            if part not in dropped_parts
        }
        updated = _Manifest(
            version=previous.version + 1,
            last_batch=previous.last_batch if batch_id is None else batch_id,
            schema=df.schema.toNullable().toDDL(),
            folders=retained_folders
            | dict.fromkeys(list_visible_names(self.spark, self._path(folder)), folder),
        )
        write_marker(
            self.spark,
            join_path(self.root, "versions", f"{updated.version:010}.json"),
            json.dumps(asdict(updated)),
        )


@dataclass(frozen=True, eq=False)
class VersionedTable(_ManifestTable):
    """A copy-on-write table for batches that touch few buckets, such as recent months. A merge rewrites those buckets.

    ``bucket_by`` is an integer expression over the table's key, taken modulo ``buckets``. Neither may change once the
    table has rows.
    """

    bucket_by: Column
    buckets: int = 256

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default."""
        return self._read(None if buckets is None else _bucket_partition_names(buckets))

    def merge(
        self, batch: DataFrame, combine: Combine, batch_id: int | None = None
    ) -> None:
        """Rewrite the buckets that ``batch`` touches by applying ``combine`` to their existing rows plus the batch."""
        if not self.has_merged(batch_id):
            self.commit(combine(self.stored_near(batch).unionByName(batch)), batch_id)

    def stored_near(self, batch: DataFrame) -> DataFrame:
        """Read the buckets that ``batch`` touches. A new table returns an empty DataFrame with the batch's schema."""
        return (
            self.read(batch.agg(collect_set(self._bucket())).first()[0])
            if self.version
            else batch.limit(0)
        )

    def commit(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        emptied: Collection[int] = (),
        regroup: bool = True,
    ) -> None:
        """Atomically replace the buckets present in ``df``. Other buckets are kept unless listed in ``emptied``.

        ``regroup`` shuffles the rows by bucket, so that tasks don't each write a small file to every bucket. Disable
        it when only a few buckets are written at a time.
        """
        folder = uuid.uuid4().hex
        bucketed_df = df.withColumn("bucket", self._bucket())
        writer = (
            bucketed_df.hint("rebalance", "bucket") if regroup else bucketed_df
        ).write
        writer.partitionBy("bucket").parquet(self._path(folder))
        self._commit(folder, df, batch_id, _bucket_partition_names(emptied))

    def _bucket(self) -> Column:
        return pmod(zeroifnull(self.bucket_by), self.buckets)


@dataclass(frozen=True, eq=False)
class LayeredTable(_ManifestTable):
    """A merge-on-read table for batches spread across the key space. A merge writes only its own rows, as a new layer.

    Reads apply ``combine`` across all layers, so its result must not depend on how rows were previously grouped and
    combined. Once ``max_layers`` is exceeded, the newer layers are compacted into one. A large layer is included only
    when the newer layers add up to its size, which keeps write amplification low.
    """

    combine: Combine
    max_layers: int = 16

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``keys``. The filter is applied before the layers are combined."""
        df = self._read()
        if keys is not None:
            df = lookup_join(df, keys, keys.columns, "semi")
        return self.combine(df) if len(self._manifest().folders) > 1 else df

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        self.append(self.combine(batch), batch_id)

    def append(self, combined_df: DataFrame, batch_id: int | None = None) -> None:
        """Like :meth:`merge`, but for a batch that has already been combined."""
        if self.has_merged(batch_id):
            return
        self._add_layer(combined_df, batch_id)
        layers = self._manifest().folders
        if len(layers) > self.max_layers:
            sizes = [
                get_folder_size_bytes(self.spark, self._path(folder, part))
                for part, folder in layers.items()
            ]
            compaction_starts = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._fold(list(layers)[next(compaction_starts, len(layers) - 2) :])

    def fold(self) -> None:
        """Compact all layers into one so that reads avoid a shuffle."""
        if len(layers := list(self._manifest().folders)) > 1:
            self._fold(layers)

    def _fold(self, layers: list[str]) -> None:
        self._add_layer(self.combine(self._read(layers)), None, layers)

    def _add_layer(
        self, df: DataFrame, batch_id: int | None, replaced_layers: Collection[str] = ()
    ) -> None:
        folder = uuid.uuid4().hex
        df.write.parquet(self._path(folder, f"layer-{self.version + 1}"))
        self._commit(folder, df, batch_id, replaced_layers)


def _bucket_partition_names(buckets: Collection[int]) -> set[str]:
    return {f"bucket={bucket_id}" for bucket_id in buckets}
