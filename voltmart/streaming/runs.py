"""Shared source, trigger and micro-batch state helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltmart.sinks.tables import write_dataset
from voltmart.sources.extracts import SCHEMAS
from voltmart.storage import exists, join_path


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a streaming job.

    ``checkpoint`` is a directory on shared storage. Without a trigger ``interval``, such as ``"1 minute"``, the job
    processes the available files and stops. ``bytes_per_batch`` limits the size of each micro-batch, so a backlog is
    processed incrementally.
    """

    checkpoint: str
    interval: str | None = None
    bytes_per_batch: int = 64 * 2**30

    def read(self, spark: SparkSession, table: str, landing_path: str) -> DataFrame:
        """Stream an extract's files from a landing directory and its subdirectories, using the declared schema."""
        options = {
            "maxBytesPerTrigger": self.bytes_per_batch,
            "recursiveFileLookup": True,
        }
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(landing_path)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query.

        ``process_batch`` must be idempotent, because a restart may replay the last batch with the same ID.
        """
        return self.start(stream_df.writeStream.foreachBatch(process_batch))


def get_batch_path(root: str, batch_id: int) -> str:
    return join_path(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch to its own partition, which is overwritten on replay."""
    write_dataset(df, get_batch_path(root, batch_id), "overwrite")


@dataclass(frozen=True)
class BatchStateStore:
    """Parquet-backed state that later batches can look up, with no expiry.

    Rows are stored under ``root`` and partitioned on the ``by`` columns, which must hold low-cardinality, non-null
    integers such as months. A batch lists and reads only the partitions matching its own rows, so its cost doesn't
    grow with the job's age.
    """

    root: str
    by: Sequence[str]

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to the store. A replayed batch appends them again, so :meth:`recall` may return duplicates."""
        state_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        state_df.hint("rebalance", *self.by).write.parquet(
            self.root, "append", list(self.by)
        )

    def recall(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read the rows that earlier batches stored in the partitions matching ``df``, with their ``batch`` IDs."""
        spark = df.sparkSession
        partition_values = df.select(*self.by).distinct().collect() if batch_id else []
        paths = (
            join_path(self.root, *(f"{name}={row[name]}" for name in self.by))
            for row in partition_values
        )
        reader = spark.read.schema(f"{df.schema.toNullable().toDDL()}, batch bigint")
        if existing_paths := [path for path in paths if exists(spark, path)]:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*existing_paths).filter(col("batch") < batch_id)


def finish(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
