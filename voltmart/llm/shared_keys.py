"""Find items that share a join key with another item, where each item has many keys.

One Spark row per key would cost more than computing the keys. Instead, each task packs its keys into binary packets:
one row per bucket, where a bucket is a key range holding a few megabytes of keys. A shuffle co-locates each bucket's
packets. Matched items are shuffled the same way, since most of them match once for each of their keys.

Duplicate keys within a task are resolved map-side and emitted once, so a hot key does not skew its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltmart.llm.arrays import to_binary_array, run_start_mask, splitmix64
from voltmart.llm.rows import map_wide

MAX_BUFFERED_KEYS = 2**19
_KEYS_PER_BUCKET = 2**17
_PACKET_SCHEMA = "bucket int, packet binary"
_NUMPY_TYPES = {"bigint": "<i8", "int": "<i4", "boolean": "?"}
# Seed item hashes so they do not collide with keys hashed from the same values.
_ITEM_SEED = 0xD1B54A32D192ED03


class KeyedBatch(NamedTuple):
    """A batch of item columns, their uniformly distributed 64-bit keys, and the item index of each key."""

    items: dict[str, np.ndarray]
    owners: np.ndarray
    keys: np.ndarray


KeyExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[KeyedBatch]]


def find_items_with_shared_keys(
    df: DataFrame,
    make_keys: KeyExtractor,
    columns: dict[str, str],
    expected_keys: int,
    buffer_size: int = MAX_BUFFERED_KEYS,
) -> DataFrame:
    """Return the items that ``make_keys`` extracts from ``df`` that have a key occurring more than once.

    ``columns`` maps item columns to SQL types. They must be non-null and not be named ``key``. The result may contain
    duplicates. Each task buffers about ``buffer_size`` keys, plus the distinct keys of one bucket. ``expected_keys``
    is an estimate that sets the number of buckets and does not affect the result.
    """
    num_buckets = expected_keys // _KEYS_PER_BUCKET + 1
    record_dtype = np.dtype(
        [
            ("key", "<u8"),
            *((name, _NUMPY_TYPES[sql_type]) for name, sql_type in columns.items()),
        ]
    )
    steps = _SharedKeySteps(make_keys, record_dtype, num_buckets, buffer_size)
    keys = _repartition_by_bucket(
        df.transform(map_wide, steps.send_keys, _PACKET_SCHEMA)
    )
    matches = _repartition_by_bucket(
        keys.transform(map_wide, steps.send_found, _PACKET_SCHEMA)
    )
    return matches.transform(
        map_wide,
        steps.unpack,
        ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items()),
    )


def _repartition_by_bucket(packets: DataFrame) -> DataFrame:
    return packets.repartition("bucket").sortWithinPartitions("bucket")


@dataclass(frozen=True)
class _SharedKeySteps:
    """Executor-side steps of the shared key search. Each record is a key followed by its item's columns."""

    make_keys: KeyExtractor
    record: np.dtype
    buckets: int
    held_keys: int

    def send_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in self._gathered(map(self._records, self.make_keys(batches))):
            distinct, matches = _settle(records)
            # Emit map-side matches twice, keyed by item hash, so the next step also detects them as duplicates.
            yield self._packets(self._joined([distinct, matches, matches]))

    def send_found(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_matches() -> Iterator[np.ndarray]:
            for bucket in self._by_bucket(batches):
                distinct = np.empty(0, self.record)
                for records in bucket:
                    distinct, matches = _settle(self._joined([distinct, records]))
                    yield matches

        return map(self._packets, self._gathered(find_matches()))

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (
            _deduplicate_records(records)
            for bucket in self._by_bucket(batches)
            for records in bucket
        )
        for records in self._gathered(matches):
            yield pa.record_batch(
                {name: records[name].copy() for name in self.record.names[1:]}
            )

    def _records(self, batch: KeyedBatch) -> np.ndarray:
        records = np.empty(len(batch.keys), self.record)
        records["key"] = batch.keys.view(np.uint64)
        for name in self.record.names[1:]:
            records[name] = batch.items[name][batch.owners]
        return records

    def _packets(self, records: np.ndarray) -> pa.RecordBatch:
        # Use the smallest dtype, since NumPy sorts narrow integers in linear time.
        bucket_ids = ((records["key"] >> 32) * self.buckets >> 32).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        packets = to_binary_array(records.take(order), np.append(starts, len(records)))
        return pa.record_batch(
            {"bucket": bucket_ids[order[starts]].astype(np.int32), "packet": packets}
        )

    def _by_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Iterator[np.ndarray]]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        for _, rows in groupby(
            (row for pair in columns for row in zip(*pair)), itemgetter(0)
        ):
            yield self._gathered(
                np.frombuffer(packet, self.record) for _, packet in rows
            )

    def _gathered(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Rebatch records into arrays of about ``held_keys`` records each."""
        buffer, num_buffered = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            num_buffered += len(chunk)
            if num_buffered >= self.held_keys:
                records = self._joined(buffer)
                buffer = []
                num_buffered = 0
                yield records
        if num_buffered:
            yield self._joined(buffer)

    def _joined(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Concatenate record arrays as raw bytes to avoid NumPy's field-by-field copy."""
        return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self.record
        )


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records deduplicated by key, and the distinct items with a duplicate key, rekeyed by item hash."""
    order = np.argsort(records["key"])
    is_first = run_start_mask(records["key"][order])
    matches = records.take(order[~(is_first & np.append(is_first[1:], True))])
    matches["key"] = _ITEM_SEED
    for name in records.dtype.names[1:]:
        matches["key"] = splitmix64(matches["key"] ^ matches[name].astype(np.uint64))
    return records.take(order[is_first]), _deduplicate_records(matches)


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    sorted_records = records.take(np.argsort(records["key"]))
    return sorted_records.compress(run_start_mask(sorted_records))
