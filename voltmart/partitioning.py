"""Write partitioned output without sorting the rows first.

By default, a task sorts all of its rows by partition before writing. Extracts compress to a few bytes per row, so that
sort takes gigabytes for a single input split. Keeping one file open per partition lets rows be written without it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file has its own buffers. Past this limit, a task sorts its remaining rows, spilling to disk if needed.
MAX_OPEN_FILES = 32

_lock = Lock()
_session_ref_counts: Counter[SparkSession] = Counter()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers within the context, unless the session already sets its own limit.

    Spark supports this only as a session config, so it stays set until the last concurrent context exits.
    """
    with _lock:
        is_managed = (
            spark in _session_ref_counts
            or spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
        )
        if is_managed:
            spark.conf.set(MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
            _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _session_ref_counts[spark] -= 1
                if not _session_ref_counts[spark]:
                    del _session_ref_counts[spark]
                    spark.conf.unset(MAX_OPEN_FILES_CONF)
