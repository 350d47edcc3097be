"""Python workers share executor memory with the JVM heap, so they must keep usage low and release it after each task."""

import os
import random
import subprocess
import sys
import tracemalloc
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from voltmart.llm.edit_join import _find_links
from voltmart.llm.rows import map_wide
from voltmart.llm.segments import SortedLines


def test_worker_releases_freed_memory_to_os(spark):
    def get_rss_mb(pid):
        return (
            int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)])) // 1024
        )

    def allocate_blocks(batches):
        list(batches)
        baseline_mb = get_rss_mb(os.getpid())
        blocks = [np.ones(2**13) for _ in range(3200)]
        # Keep the highest-address block alive so the allocator cannot trim the heap automatically.
        sys.retained_block = max(blocks, key=lambda block: block.ctypes.data)
        yield pa.record_batch({"pid": [os.getpid()], "before": [baseline_mb]})

    [(pid, baseline_mb)] = map_wide(
        spark.range(1, numPartitions=1), allocate_blocks, "pid bigint, before bigint"
    ).collect()
    assert get_rss_mb(pid) - baseline_mb < 50


def test_long_line_comparison_has_bounded_peak_memory():
    rng = random.Random(0)
    prefix = "".join(rng.choices(ascii_lowercase, k=1500))
    texts = [prefix + "".join(rng.choices(ascii_lowercase, k=8500)) for _ in range(60)]
    lines = SortedLines(
        pa.array(texts), np.array(list(map(len, texts))), np.arange(len(texts)), 0.85
    )
    tracemalloc.start()
    try:
        assert not list(_find_links(lines, lines, 0.85))
        assert tracemalloc.get_traced_memory()[1] < 64 * 2**20
    finally:
        tracemalloc.stop()


def test_reading_wide_rows_does_not_retain_column_chunks_off_heap(spark, tmp_path):
    def get_direct_memory_mb():
        pool = getattr(
            getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
        )
        return pool.getMetricValue(None) // 2**20

    texts = pa.table({"text": [f"{i:08}" * 256 for i in range(2**15)]})
    pq.write_table(texts, path := str(tmp_path / "texts.parquet"), compression="none")
    df = spark.newSession().read.parquet(path)
    baseline_mb = get_direct_memory_mb()
    assert map_wide(df, lambda batches: batches, df.schema).count() == len(texts)
    assert get_direct_memory_mb() - baseline_mb < 32


def test_explicit_vectored_io_setting_is_preserved(spark):
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "true")
    map_wide(session.range(1), lambda batches: batches, "id bigint")
    assert session.conf.get("parquet.hadoop.vectored.io.enabled") == "true"
