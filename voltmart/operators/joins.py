"""Skew-tolerant lookup joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    octet_length,
    struct,
    to_json,
)

from voltmart.functions.names import quote
from voltmart.operators.columns import rename
from voltmart.scratch import ScratchDir

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20
BLOOM_FILTER_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on the shared columns ``on``, adding the table's non-key columns.

    Duplicate keys in the table fan out rows. Null keys match each other only if ``nulls_match`` is set.
    ``where`` is an additional join condition.

    Keys are always compared with ``<=>``. Adaptive query execution splits a skewed key only if both sides come
    directly from a shuffle, and with ``=`` a table that was just grouped by the key is not shuffled again.
    If both sides have one row per key, use a plain join to avoid that extra shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(join_keys)}
    predicates = [f"{quote(key)} <=> {alias}" for key, alias in aliases.items()]
    if not nulls_match:
        predicates += [
            f"{quote(key)} is not null and {alias} is not null"
            for key, alias in aliases.items()
        ]
    condition = expr(" and ".join(predicates))
    if where is not None:
        condition &= where
    return df.join(rename(table, aliases), condition, how).drop(*aliases.values())


def apply_bloom_filter(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows of ``df`` whose key ``on`` is in ``table``, plus false positives, without shuffling ``df``.

    Each key sets three bits in one of ``num_words`` 64-bit words. Only those words are broadcast, regardless of table
    size. The false positive rate grows as more keys share a word, so follow with an exact check where it matters.
    """
    return df.join(*_build_bloom_filter(df, table, on, num_words), "semi")


def flag_bloom_matches(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    output_col: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a boolean column ``output_col`` indicating whether each row passes :func:`apply_bloom_filter`."""
    joined_df = df.join(*_build_bloom_filter(df, table, on, num_words), "left")
    return joined_df.withColumn(output_col, col("_word").isNotNull()).drop(
        "_word", "_bits"
    )


def bloom_lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Left :func:`lookup_join` for wide rows with few matches. Scans ``df`` twice but shuffles only candidate rows."""
    bloom_df, condition = _build_bloom_filter(df, table, on, num_words)
    joined_df = lookup_join(df.join(bloom_df, condition, "semi"), table, on)
    return joined_df.unionByName(
        df.join(bloom_df, condition, "anti"), allowMissingColumns=True
    )


def _build_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str], num_words: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the table's keys and the join condition that tests a row's key for membership."""
    hash_sql = f"xxhash64({', '.join(map(quote, on))})"
    word_sql = f"pmod(shiftright({hash_sql}, 18), {num_words})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    # Align the key types first, because equal numbers of different types hash differently.
    keys_df = table.select(
        *(col(quote(key)).try_cast(df.schema[key].dataType).alias(key) for key in on)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_sql} as _word")).agg(
        expr(f"bit_or({mask_sql}) as _bits")
    )
    return broadcast(bloom_df), expr(
        f"{word_sql} = _word and (({mask_sql}) & ~_bits) = 0"
    )


def with_child_count(
    parent_df: DataFrame,
    child_df: DataFrame,
    on: str,
    output_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add each parent's child row count, or 0 if it has none. Children are aggregated before the join."""
    counts_df = child_df.groupBy(on).agg(count("*").alias(output_col))
    return lookup_join(parent_df, counts_df, on, nulls_match=nulls_match).fillna(
        {output_col: 0}
    )


def broadcast_if_small(
    table: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    *,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Materialize ``table`` and add a broadcast hint if it fits the row and byte limits. Otherwise joins shuffle it.

    Spark doesn't know the size of a join or an aggregate until it runs, and by then has already shuffled the
    large side. The table is measured in storage (``scratch``, if given), so none of it is collected to the driver.
    """
    materialized_df = (scratch or ScratchDir(table.sparkSession, "measured")).store(
        table
    )
    # One row over the limit rules out a broadcast, so a large table needs no second full scan.
    row_sizes_df = materialized_df.select(
        octet_length(to_json(struct("*"))).alias("width")
    ).limit(max_rows + 1)
    row_count, size_bytes = row_sizes_df.agg(count("*"), F.sum("width")).first()
    if not row_count:
        return materialized_df.limit(0)
    return (
        broadcast(materialized_df)
        if row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )
