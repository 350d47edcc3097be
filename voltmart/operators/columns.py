"""Select, rename and cast columns by exact name.

Spark's ``drop`` and ``withColumnsRenamed`` are case-insensitive, and the latter applies renames sequentially.
Source extracts spell the same name in several ways, so these operators avoid both behaviours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from voltmart.functions.names import column, quote, sanitize


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Raises ``ValueError`` if any are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.selectExpr(*map(quote, names))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the given columns. Unknown names are ignored."""
    return select_columns(df, [name for name in df.columns if name not in names])


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two names can be swapped. Unknown names are ignored."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def with_constant_columns(df: DataFrame, **constants) -> DataFrame:
    """Add or replace columns with literal values."""
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, keeping their positions. Nulls are preserved, even when casting to string."""
    return df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Make all column names valid in any catalog. Raises ``ValueError`` if the sanitized names collide."""
    names = [sanitize(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)
