"""Column name helpers. Attribute labels contain dots, commas, accents and brackets, so they need quoting."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quote(name))


def sql_text(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sanitize(name: str) -> str:
    """Return a catalog-safe name: strip accents, lowercase, and replace each run of special characters with ``_``."""
    unaccented_chars = (
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    )
    return re.sub(r"[^a-z0-9_]+", "_", "".join(unaccented_chars).lower())
