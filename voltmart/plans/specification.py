"""Load the DuckDB reference SQL that defines a query's expected result."""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(?:([\w.]+)/)?(\w+)\}")


def load_sql(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from a package and recursively expand its includes.

    ``${other}`` includes a file from the same directory, and ``${some.package/other}`` one from another package.
    """
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql(match[1] or package, match[2]), sql
    )
