"""Column expressions for parsing URLs. Malformed URLs do not raise errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    coalesce,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    try_url_decode,
    when,
)

# Group 1 captures the host and group 2 the path. Scheme, user info and port are optional and not captured.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/?#:\\\s]*)(?::\d*)?([^?#]*)"
# The registered domain is the last two labels, or the last three for country-code suffixes such as co.uk or com.au.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]+))$"
)


def extract_host(url: Column) -> Column:
    """Return the lowercased host without leading or trailing dots, or null if the URL has no host."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host. A single-label host is returned unchanged."""
    return coalesce(nullif(regexp_extract(host, _DOMAIN_PATTERN, 1), lit("")), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain (the last label), or null for a single-label host."""
    return when(host.contains("."), substring_index(host, ".", -1))


def extract_path_segments(url: Column) -> Column:
    """Return the percent-decoded path segments, with ``.`` and ``..`` resolved."""
    path = rtrim(regexp_extract(url, _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(array_append(acc, segment))
        )

    return aggregate(
        split(decoded, r"[/\\]"), array().cast("array<string>"), resolve_segment
    )
