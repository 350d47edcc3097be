"""Normalize and parse manually entered text. Unparseable input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    rlike,
    sha1,
    split,
    translate,
    trim,
    try_element_at,
    when,
)

_NUMBER_PATTERN = r"\A *[0-9]{1,9}([.,][0-9]{1,3})? *\z"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?:18|19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_COMBINING_MARKS_PATTERN = r"\p{InCombiningDiacriticalMarks}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalise_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def token_at(text: Column | str, position: int, separator: str = "_") -> Column:
    """Return the token at the 1-based ``position``, or null if the text has fewer tokens."""
    return get(split(text, rf"\Q{separator}\E"), position - 1)


def fold_name(name: Column | str) -> Column:
    """Normalize a name to lowercase alphanumeric words separated by single spaces, with Spanish accents removed."""
    unaccented = regexp_replace(
        translate(lower(name), "áéíóúüñ", "aeiouun"), _COMBINING_MARKS_PATTERN, ""
    )
    return trim(regexp_replace(unaccented, "[^a-z0-9]+", " "))


def parse_number(text: Column | str) -> Column:
    """Parse a number with up to nine integer digits and three decimal places, using a decimal comma or point.

    Signs, units and thousands separators are not supported: ``1.234,50`` returns null.
    """
    return when(
        rlike(text, lit(_NUMBER_PATTERN)),
        translate(trim(text), ",", ".").cast("decimal(12,3)"),
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in the years 1800-2199, formatted as dd-mm-yyyy, dd/mm/yyyy or yyyy-mm-dd."""
    iso_text = regexp_replace(trim(text), _DAY_FIRST_DATE_PATTERN, "$4-$3-$1")
    return regexp_substr(iso_text, lit(_ISO_DATE_PATTERN)).try_cast("date")


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of strings. Return null unless the input is exactly one object.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in an array
    ending with a sentinel that holds the input's digest. The sentinel is the second element only if there
    is no trailing content.
    """
    digest = sha1(text)
    json_array = concat(lit("["), text, lit(',{"digest":"'), digest, lit('"}]'))
    objects = from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return when(
        try_element_at(get(objects, 1), lit("digest")) == digest, get(objects, 0)
    )
