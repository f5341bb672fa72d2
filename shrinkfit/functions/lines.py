"""Parsing helpers for the archive's line formats: ``user_id::item_id::rating::ts`` and ``item_id::title::genres``.

Neither format has a header or quoting, so a CSV reader would corrupt titles that start with a quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    substring_index,
    when,
)

FIELD_SEPARATOR = "::"

_PADDING = r"[ \t\r]*+"
_ID = "[0-9]{1,18}+"
# Regex for each field of a rating line. Valid ratings are 0.5, 1, ..., 5, with optional leading or trailing zeros.
_RATING_FIELDS = {
    "user_id": _ID,
    "item_id": _ID,
    "rating": r"0*(?:[0-4]\.50*+|[1-5](?:\.0++)?)",
    "ts": "[0-9]{1,10}+",
}


def _matches_fields(text: Column | str, *field_patterns: str) -> Column:
    pattern = FIELD_SEPARATOR.join(
        _PADDING + field_pattern + _PADDING for field_pattern in field_patterns
    )
    return rlike(text, lit(rf"\A{pattern}\z"))


def nth_field(line: Column | str, position: int) -> Column:
    """Extract the field at a 1-based position from a well-formed line. Much cheaper than splitting the line."""
    return substring_index(
        substring_index(line, FIELD_SEPARATOR, position), FIELD_SEPARATOR, -1
    )


def split_fixed(line: Column | str, n_fields: int) -> list[Column]:
    """Split a line into exactly ``n_fields`` fields. The last keeps any extra separators; missing fields are empty."""
    fields = split(line, FIELD_SEPARATOR, n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def replace_separator(line: Column | str, replacement: str = "\t") -> Column:
    """Replace the field separator, for tools that only support single-character delimiters."""
    return replace(line, lit(FIELD_SEPARATOR), lit(replacement))


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the single trailing carriage return left by a Windows (CRLF) line ending."""
    return regexp_replace(line, r"\r\z", "")


def is_blank(line: Column | str) -> Column:
    """Check whether a line contains only spaces, tabs and carriage returns."""
    return _matches_fields(line, "")


def parse_id(field: Column) -> Column:
    """Parse an optionally padded id of up to 18 digits as a bigint. Returns null for any other input."""
    return when(_matches_fields(field, _ID), field.try_cast("bigint"))


def is_rating_line(line: Column | str) -> Column:
    """Check whether a line is a valid rating. Uses a single anchored regex because it runs on every line."""
    return _matches_fields(line, *_RATING_FIELDS.values())


def rating_line_error(line: Column | str) -> Column:
    """Return a rating line's first validation error: 'blank', 'field_count' or a field name. Null if it is valid."""
    fields = split(line, FIELD_SEPARATOR)
    error = when(is_blank(line), "blank").when(
        size(fields) != len(_RATING_FIELDS), "field_count"
    )
    for index, (name, pattern) in enumerate(_RATING_FIELDS.items()):
        error = error.when(~_matches_fields(get(fields, index), pattern), name)
    return error
