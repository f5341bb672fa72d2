"""Column expressions for parsing a movie's pipe-delimited genre list. Null input returns null unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    instr,
    left,
    lit,
    nullifzero,
    regexp_substr,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
)

GENRE_SEPARATOR = "|"
# The main genre is the first run of characters in the range 'A'-'z' (which includes '_'), truncated to 11.
MAIN_GENRE_PATTERN = "[A-z]{1,11}"


def main_genre(genres: Column | str = "genres") -> Column:
    """Extract the first word, e.g. 'Space' from 'Space-Opera|Saga', or null if there is none."""
    return regexp_substr(genres, lit(MAIN_GENRE_PATTERN)).alias("main_genre")


def first_genre(genres: Column | str = "genres") -> Column:
    """Extract the full first entry, e.g. 'Space-Opera' from 'Space-Opera|Saga'."""
    return substring_index(genres, GENRE_SEPARATOR, 1).alias("first_genre")


def separator_position(genres: Column | str = "genres") -> Column:
    """Return the 1-based character position of the first pipe, or null if there is none."""
    return nullifzero(instr(genres, GENRE_SEPARATOR)).alias("separator_at")


def genre_prefix(genres: Column | str = "genres") -> Column:
    """Return the text up to and including the first pipe, or null if there is none."""
    return left(genres, separator_position(genres)).alias("genre_prefix")


def single_genres(genres: Column | str = "genres") -> Column:
    """Split the list into a sorted array of distinct, trimmed, non-empty genres. Null input returns an empty array."""
    entries = transform(
        split(coalesce(genres, lit("")), r"\|"), lambda entry: trim(entry)
    )
    return sort_array(array_distinct(array_remove(entries, ""))).alias("single_genres")
