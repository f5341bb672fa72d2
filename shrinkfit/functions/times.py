"""Date and time expressions over epoch seconds. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    timestamp_seconds,
    trunc,
    try_divide,
    year,
)

SECONDS_PER_DAY = 86_400
# Matches four digits in parentheses at the end of a title, ignoring trailing spaces.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def rated_at(seconds: Column | str = "ts") -> Column:
    """Convert a rating's epoch seconds to a timestamp."""
    return timestamp_seconds(seconds).alias("rated_at")


def seconds_to_days(seconds: Column | str) -> Column:
    """Convert a duration in seconds to fractional days."""
    return try_divide(seconds, lit(SECONDS_PER_DAY))


def utc_date(seconds: Column | str = "ts") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds_to_days(seconds)).cast("int"))


def utc_year(seconds: Column | str = "ts") -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return year(utc_date(seconds))


def week_start(seconds: Column | str = "ts") -> Column:
    """Truncate epoch seconds to the Monday that starts the week."""
    return trunc(utc_date(seconds), "week").alias("week_start")


def release_year(title: Column | str = "title") -> Column:
    """The year that ends a title such as 'Harbour Lights (1994)'. Null without one."""
    return (
        regexp_extract(title, RELEASE_YEAR_PATTERN, 1)
        .try_cast("int")
        .alias("release_year")
    )


def film_age(
    seconds: Column | str = "ts", release_year_col: str = "release_year"
) -> Column:
    """Return a movie's age at rating time in calendar years. Negative if the rating predates the release year."""
    return (utc_year(seconds) - col(release_year_col)).alias("age_years")
