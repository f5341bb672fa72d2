"""Fuzz the line parsers with randomly corrupted synthetic lines and compare them with pure-Python reference parsers."""

import random
import re
from fractions import Fraction

from shrinkfit.operators import parsing
from shrinkfit.sources.tables import LINE_SCHEMA, RATING_COLUMNS
from tests.support import assert_rows, create_df

CORRUPTION_FRAGMENTS = [
    "",
    "",
    "0",
    "5",
    "9",
    "000000000",
    ".",
    ":",
    "::",
    " ",
    "\t",
    "\x0b",
    "\x00",
    "\x85",
    "-",
    "+",
    "e",
    "٣",
]


def generate_corrupted_lines(lines, count):
    rng = random.Random(11)
    for line_no in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + line[position + rng.randrange(2) :]
            )
        yield line_no, line + rng.choice(["", "", "\r"])


def reference_parse_rating(line):
    """Return (user_id, item_id, rating, ts, None) for a valid line, or four Nones and the rejection reason."""
    fields = [field.strip(" \t\r") for field in line.split("::")]
    if len(fields) != 4:
        return (None,) * 4 + ("blank" if fields == [""] else "field_count",)
    user, item, rating, ts = fields
    checks = {
        "user_id": re.fullmatch("[0-9]{1,18}", user),
        "item_id": re.fullmatch("[0-9]{1,18}", item),
        "rating": re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating)
        and 2 * Fraction(rating) in range(1, 11),
        "ts": re.fullmatch("[0-9]{1,10}", ts),
    }
    invalid_fields = [name for name, passed in checks.items() if not passed]
    return (
        (None,) * 4 + (invalid_fields[0],)
        if invalid_fields
        else (int(user), int(item), float(rating), int(ts), None)
    )


def test_validate_rating_lines_matches_reference(spark):
    lines = list(
        generate_corrupted_lines(
            ["12::345::4.5::1600000000", "7::8::5::0", " 1 :: 2 :: 0.5 :: 3", ""],
            20_000,
        )
    )
    validated_df = parsing.validate_rating_lines(create_df(spark, lines, LINE_SCHEMA))
    assert_rows(
        validated_df.select("line_no", *RATING_COLUMNS, "reason"),
        [(n, *reference_parse_rating(line)) for n, line in lines],
    )


def test_parse_movies_matches_reference(spark):
    lines = list(
        generate_corrupted_lines(
            ["12::A: B (1994)::Saga|Farce", ' 7::"C"', "345"], 20_000
        )
    )
    movies_by_id = {}
    for _, line in lines:
        item, title, genres = (line.removesuffix("\r").split("::", 2) + ["", ""])[:3]
        if re.fullmatch("[0-9]{1,18}", item.strip(" \t")):
            movies_by_id[int(item)] = (title, genres)
    assert_rows(
        parsing.parse_movies(create_df(spark, lines, LINE_SCHEMA)),
        [(item, *movie) for item, movie in movies_by_id.items()],
    )
