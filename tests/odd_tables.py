"""Small synthetic test tables covering every known edge case and data quality issue in the source data."""

import random
from datetime import datetime, timedelta, timezone

HOT_ITEM = 1
HOT_USER = 2**40
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
FEED_START = int(NEW_YEAR.timestamp())
SECONDS_PER_WEEK = 7 * 86_400

_TITLES = [
    "Harbour Lights (1994)",
    "Harbour Lights (1994)",
    "harbour lights (1994)",
    '"Quoted" Start, The (2001)  ',
    "Two Years (1970) Retold (2030)",
    "No Year",
    "Tab After (1999)\t",
    "Line End (1999)\n",
    "Café (2010)",
    "Cafe\u0301 (2010)",
    "Wide Digits (\uff11\uff19\uff19\uff14)",
    "Long " * 600 + "(1950)",
    None,
]
_GENRES = [
    "Farce",
    "Farce|Saga",
    "Saga|Farce",
    " Saga | Farce |",
    "Farce|Farce",
    "farce",
    "Space-Opera|Saga|Fable",
    "Slice_of_Life",
    "Époque|Caper",
    "\U0001f3ac|Caper",
    "(still unsorted)",
    "Quote's|Back\\slash|${env:HOME}",
    "1080",
    "3D",
    "|",
    "",
    None,
]
MOVIES = [
    (item, _TITLES[item % len(_TITLES)], _GENRES[item % len(_GENRES)])
    for item in range(1, 46)
]

# Items 43 to 45 have no historical ratings, and the last two IDs here are missing from the movies table.
_RATED_ITEMS = [*range(1, 43), 99, 2**35]
_random = random.Random(7)


def _random_stars(user: int, item: int) -> float:
    return (
        min(10, max(1, round(7 + item % 5 - 2 + user % 3 - 1 + _random.gauss(0, 1.5))))
        / 2
    )


def _make_rating_row(user: int, item: int) -> tuple:
    return (
        user,
        item,
        _random_stars(user, item),
        _random.randrange(1_500_000_000, 1_700_000_000),
    )


RATINGS = [
    *(
        _make_rating_row(user, item)
        for user in range(1, 41)
        for item in _random.sample(_RATED_ITEMS, user)
    ),
    *(_make_rating_row(_random.randrange(1, 41), HOT_ITEM) for _ in range(300)),
    *(_make_rating_row(HOT_USER, item) for item in _RATED_ITEMS * 4),
    *(_make_rating_row(user, _random.choice(_RATED_ITEMS)) for user in range(100, 140)),
    *(_make_rating_row(_random.randrange(1, 41), item) for item in range(200, 230)),
    *[(5, 6, 3.0, 1_600_000_000)] * 60,
    (-3, 2, 4.0, 0),
    (3, 2, 0.5, 9_999_999_999),
    (4, 4, 5.0, 1_577_836_799),
    (4, 4, 5.0, 1_577_836_800),
    (None, 2, 4.0, 5),
    (3, None, 4.0, 5),
    (3, 2, None, 5),
    (3, 43, 4.0, None),
    (None, None, None, None),
]


def _make_feed_row(user: int, item: int) -> tuple:
    arrival = _random.randrange(4 * SECONDS_PER_WEEK)
    delay = _random.choice(
        [5, 3_000, 90_000, 2 * SECONDS_PER_WEEK, 300 * SECONDS_PER_WEEK]
    )
    return (
        user,
        item,
        _random_stars(user, item),
        FEED_START + arrival - delay,
        NEW_YEAR + timedelta(seconds=arrival),
    )


_DELIVERIES = [
    _make_feed_row(
        _random.randrange(1, 48), _random.choice([*range(1, 48), *[HOT_ITEM] * 20])
    )
    for _ in range(300)
]
_DELIVERIES += [
    *((*row[:4], row[4] + timedelta(days=3)) for row in _DELIVERIES[:20]),
    *((row[0], row[1], 5.5 - row[2], *row[3:]) for row in _DELIVERIES[20:40]),
    (1, 2, 4.0, FEED_START - SECONDS_PER_WEEK, NEW_YEAR),
    (1, 3, 4.0, FEED_START - SECONDS_PER_WEEK, NEW_YEAR + timedelta(microseconds=1)),
    (2, 2, 4.0, 9_999_999_999, NEW_YEAR),
    (2, 3, 4.0, 0, NEW_YEAR),
    (5, 6, 3.0, 1_600_000_000, NEW_YEAR),
    (None, 2, 4.0, FEED_START, NEW_YEAR),
    (2, None, 4.0, FEED_START, NEW_YEAR),
    (2, 2, None, FEED_START, NEW_YEAR),
    (2, 2, 4.0, None, NEW_YEAR),
]
FEED = [(feed_id, *row) for feed_id, row in enumerate(_DELIVERIES)]

GOOD_RATING_LINES = {
    "7::8::4::100": (7, 8, 4.0, 100),
    " 007 ::\t8 :: 04.50 :: 0000000100\r": (7, 8, 4.5, 100),
    "999999999999999999::0::0.5::9999999999": (
        999_999_999_999_999_999,
        0,
        0.5,
        9_999_999_999,
    ),
    "7::8::5.000000000000000000000::1": (7, 8, 5.0, 1),
}
# Deliberately malformed lines, mapped to the expected rejection reason.
BAD_RATING_LINES = {
    "\ufeff7::8::4::100": "user_id",
    "": "blank",
    " \t\r": "blank",
    "7,8,4,100": "field_count",
    "7::8::4": "field_count",
    "7::8::4::100::": "field_count",
    "7::8::4::100" * 300: "field_count",
    "user::item::rating::ts": "user_id",
    "-7::8::4::100": "user_id",
    '"7"::8::4::100': "user_id",
    "1000000000000000000::8::4::100": "user_id",
    "7:::8::4::100": "item_id",
    "7::\uff18::4::100": "item_id",
    **{
        f"7::8::{stars}::100": "rating"
        for stars in ("NA", "NaN", "3,5", "0", "5.5", "3.8", "4.", ".5", "4e0", "10")
    },
    "7::8::4.5000000000000000001::100": "rating",
    "7::8::4::1396713777000": "ts",
    "7::8::4::100\u2028": "ts",
}
_RATING_LINES = [
    *BAD_RATING_LINES,
    *GOOD_RATING_LINES,
    *GOOD_RATING_LINES,
    *("::".join(map(str, row)) for row in RATINGS[:900]),
]

_MOVIE_LINES = [
    *(
        f"{item}::{title}::{genres}".replace("\n", "")
        for item, title, genres in MOVIES[:30]
    ),
    '50::"Hi" There, The (1994)::Saga|Farce',
    "51::A::B::C",
    "52::Short",
    "53",
    " 0054\t:: Padded (2013) ::Saga\r",
    "55::First::Farce",
    "055::Second::Saga",
    "56:::Colon::Farce",
    "2::Recut (2020)::",
    "",
    "\r",
    "item::title::genres",
    "m57::Bad Id::Farce",
    "::No Id::Farce",
]

REQUESTS = [
    (request_id, user, item)
    for request_id, (user, item) in enumerate(
        (user, item)
        for user in (1, 1, 20, HOT_USER, 777, None)
        for item in (HOT_ITEM, 15, 16, 44, 99, 888, None)
    )
]

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": [(3 * index, line) for index, line in enumerate(_RATING_LINES)],
    # Stored in reverse, so the latest line must be determined by line_no rather than by row order.
    "movie_lines": [(3 * index, line) for index, line in enumerate(_MOVIE_LINES)][::-1],
    "rating_feed": FEED,
    "score_requests": REQUESTS,
}
COMPLETE_RATINGS = [row for row in RATINGS if None not in row]
COMPLETE_FEED = [row for row in FEED if None not in row]
