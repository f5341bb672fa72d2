import math
from datetime import date

import pytest
from pyspark.sql.functions import array

from shrinkfit.functions import genres, lines, metrics, sql_text, times
from shrinkfit.functions.student_t import critical_value
from tests.support import assert_rows, create_df


def evaluate(spark, expression, values, sql_type="STRING"):
    return dict(
        create_df(spark, [(value,) for value in values], f"x {sql_type}")
        .select("x", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            genres.main_genre,
            {
                "Space-Opera|Saga": "Space",
                "(still unsorted)": "still",
                "Experimentalism": "Experimenta",
                "a_b|c": "a_b",
                "3D": "D",
                "1080": None,
                None: None,
            },
        ),
        (
            genres.first_genre,
            {
                "Space-Opera|Saga": "Space-Opera",
                "Saga": "Saga",
                "|Saga": "",
                None: None,
            },
        ),
        (
            genres.separator_position,
            {"\U0001f3ac|Saga": 2, "|": 1, "Saga": None, None: None},
        ),
        (
            genres.genre_prefix,
            {"Space-Opera|Saga|Fable": "Space-Opera|", "Saga": None, None: None},
        ),
        (
            genres.single_genres,
            {
                " b | a |b||": ["a", "b"],
                "A|a": ["A", "a"],
                "\ta": ["\ta"],
                "": [],
                None: [],
            },
        ),
        (
            times.release_year,
            {
                "A (1994)": 1994,
                "A (1970) B (2001)  ": 2001,
                "A (1994)\n": None,
                "A (1975-1977)": None,
                None: None,
            },
        ),
        (lines.replace_separator, {"1::2:::3": "1\t2\t:3"}),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, function("x"), expected) == expected


def test_split_fixed_keeps_remainder_and_pads_missing_fields(spark):
    expected = {
        "2::A::B::C": ["2", "A", "B::C"],
        "3::Short": ["3", "Short", ""],
        "": ["", "", ""],
    }
    assert evaluate(spark, array(*lines.split_fixed("x", 3)), expected) == expected


def test_date_functions_use_utc(spark):
    new_year_ts = 1_704_067_200
    years = {new_year_ts - 1: 2023, new_year_ts: 2024, -1: 1969}
    assert evaluate(spark, times.utc_year("x"), years, "BIGINT") == years
    weeks = {
        new_year_ts - 1: date(2023, 12, 25),
        new_year_ts: date(2024, 1, 1),
        0: date(1969, 12, 29),
    }
    assert evaluate(spark, times.week_start("x"), weeks, "BIGINT") == weeks


def test_rmse_is_null_if_a_prediction_is_missing(spark):
    rows = [
        ("whole", 4.0, 1.0),
        ("whole", 1.0, 5.0),
        ("gap", 4.0, 4.0),
        ("gap", 3.0, None),
    ]
    rmse_df = (
        create_df(spark, rows, "part STRING, rating DOUBLE, pred DOUBLE")
        .groupBy("part")
        .agg(metrics.rmse())
    )
    assert_rows(rmse_df, [("whole", 12.5**0.5), ("gap", None)])


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (metrics.clip_to_scale, {-1.0: 0.5, 3.25: 3.25, 5.5: 5.0, None: None}),
        (metrics.shown, {0.123445: 0.12344, 0.123455: 0.12346}),
        (metrics.comparable, {0.1 + 0.2: 0.3, -1.0000000006: -1.000000001}),
    ],
)
def test_numeric_functions(spark, function, expected):
    assert evaluate(spark, function("x"), expected, "DOUBLE") == expected


def test_sql_literals_round_trip(spark):
    numbers = [0.1 + 0.2, -1e-300, -math.inf, None]
    texts = ["it's", "back\\slash\\", "${env:HOME}", "line\nbreak"]
    row = (
        spark.range(1)
        .selectExpr(*map(sql_text.double, numbers), *map(sql_text.string, texts))
        .first()
    )
    assert list(row) == numbers + texts


@pytest.mark.parametrize(
    ("level", "degrees", "published"),
    [
        (0.95, 1, 12.706205),
        (0.95, 2, 4.302653),
        (0.95, 18, 2.100922),
        (0.99, 10, 3.169273),
        (0.95, 10**7, 1.959964),
    ],
)
def test_critical_values_match_published_t_tables(level, degrees, published):
    assert critical_value(level, degrees) == pytest.approx(published, abs=1e-6)
