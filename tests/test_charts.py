import pytest
from pyspark.sql.functions import log10

from shrinkfit.functions.student_t import critical_value
from shrinkfit.operators.histogram import compute_histogram
from shrinkfit.operators.trend import with_linear_trend
from shrinkfit.plans import genres
from tests.support import assert_matches_sql, assert_rows, create_df


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        pytest.param(
            [0, 1, 1.5, 3, 4],
            [(0, -1, 1, 2), (1, 1, 3, 2), (2, 3, 5, 1)],
            id="closed on the right",
        ),
        pytest.param(
            [0, 1 + 1e-12, 4, None],
            [(0, -1, 1, 2), (1, 1, 3, 0), (2, 3, 5, 1)],
            id="noise and a gap",
        ),
        pytest.param([1, 5], [(1, 1, 3, 1), (2, 3, 5, 1)], id="minimum on an edge"),
        pytest.param(
            [-4, 0], [(-2, -5, -3, 1), (-1, -3, -1, 0), (0, -1, 1, 1)], id="negative"
        ),
        pytest.param([7, 7], [(0, 7, 7, 2)], id="all equal"),
        pytest.param([None], [], id="no values"),
    ],
)
def test_histogram(spark, values, expected):
    assert_rows(
        compute_histogram(
            create_df(spark, [(value,) for value in values], "x DOUBLE"), "x", bins=3
        ),
        expected,
    )


def test_logarithmic_histogram(spark):
    counts = create_df(spark, [(1,), (3,), (4,), (10,), (100,)], "n BIGINT")
    assert [
        row.n for row in compute_histogram(counts, log10("n"), bins=3).collect()
    ] == [2, 2, 1]


@pytest.mark.parametrize(
    ("points", "at_two"),
    [
        pytest.param(
            [(1, 2), (2, 3), (3, 5)],
            (1.5, 1 / 3, 10 / 3, 0.235702, 0.338452, 6.328215),
            id="three points",
        ),
        pytest.param(
            [(1, 2), (2, 3)], (1.0, 1.0, 3.0, None, None, None), id="two points"
        ),
        pytest.param([(2, 2), (2, 3), (2, 4)], (None,) * 6, id="constant x"),
    ],
)
def test_linear_trend(spark, points, at_two):
    trend = with_linear_trend(create_df(spark, points, "x DOUBLE, y DOUBLE"), "x", "y")
    assert_rows(trend.where("x = 2 AND y = 3").drop("x", "y"), [at_two], tolerance=1e-6)


def test_trend_report_matches_sql_and_has_correct_confidence_bands(spark, odd_dir):
    report = genres.genre_trend_report(spark, odd_dir)
    assert_matches_sql(
        report.drop("band_lo", "band_hi"), odd_dir, genres.DEV_TREND_LINES_SQL
    )
    points = report.collect()
    t_critical = critical_value(0.95, len(points) // 2 - 2)
    for point in points:
        assert (point.fit - point.band_lo, point.band_hi - point.fit) == pytest.approx(
            (t_critical * point.se_fit,) * 2
        )
