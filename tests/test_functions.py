from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.functions import dates, scale, stats, titles, vectors


def apply(spark, function, data_type, values):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        row[0] for row in df.orderBy("n").select(function(F.col("value"))).collect()
    ]


def test_on_scale_accepts_only_half_star_steps_from_half_to_five(spark):
    values = [0.5, 3.5, 5.0, 0.0, 3.7, 5.5, float("nan"), float("inf"), None]
    assert apply(spark, scale.on_scale, "double", values) == [True] * 3 + [
        False
    ] * 5 + [None]


def test_clamp_preserves_null(spark):
    assert apply(spark, scale.clamp, "double", [0.2, 3.3, 5.4, None]) == [
        0.5,
        3.3,
        5.0,
        None,
    ]


def test_nearest_week_rounds_wednesday_noon_up_to_next_sunday(spark):
    noon = int(datetime(1996, 7, 31, 12, tzinfo=UTC).timestamp())
    previous_sunday = noon - 84 * 3600
    next_sunday = noon + 84 * 3600
    weeks = apply(
        spark, dates.nearest_week, "bigint", [noon - 1, noon, next_sunday, 0, -43_201]
    )
    assert weeks == [previous_sunday, next_sunday, next_sunday, 259_200, -345_600]


def test_year_boundary_is_midnight_utc(spark):
    timestamps = [0, 1_577_836_799, 1_577_836_800, 9_999_999_999]
    assert apply(spark, dates.utc_year, "bigint", timestamps) == [
        1970,
        2019,
        2020,
        2286,
    ]


def test_release_year_is_parsed_only_from_trailing_parenthesized_number(spark):
    expected = {
        "Harbour (Le Port) (1995)": ("Harbour (Le Port)", 1995),
        "Harbour (1970) (2000)": ("Harbour (1970)", 2000),
        "Harbour (02)": ("Harbour", 2),
        "Harbour ()": ("Harbour", None),
        "Harbour (2147483648)": ("Harbour", None),
        "Harbour(1995)": ("Harbour(1995)", None),
        "Harbour (1995) II": ("Harbour (1995) II", None),
        "Harbour (1995)\n": ("Harbour (1995)\n", None),
        None: (None, None),
    }
    stripped = apply(spark, titles.without_year, "string", expected)
    years = apply(spark, titles.release_year, "string", expected)
    assert list(zip(stripped, years)) == list(expected.values())


@pytest.mark.parametrize(
    ("df", "published"),
    [(1, 12.7062047362), (2, 4.3026527297), (10, 2.2281388520), (1e7, 1.9599642218)],
)
def test_student_t_critical_value_matches_published_tables(df, published):
    assert stats.student_t_critical_value(df) == pytest.approx(published, rel=1e-7)


def test_r_factor_combines_all_partitions_including_empty_ones(spark):
    matrix = np.arange(12.0).reshape(4, 3)
    df = spark.createDataFrame([(row,) for row in matrix.tolist()], "v array<double>")
    r_factor = vectors.compute_r_factor(df.repartition(7), "v", 3)
    np.testing.assert_array_equal(r_factor, np.triu(r_factor))
    np.testing.assert_allclose(r_factor.T @ r_factor, matrix.T @ matrix, rtol=1e-13)
