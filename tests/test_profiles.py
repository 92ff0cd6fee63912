"""Tests for the profile, popularity and cleaning operators against hand-computed results."""

import math

import pytest

from halfstar.operators import cleaning, popularity, profiles
from halfstar.operators.catalog import parse_release_year
from tests.datasets import END_OF_2019_TS
from tests.support import make_input_df, collect_sorted_rows


def make_movie_summary(spark, *movies):
    """Build a movie summary from (title, rating count) pairs, all rated at the end of 2019."""
    rows = [
        (i, item_id, 3.0, END_OF_2019_TS)
        for item_id, (_, n) in enumerate(movies)
        for i in range(n)
    ]
    movies_df = make_input_df(
        spark,
        "movies",
        [(item_id, title, "") for item_id, (title, _) in enumerate(movies)],
    )
    return profiles.summarize(
        make_input_df(spark, "ratings", rows), "item_id", parse_release_year(movies_df)
    )


def test_popularity_rates_round_half_to_even_and_require_positive_age(spark):
    rating_counts = {"A (2017)": 5, "B (2017)": 7, "C (2019)": 5, "D (2020)": 5, "E": 5}
    summary_df = make_movie_summary(spark, *rating_counts.items())
    assert [
        row[-2:]
        for row in collect_sorted_rows(popularity.compute_popularity_rates(summary_df))
    ] == [
        (2, 2),
        (2, 4),
        (0, None),
        (-1, None),
        (None, None),
    ]


def test_count_buckets_round_half_to_even(spark):
    summary_df = make_movie_summary(
        spark, ("A", 500), ("B", 501), ("C", 1500), ("D", 2500)
    )
    buckets_df = popularity.rating_by_count_bucket(summary_df)
    assert collect_sorted_rows(buckets_df, "bucket", "n") == [
        (0, 1),
        (1000, 1),
        (2000, 2),
    ]


@pytest.mark.parametrize(
    ("root_scale", "whisker", "outliers"), [(True, 49, 0), (False, 16, 1)]
)
def test_count_on_box_plot_fence_is_not_an_outlier(
    spark, root_scale, whisker, outliers
):
    summary_df = make_movie_summary(
        spark, *(("A (2019)", n) for n in (1, 4, 9, 16, 49))
    )
    spread_df = popularity.count_spread_by_year(summary_df, root_scale)
    assert collect_sorted_rows(spread_df) == [
        (2019, 5, 4, 9, 16, 1, whisker, outliers, True)
    ]


def test_genre_thresholds_are_inclusive(spark):
    summary_df = make_movie_summary(spark, ("A", 3))
    assert collect_sorted_rows(profiles.genre_coverage(summary_df, [3, 4])) == [
        (3, 1, 1.0),
        (4, 0, 0.0),
    ]
    assert collect_sorted_rows(
        profiles.genre_profile(summary_df, frequent_from=3), "frequent"
    ) == [(True,)]


def test_anti_join_matches_null_to_null_and_nan_to_nan_but_not_null_to_nan(spark):
    history_rows = [(None, 1, None, 1), (1, 1, math.nan, 1), (2, 2, 0.0, 2)]
    incoming_rows = [
        *history_rows[:2],
        (2, 2, -0.0, 2),
        (1, None, None, 1),
        (1, 1, None, 1),
        (1, 1, None, 1),
    ]
    unmatched_df = cleaning.anti_join_history(
        make_input_df(spark, "ratings", incoming_rows),
        make_input_df(spark, "ratings", history_rows * 2),
    )
    assert collect_sorted_rows(unmatched_df) == incoming_rows[3:]
