import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators import smoothing
from halfstar.operators.regression import LinearFit, fit_line, with_linear_trend
from halfstar.operators.smoothing import Series, with_smooth_trend
from halfstar.queries import (
    exploration,
    exploration_sql,
    fitting,
    fitting_sql,
    scoring,
    scoring_sql,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_as_pandas,
    collect_sorted_rows,
    run_sql_to_pandas,
)


def points(spark, *pairs):
    return spark.createDataFrame(list(pairs), "x bigint, y double")


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(-5, 5)), min_size=1, max_size=60
    ),
    st.sampled_from([0.05, 0.15, 0.2, 0.15 + 5 / 18, 1.0]),
)
def test_smoothing_aggregated_series_matches_raw_observations(observations, span):
    x, y = np.array(observations, float).T
    grouped = pd.Series(y).groupby(x).agg(["mean", "size"])
    series = Series(grouped.index.to_numpy(), *grouped.to_numpy().T)
    positions = np.arange(-2, 33, 0.5)
    hat_matrix = brute_force.smoother_matrix(x, positions, span)
    expected = np.column_stack([hat_matrix @ y, (hat_matrix**2).sum(axis=1)])
    np.testing.assert_allclose(
        series.smooth(positions, span)[:, :2], expected, atol=1e-8
    )


def test_smoother_reproduces_linear_data(spark):
    trend_df = with_smooth_trend(
        points(spark, *((x, 2.0 * x + 1) for x in range(20))), "x", "y", 0.5
    )
    assert [
        row[1] for row in collect_sorted_rows(trend_df, "x", "fit")
    ] == pytest.approx(range(1, 40, 2))


def test_interpolating_fit_has_null_confidence_band(spark):
    trend_df = with_smooth_trend(points(spark, (1, 2.0), (2, 5.0)), "x", "y")
    assert collect_sorted_rows(trend_df) == [
        (1, 2.0, 2.0, None, None, None),
        (2, 5.0, 5.0, None, None, None),
    ]


def test_long_series_is_smoothed_in_tasks_limited_to_their_windows(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x = np.unique(rng.integers(40, size=150) ** 3 + rng.integers(9, size=150))
    series = pd.DataFrame(
        {"x": x, "y": rng.normal(size=len(x)), "n": rng.integers(1, 5, len(x))}
    )
    expected = brute_force.smooth_trend(
        series.loc[series.index.repeat(series.n)], "x", "y"
    )
    monkeypatch.setattr(smoothing, "POSITIONS_PER_TASK", 7)
    df = spark.createDataFrame(series)
    actual = with_smooth_trend(df, "x", "y", count="n")
    assert_same_rows(actual, expected.drop_duplicates("x"), tolerance=1e-7)
    replicated_df = smoothing._replicate_to_windows(
        df.withColumnRenamed("n", "_n"), "x", len(x), 20
    )
    assert replicated_df.toPandas()["_task"].value_counts().max() < len(x) / 3


def test_count_chart_bands_match_trend_and_bucket_confidence_intervals(spark, data_dir):
    movies = (
        read_input_as_pandas(data_dir, "rates")
        .dropna(subset="release_year")
        .eval("root = n ** 0.5")
    )
    by_year = brute_force.smooth_trend(movies, "release_year", "root").groupby(
        "release_year"
    )
    trend = by_year[["fit", "fit_lo", "fit_hi"]].min().clip(lower=0) ** 2
    buckets = run_sql_to_pandas(data_dir, exploration_sql.RATING_BY_COUNT_BUCKET_POINTS)
    rows = [
        ("count_trend", year, by_year.size()[year], *band)
        for year, *band in trend.itertuples()
    ]
    for _, bucket, n, mean, se in buckets.query("width == 1000").itertuples(
        index=False
    ):
        rows.append(("count_bucket", bucket, n, mean, mean - 2 * se, mean + 2 * se))
    expected = pd.DataFrame(
        rows, columns=["chart", "x", "n_items", "centre", "lo", "hi"]
    )
    assert_same_rows(
        exploration.count_chart_bands(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    ("pairs", "line", "trend"),
    [
        ([], LinearFit(0, 0.0, 0.0), []),
        ([(3, 0.5)], LinearFit(1, 0.5, 0.0), [(None, None)]),
        ([(0, 1.0), (2, 5.0)], LinearFit(2, 1.0, 2.0), [(1.0, None), (5.0, None)]),
    ],
)
def test_linear_fit_with_too_few_points(spark, pairs, line, trend):
    assert fit_line(points(spark, *pairs), "x", "y") == line
    assert (
        collect_sorted_rows(
            with_linear_trend(points(spark, *pairs), "x", "y"), "fit", "fit_lo"
        )
        == trend
    )


def test_weekly_rating_trend(spark, data_dir):
    weekly_ratings = run_sql_to_pandas(data_dir, exploration_sql.WEEKLY_RATING).drop(
        columns="n"
    )
    expected = brute_force.smooth_trend(weekly_ratings, "week", "avg_rating")
    assert_same_rows(exploration.weekly_rating_trend(spark, data_dir), expected)


def test_error_by_week(spark, data_dir):
    weekly_errors = run_sql_to_pandas(data_dir, scoring_sql.ERROR_BY_WEEK_POINTS)
    expected = brute_force.smooth_trend(weekly_errors, "week", "error").drop(
        columns="se_fit"
    )
    assert_same_rows(scoring.error_by_week(spark, data_dir), expected)


def test_count_trend_treats_each_movie_as_an_observation(spark, data_dir):
    movies = (
        read_input_as_pandas(data_dir, "rates")
        .dropna(subset="release_year")
        .eval("root = n ** 0.5")
    )
    by_year = brute_force.smooth_trend(movies, "release_year", "root").groupby(
        "release_year"
    )
    expected = by_year.agg(
        n_items=("n", "size"), sqrt_fit=("fit", "min"), se_fit=("se_fit", "min")
    )
    expected = expected.reset_index().eval("fit = sqrt_fit ** 2")
    assert_same_rows(exploration.count_trend_by_year(spark, data_dir), expected)


def test_linear_trend_is_fitted_per_bucket_width(spark, data_dir):
    by_width = run_sql_to_pandas(
        data_dir, exploration_sql.RATING_BY_COUNT_BUCKET_POINTS
    ).groupby("width")
    expected = pd.concat(
        brute_force.linear_trend(group, "bucket", "avg_rating") for _, group in by_width
    )
    assert_same_rows(exploration.rating_by_count_bucket(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (exploration.rating_by_popularity, exploration_sql.RATING_BY_POPULARITY_POINTS),
        (fitting.popularity_error, fitting_sql.POPULARITY_ERROR_POINTS),
        (scoring.error_by_popularity, scoring_sql.ERROR_BY_POPULARITY_POINTS),
    ],
    ids=["rating", "training_error", "holdout_error"],
)
def test_linear_trends_by_popularity_rate(spark, data_dir, query, sql):
    rates = run_sql_to_pandas(data_dir, sql)
    expected = brute_force.linear_trend(rates, "popularity_rate", rates.columns[-1])
    assert_same_rows(query(spark, data_dir), expected)
