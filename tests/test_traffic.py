"""Test shuffle and write volume of fitting and scoring jobs when broadcasting is restricted."""

import numpy as np
import pytest
from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.plans.factorize import factorize
from halfstar.queries import inputs, scoring_sql
from halfstar.queries.registry import QUERIES
from tests import datasets
from tests.support import assert_same_rows, run_sql, settings, traffic

N_RATINGS = 40_000
SCORED_IN_ONE_PASS = [
    "ablation_rmse",
    "holdout_rmse",
    "error_by_popularity",
    "error_by_week",
    "rare_genre_error",
    "error_by_genre",
    "error_by_release_year",
    "approx_error_quantiles",
    "correction_significance",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rng = np.random.default_rng(0)
    users = rng.integers(200, size=N_RATINGS)
    items = rng.integers(200, size=N_RATINGS)
    affinities = sum(
        (users >> bit & 1) == (items >> bit & 1) for bit in (0, 0, 0, 1, 1, 2)
    )
    stars = 1 + affinities / 2
    timestamps = 10**9 + rng.integers(10**7, size=N_RATINGS)
    ratings = list(
        zip(*(column.tolist() for column in (users, items, stars, timestamps)))
    )
    movies = [
        (k, f"Ferry ({1990 + k % 9})", "Saga|Farce" if k % 2 else "Saga")
        for k in range(200)
    ]
    input_dir = tmp_path_factory.mktemp("traffic")
    return datasets.write_tables(
        input_dir, ratings=ratings, probe_ratings=ratings[:99], movies=movies
    )


@pytest.mark.parametrize(
    "limit", ["0", "100000"], ids=["movies shuffled", "movies broadcast"]
)
def test_fit_for_scoring_shuffles_and_writes_less_than_full_fit(spark, tables, limit):
    with settings(spark, {BROADCAST_SETTING: limit}):
        with traffic(spark, in_bytes=True) as full_fit_metrics:
            inputs.fit_default_model(spark, tables)
        with traffic(spark, in_bytes=True) as metrics:
            errors = QUERIES["error_by_genre"](spark, tables).toArrow()
    assert_same_rows(errors, run_sql(tables, scoring_sql.ERROR_BY_GENRE))
    assert metrics["written_bytes"] < 0.7 * full_fit_metrics["written_bytes"]
    assert metrics["shuffled_bytes"] < full_fit_metrics["shuffled_bytes"]


def test_hot_users_are_detected_without_shuffling_per_user_counts(spark, tmp_path):
    n_users = 5000
    ratings = [
        (k % 2 * k, k % 19, 1.0 + k % 5, 10**9 + 900 * k) for k in range(2 * n_users)
    ]
    movies = [(k, f"Ferry ({1990 + k % 9})", "Saga") for k in range(19)]
    input_dir = datasets.write_tables(
        tmp_path, ratings=ratings, probe_ratings=ratings[:99], movies=movies
    )
    with settings(spark, {BROADCAST_SETTING: "400000"}), traffic(spark) as metrics:
        errors = QUERIES["error_by_release_year"](spark, input_dir).toArrow()
    assert_same_rows(errors, run_sql(input_dir, scoring_sql.ERROR_BY_RELEASE_YEAR))
    # Each user bias is counted four times: one aggregation, one write and two joins to the ratings.
    assert metrics.total() < len(ratings) + 4.5 * n_users


@pytest.fixture(scope="module")
def many_held_back(tmp_path_factory):
    ratings = [(k // 2, k % 19, 1.0 + k % 5, 10**9 + 9000 * k) for k in range(1000)]
    movies = [(k, f"Ferry ({1990 + k % 9})", "Saga") for k in range(19)]
    holdout_ratings = [row for row in ratings if row[1]] * 40 + ratings[:1]
    input_dir = tmp_path_factory.mktemp("held_back")
    return datasets.write_tables(
        input_dir, ratings=ratings, probe_ratings=holdout_ratings, movies=movies[1:]
    )


@pytest.mark.parametrize("name", SCORED_IN_ONE_PASS)
def test_scored_rows_are_aggregated_without_materializing(spark, many_held_back, name):
    broadcast_movies_only_conf = {BROADCAST_SETTING: "10000"}
    with settings(spark, broadcast_movies_only_conf), traffic(spark) as metrics:
        assert QUERIES[name](spark, many_held_back).toArrow().num_rows
    assert metrics["written_rows"] < 3000


@pytest.mark.usefixtures("no_broadcast")
def test_prediction_errors_are_enriched_without_materializing_or_rescoring(
    spark, many_held_back
):
    with traffic(spark) as metrics:
        errors = QUERIES["prediction_errors"](spark, many_held_back).toArrow()
    assert_same_rows(errors, run_sql(many_held_back, scoring_sql.PREDICTION_ERRORS))
    assert metrics["written_rows"] < 3000
    # Each row is shuffled once per join: movie biases, user biases and detail columns.
    assert metrics["shuffled_rows"] < 3.5 * errors.num_rows
