import numpy as np

from halfstar.queries import exploration, exploration_sql, scoring, scoring_sql
from tests.support import read_input_as_pandas, run_sql_to_pandas


def rank_error(values, estimate, quantile):
    """Return the rank distance from the exact quantile. `estimate` must be one of `values`."""
    ranks = 1 + np.flatnonzero(np.abs(np.sort(values) - estimate) < 1e-9)
    return np.abs(ranks - quantile * len(values)).min()


def test_approx_distinct_users_are_within_tolerance(spark, medium):
    approx = exploration.approx_audience_by_genre(spark, medium).toPandas()
    exact = run_sql_to_pandas(medium, exploration_sql.EXACT_AUDIENCE_BY_GENRE)
    joined = approx.merge(exact, on=["genres", "n"])
    assert len(joined) == len(approx) == len(exact)
    assert all(
        abs(joined.approx_users - joined.users) <= np.maximum(0.03 * joined.users, 1)
    )


def test_approx_count_quartiles_are_within_one_rank(spark, data_dir):
    counts_by_year = read_input_as_pandas(data_dir, "rates").groupby("release_year").n
    actual = exploration.approx_count_quartiles_by_year(spark, data_dir).collect()
    assert {
        row.release_year: row.n_items for row in actual
    } == counts_by_year.size().to_dict()
    for row in actual:
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert (
                rank_error(
                    counts_by_year.get_group(row.release_year), estimate, quantile
                )
                <= 1
            )


def test_approx_error_quantiles_are_within_one_rank(spark, data_dir):
    errors = run_sql_to_pandas(data_dir, scoring_sql.PREDICTION_ERRORS)
    errors_by_year = errors.error.abs().groupby(errors.release_year.fillna(-1))
    actual = (
        scoring.approx_error_quantiles(spark, data_dir)
        .fillna(-1, ["release_year"])
        .collect()
    )
    assert {
        row.release_year: row.n for row in actual
    } == errors_by_year.size().to_dict()
    for row in actual:
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (
                rank_error(
                    errors_by_year.get_group(row.release_year), estimate, quantile
                )
                <= 1
            )
