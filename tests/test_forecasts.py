"""Tests for scoring requested user-item pairs with the stored tuned model, and for yearly backtests."""

import threading
from functools import partial

import pandas as pd
import pytest
from halfstar.operators.catalog import parse_release_year
from halfstar.operators.model import fit_model
from halfstar.plans.score import predict
from halfstar.plans.stages import publish
from halfstar.queries import fitting, inputs, scoring
from halfstar.sources.tables import read_table
from halfstar.storage.versions import require_latest_version
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_as_pandas,
    collect_sorted_rows,
)


def test_prediction_matches_hand_computed_example(spark):
    """Check each prediction term against a hand-computed value.

    The global mean is 3 and the movie biases are 2/3 and -1. User 1's bias is (4/3 - 1)/3 = 1/9
    and user 2's is -1/3. All ratings fall in one week, whose residuals 11/9, -3/9 and -10/9
    average -2/27. The remaining errors are -14/27 at rating rate 2 and 28/27 at rate 1, so the
    correction for a movie scored once is 28/27.
    """
    ratings_df = make_input_df(
        spark, "ratings", [(1, 1, 5.0, 0), (2, 1, 3.0, 0), (1, 2, 1.0, 0)]
    )
    catalog_df = parse_release_year(
        make_input_df(spark, "movies", [(k, "Ferry (1969)", "") for k in (1, 2)])
    )
    scored_df = fit_model(ratings_df, catalog_df, lam=1).score(
        ratings_df.where("user_id = 2"), catalog_df
    )
    terms = collect_sorted_rows(
        scored_df, "item_bias", "user_bias", "time_effect", "correction", "prediction"
    )
    assert terms == [pytest.approx((2 / 3, -1 / 3, -2 / 27, 28 / 27, 20 / 9))]


def test_requests_are_scored_with_stored_tuned_model(spark, odd, tmp_path, monkeypatch):
    parameters = fitting.fit_rating_model(spark, odd, str(tmp_path)).toPandas()
    lam, span = parameters.set_index("term").value[["lam", "span"]]
    monkeypatch.delattr(scoring, "fit_rating_model")
    actual = scoring.predict_with_tuned_model(spark, odd, str(tmp_path))
    requests = read_input_as_pandas(
        odd, "probe_ratings LEFT JOIN catalog USING (item_id)"
    )
    requests = requests.dropna(subset=["user_id", "item_id"]).astype({"ts": float})
    expected = brute_force.predictions(
        read_input_as_pandas(odd, "detailed"), requests, lam, span
    )
    expected = expected.assign(
        lam=lam, span=span, prediction=expected.total.clip(0.5, 5)
    )
    assert_same_rows(actual, expected[actual.columns])
    valid = expected[(2 * expected.rating).isin(range(1, 11)) & expected.ts.notna()]
    metrics = (
        require_latest_version(spark, f"{tmp_path}/predict").read("metrics").first()
    )
    assert metrics.rmse == pytest.approx(
        brute_force.rmse(valid.prediction - valid.rating)
    )

    unlabeled_df = read_table(spark, odd, "probe_ratings").drop("rating")
    model_version = require_latest_version(spark, str(tmp_path))
    stage = partial(predict, model_version, unlabeled_df, inputs.catalog(spark, odd))
    rescored_df = publish(spark, f"{tmp_path}/predict", stage).read("predictions")
    assert_same_rows(rescored_df.select(actual.columns), actual)


def test_backtest_predicts_each_year_from_prior_years(spark, odd):
    ratings = read_input_as_pandas(odd, "detailed")
    expected_rows = []
    years = (
        ratings.ts.to_numpy()
        .astype("datetime64[s]")
        .astype("datetime64[Y]")
        .astype(int)
        + 1970
    )
    for year in sorted(set(years))[1:]:
        train = ratings[years < year]
        test = ratings[years == year]
        errors = (
            brute_force.predictions(train, test, 3.75, 0.15).total.clip(0.5, 5)
            - test.rating
        )
        baseline_errors = train.rating.mean() - test.rating[errors.notna()]
        counts = len(train), errors.count(), errors.isna().sum()
        expected_rows.append(
            (
                year,
                *counts,
                errors.mean(),
                *map(brute_force.rmse, (errors, baseline_errors)),
            )
        )
    actual = scoring.backtest_by_year(spark, odd)
    assert_same_rows(actual, pd.DataFrame(expected_rows, columns=actual.columns))
