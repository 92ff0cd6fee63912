"""Tests for queries comparing the model with its extensions, using pandas and NumPy references."""

import numpy as np
import pandas as pd

from halfstar.queries import fitting, fitting_sql
from tests import brute_force
from tests.support import assert_same_rows, read_input_as_pandas, run_sql_to_pandas


def losses(holdout, **variants):
    rmse = [
        brute_force.rmse(prediction.clip(0.5, 5) - holdout.rating)
        for prediction in variants.values()
    ]
    return pd.DataFrame({"variant": list(variants), "n": len(holdout), "rmse": rmse})


def test_joint_fit_matches_dense_ridge_regression(spark, data_dir):
    ratings = read_input_as_pandas(data_dir, "history")
    holdout = run_sql_to_pandas(data_dir, fitting_sql.BIAS_PREDICTIONS).dropna()
    ids = pd.concat([ratings, holdout])[["item_id", "user_id"]].astype(str)
    train, test = np.split(pd.get_dummies(ids).to_numpy(float), [len(ratings)])
    mu = ratings.rating.mean()
    ridge = 3.75 * np.eye(train.shape[1])
    effects = np.linalg.solve(train.T @ train + ridge, train.T @ (ratings.rating - mu))
    expected = losses(holdout, one_pass=holdout.prediction, joint=mu + test @ effects)
    assert_same_rows(
        fitting.joint_model_rmse(spark, data_dir), expected, tolerance=1e-4
    )
