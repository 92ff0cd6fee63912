"""Tests for the iterative solvers against dense linear algebra and holdout accuracy."""

import itertools

import numpy as np
import pandas as pd
import pytest

from halfstar.operators import joint
from halfstar.queries import fitting, tastes_sql
from tests.support import make_input_df, read_input_as_pandas, run_sql_to_pandas


def dense_residuals(data_dir):
    entries = run_sql_to_pandas(data_dir, tastes_sql.RESIDUAL_MATRIX)
    return (
        entries.pivot(index="user_id", columns="item_id", values="residual")
        .fillna(0)
        .to_numpy()
    )


def side(factors, side_name, value_col):
    side_factors = factors[factors.side == side_name]
    return side_factors.pivot(
        index="id", columns="component", values=value_col
    ).to_numpy()


def optimality_gaps(ratings, effects, lam):
    """Return each effect's distance from its optimal value with all other effects held fixed."""
    item_bias = effects["item"]
    user_bias = effects["user"]
    fitted = (
        ratings.rating.mean()
        + ratings.item_id.map(item_bias)
        + ratings.user_id.map(user_bias)
    )
    residuals = ratings.rating - fitted
    sides = (
        (residuals.groupby(ratings.item_id), item_bias),
        (residuals.groupby(ratings.user_id), user_bias),
    )
    return pd.concat(
        (grouped.sum() - lam * bias) / (grouped.size() + lam) for grouped, bias in sides
    ).abs()


def test_joint_penalized_biases_are_optimal(spark, data_dir):
    actual = (
        fitting.joint_penalized_biases(spark, data_dir)
        .toPandas()
        .set_index(["side", "id"])
    )
    assert all(
        optimality_gaps(read_input_as_pandas(data_dir, "history"), actual.bias, 3.75)
        <= joint.TOLERANCE
    )


def test_joint_least_squares_effects_are_optimal(spark, data_dir):
    actual = fitting.joint_least_squares_effects(spark, data_dir).toPandas()
    effects = actual.set_index(["term", "id"]).value
    ratings = read_input_as_pandas(data_dir, "history")
    assert all(optimality_gaps(ratings, effects, 0) <= joint.TOLERANCE)
    assert ratings.user_id.map(effects["user"]).mean() == pytest.approx(0, abs=1e-12)
    assert effects["mu"][0] == pytest.approx(ratings.rating.mean())
    rates = read_input_as_pandas(data_dir, "rates").dropna()
    slope, _ = np.polyfit(rates.popularity_rate, rates.item_id.map(effects["item"]), 1)
    assert effects["popularity_slope"][0] == pytest.approx(slope)


def test_joint_biases_converge_on_user_item_chain(spark):
    chain_rows = [
        (i, i + step, 2.0 + 2 * step, 0) for i in range(12) for step in (0, 1)
    ]
    ratings_df = make_input_df(spark, "ratings", chain_rows)
    actual = (
        joint.fit_joint_biases(ratings_df, 0)
        .stacked()
        .toPandas()
        .set_index(["side", "id"])
    )
    assert all(
        optimality_gaps(ratings_df.toPandas(), actual.bias, 0) <= joint.TOLERANCE
    )
