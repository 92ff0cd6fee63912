"""Tests for block matrix products against dense references, and for the data their jobs transfer."""

import numpy as np
import pandas as pd
import pytest
from halfstar.operators import joint
from tests.support import settings

N_USERS, N_ITEMS = 600, 400


@pytest.fixture
def dense():
    rng = np.random.default_rng(0)
    is_rated = rng.random((N_USERS, N_ITEMS)) < 0.08
    is_rated[0] = is_rated[:, 0] = True
    return is_rated * rng.normal(size=is_rated.shape)


@pytest.fixture
def entries(spark, dense):
    users, items = dense.nonzero()
    columns = {
        "user_id": users - 5,
        "item_id": items << 33,
        "value": dense[users, items],
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def to_sorted_array(df):
    return df.toPandas().set_index(df.columns[0]).sort_index().to_numpy()


def test_fits_joint_biases_without_broadcast(spark, entries):
    ratings_df = entries.selectExpr(
        "user_id", "item_id", "3 + sign(value) AS rating", "0L AS ts"
    )
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        model = joint.fit_joint_biases(ratings_df, 0)
    scored = model.apply(ratings_df).toPandas()
    for ids in (scored.user_id, scored.item_id):
        assert (scored.rating - scored.baseline).groupby(
            ids
        ).mean().abs().max() <= joint.TOLERANCE
