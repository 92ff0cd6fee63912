import numpy as np
import pandas as pd
import pytest

from halfstar.operators import taste_groups
from halfstar.operators.biases import fit_biases
from halfstar.operators.recommend import recommend_top_k
from tests import brute_force
from tests.support import make_input_df, collect_sorted_rows, run_sql


def test_finds_clusters_separated_only_by_low_affinity_genres(spark):
    points = np.random.default_rng(0).normal(scale=0.01, size=(400, 100))
    points[:, :92] += 1
    points[range(400), 92 + np.arange(400) % 8] += 0.5
    rows = [
        (user, f"g{genre}", float(value))
        for (user, genre), value in np.ndenumerate(points)
    ]
    affinities = spark.createDataFrame(rows, ["user_id", "genre", "affinity"])
    actual = taste_groups.fit_taste_groups(affinities).toPandas()
    assert actual.taste_group.nunique() == 8
    assert (actual.distance**2).sum() < 1.1 * brute_force.lowest_k_means_cost(
        points, 8, searches=10
    )


def test_empty_clusters_are_reseeded(spark):
    affinities = spark.createDataFrame(
        [(user, "Saga", float(user % 3)) for user in range(30)],
        ["user_id", "genre", "affinity"],
    )
    single_cluster_df = affinities.selectExpr("user_id", "0 AS taste_group")
    actual = taste_groups.refine_groups(affinities, single_cluster_df, 3)
    assert set(collect_sorted_rows(actual, "taste_group", "distance")) == {
        (0, 0),
        (1, 0),
        (2, 0),
    }


def test_fewer_users_than_clusters(spark):
    affinities = spark.createDataFrame(
        [(1, "Saga", 0.5), (2, "Farce", -0.5), (3, "Farce", -0.5)],
        ["user_id", "genre", "affinity"],
    )
    actual = collect_sorted_rows(taste_groups.fit_taste_groups(affinities))
    assert [row[2] for row in actual] == [0, 0, 0]
    assert actual[0][1] != actual[1][1] == actual[2][1]


@pytest.mark.parametrize("k", [10, 70])
def test_recommendations_for_users_with_few_unrated_items(spark, k):
    n_items = 300
    unrated = {
        1: [],
        2: [0, 63, 64, 299],
        3: list(range(128, n_items)),
        4: list(range(0, n_items, 25)),
        5: list(range(n_items - 1)),
    }
    rows = [
        (user, item, 3.0, 0)
        for user in unrated
        for item in set(range(n_items)) - set(unrated[user])
    ]
    ratings = make_input_df(spark, "ratings", rows)
    actual = recommend_top_k(fit_biases(ratings), ratings, k)
    assert collect_sorted_rows(actual, "user_id", "position", "item_id") == [
        (user, position, item)
        for user, items in unrated.items()
        for position, item in enumerate(items[:k], start=1)
    ]
