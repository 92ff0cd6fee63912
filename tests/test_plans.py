"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest.mock import Mock

import pytest

from halfstar.operators import penalty, skew
from halfstar.operators.model import RatingModel
from halfstar.queries import exploration, inputs, preparation
from tests.support import get_executed_plan


def test_user_profile_pushes_down_filters_and_shuffles_once(spark, odd):
    plan = get_executed_plan(exploration.user_profile(spark, odd))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(user_id\)", plan)
    assert (plan.count("Exchange"), "partial_sum" in plan) == (1, True)


def test_genre_query_prunes_title_column(spark, odd):
    plan = get_executed_plan(exploration.approx_audience_by_genre(spark, odd))
    assert "ReadSchema: struct<item_id:bigint,genres:string>" in plan


def test_latest_rating_per_pair_avoids_sort(spark, odd):
    assert "Sort" not in get_executed_plan(
        preparation.latest_rating_per_pair(spark, odd)
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        exploration.ratings_with_group_stats,
        exploration.user_effect_intervals,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_window_or_single_partition_exchange(spark, odd, query):
    plan = get_executed_plan(query(spark, odd))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_small_stored_model_scores_without_python_udf_or_shuffle(spark, odd, tmp_path):
    model = RatingModel.load(inputs.stored_model(spark, odd, str(tmp_path)))
    plan = get_executed_plan(model.predict(inputs.held_back(spark, odd)))
    assert "Python" not in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("no_broadcast")
def test_fit_derives_hot_keys_from_existing_counts(spark, odd, monkeypatch):
    monkeypatch.delattr(skew, "hot_keys")
    model = inputs.fit_default_model(spark, odd)
    assert "SortMergeJoin" in get_executed_plan(
        model.residuals(inputs.history(spark, odd))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_sweep_detects_hot_item_keys_only_once(spark, odd, monkeypatch):
    hot_keys_spy = Mock(wraps=skew.hot_keys)
    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    penalty.kfold_penalty_sweep(inputs.history(spark, odd))
    assert [call.args[1] for call in hot_keys_spy.call_args_list].count("item_id") == 1
