import math

import pytest
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.operators import split
from halfstar.queries import preparation
from halfstar.queries.inputs import history
from tests.support import assert_same_rows, make_input_df, collect_sorted_rows


def make_ratings_df(spark, values):
    return make_input_df(
        spark, "ratings", [(i, i, value, i) for i, value in enumerate(values)]
    )


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([], []),
        ([3.0] * 4, [(1, 3.0, 3.0, 4)]),
        ([1.0, 5.0], [(1, 1.0, 2.0, 1), (4, 4.0, 5.0, 1)]),
        ([1.0, 1.0, 1.0, 2.0, 5.0], [(1, 1.0, 2.0, 4), (2, 2.0, 5.0, 1)]),
    ],
)
def test_strata_are_bounded_by_distinct_quartiles(spark, values, strata):
    assert (
        collect_sorted_rows(split.rating_strata(make_ratings_df(spark, values)))
        == strata
    )


def test_each_stratum_has_exact_holdout_size(spark, data_dir):
    split_df = preparation.stratified_split(spark, data_dir)
    assert_same_rows(split_df.select(*RATING_COLUMNS), history(spark, data_dir))
    sizes_df = split_df.groupBy("stratum").agg(F.count("*"), F.count_if("is_test"))
    strata_df = preparation.rating_strata(spark, data_dir)
    assert collect_sorted_rows(sizes_df) == collect_sorted_rows(
        strata_df, "stratum", "n", "n_holdout"
    )


def test_holdout_size_is_unaffected_by_floating_point_error(spark):
    split_df = split.stratified_split(make_ratings_df(spark, [3.0] * 100), share=0.07)
    assert split_df.where("is_test").count() == 7


def test_split_depends_on_seed_but_not_on_partitioning(spark, odd):
    ratings_df = history(spark, odd)
    baseline_rows = collect_sorted_rows(split.stratified_split(ratings_df))
    repartitioned_df = ratings_df.repartition(5).sortWithinPartitions("ts")
    assert (
        collect_sorted_rows(split.stratified_split(repartitioned_df)) == baseline_rows
    )
    assert (
        collect_sorted_rows(split.stratified_split(ratings_df, seed=2)) != baseline_rows
    )


def test_large_groups_are_sampled_proportionally(spark, medium):
    split_pdf = preparation.stratified_split(spark, medium).toPandas()
    for key in (split_pdf.user_id, split_pdf.item_id, split_pdf.ts // 31_557_600):
        groups = (
            split_pdf.is_test.groupby(key).agg(["size", "mean"]).query("size >= 1000")
        )
        assert len(groups) and all(
            abs(groups["mean"] - 0.1) < 4 * (0.09 / groups["size"]) ** 0.5
        )


def test_duplicate_rows_are_sampled_individually(spark):
    n_duplicates = 3 * split.COPIES_PER_BLOCK + 1
    rows = [(1, 1, 4.0, 1)] * n_duplicates + [(2, i, 4.0, i) for i in range(20_000)]
    split_df = split.stratified_split(make_input_df(spark, "ratings", rows))
    user_counts = collect_sorted_rows(
        split_df.groupBy("user_id").agg(F.count("*"), F.count_if("is_test"))
    )
    assert [row[1] for row in user_counts] == [n_duplicates, 20_000]
    assert sum(row[2] for row in user_counts) == math.ceil(len(rows) / 10)
    assert user_counts[0][2] == pytest.approx(n_duplicates / 10, rel=0.05)


def test_cold_start_repair_checks_against_original_train_set(spark):
    def make_pairs_df(*pairs):
        return make_input_df(
            spark, "ratings", [(user_id, item_id, 3.0, 0) for user_id, item_id in pairs]
        )

    repaired_df = split.repair_cold_start(
        make_pairs_df((1, 1), (2, 2)), make_pairs_df((1, 2), (3, 1), (1, 9), (3, 9))
    )
    assert collect_sorted_rows(repaired_df, "user_id", "item_id", "split", "moved") == [
        (1, 1, "train", False),
        (1, 2, "holdout", False),
        (1, 9, "train", True),
        (2, 2, "train", False),
        (3, 1, "train", True),
        (3, 9, "train", True),
    ]
