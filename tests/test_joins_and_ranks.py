import pytest
from pyspark.sql import functions as F

from halfstar.operators import ranking, skew
from halfstar.operators.lookup import BROADCAST_SETTING, Lookup, join_lookups
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    traffic,
)

N_ROWS = 60_000
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates of one row."""
    return spark.range(0, N_ROWS, 1, 48).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(4000).selectExpr("id AS key", "concat('name ', id) AS name")


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(skewed, names, how):
    joined_df = join_lookups(skewed, Lookup.build(names, "key"), how=how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(names, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_spread_across_partitions(spark, skewed, names):
    with settings(spark, FIXED_PARTITIONS):
        assert max_partition_size(skewed.join(names, "key", "left")) > N_ROWS / 3
        assert (
            max_partition_size(join_lookups(skewed, Lookup.build(names, "key")))
            < N_ROWS / 8
        )
        clustered_df = skew.cluster_by(skewed, "key", skew.hot_keys(skewed, "key"))
        assert max_partition_size(clustered_df) < N_ROWS / 8


def test_string_bytes_count_toward_broadcast_threshold(spark, skewed):
    df = spark.range(100).selectExpr(
        "id AS key", "id AS number", "repeat('é', 500) AS text"
    )
    lookup = Lookup.measure(df, "key")
    assert (lookup.rows, lookup.text_bytes) == (100, 100_000)
    with settings(spark, {BROADCAST_SETTING: "50000"}):
        assert "SortMergeJoin" in get_executed_plan(join_lookups(skewed, lookup))
        assert "SortMergeJoin" not in get_executed_plan(
            join_lookups(skewed, lookup.select("number"))
        )


def test_broadcast_columns_are_not_shuffled(spark, skewed, names):
    digests_df = spark.range(500).selectExpr(
        "id AS key", "sha2(string(id), 512) AS digest"
    )
    small_lookup = Lookup.build(digests_df, "key")
    large_lookup = Lookup.build(names, "key")
    with settings(spark, {BROADCAST_SETTING: "150000"}):
        with traffic(spark, in_bytes=True) as baseline_metrics:
            join_lookups(skewed, large_lookup).toArrow()
        with traffic(spark, in_bytes=True) as combined_metrics:
            joined = join_lookups(skewed, small_lookup, large_lookup).toArrow()
    assert_same_rows(
        joined, skewed.join(digests_df, "key", "left").join(names, "key", "left")
    )
    assert (
        combined_metrics["shuffled_bytes"] < 1.05 * baseline_metrics["shuffled_bytes"]
    )


def test_rejects_lookup_with_unknown_row_size(spark, skewed):
    with pytest.raises(TypeError):
        join_lookups(
            skewed,
            Lookup(spark.range(1).selectExpr("id AS key", "array(id)"), "key", 1),
        )


def test_row_numbers_are_global_with_skewed_sort_key(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 5, id % 11) AS value")
    with settings(spark, FIXED_PARTITIONS):
        numbered_df = ranking.with_row_number(df, [F.desc("value"), "id"], start=0)
    expected = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(numbered_df, "position", "id") == [
        (i, row[0]) for i, row in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("losses", "winner"),
    [([0.9, 0.8, 0.8], 1.0), ([None, 0.9, 0.8], 2.0), ([None] * 3, -1.0)],
)
def test_selects_lowest_loss_and_breaks_ties_by_lowest_parameter(spark, losses, winner):
    sweep_df = spark.createDataFrame(
        list(zip([0.0, 1.0, 2.0], losses)), "lam double, rmse double"
    )
    marked_df = ranking.mark_best(sweep_df, "rmse", "lam")
    assert ranking.get_best_parameter(marked_df, "lam", default=-1.0) == winner
    assert [row[2] for row in collect_sorted_rows(marked_df)] == [
        lam == winner for lam in range(3)
    ]


@pytest.mark.parametrize("partitions, n_hot", [(8, 2), (93, 3), (6000, 3)])
def test_hot_keys_from_frequent_key_counts_match_full_counts(spark, partitions, n_hot):
    # With eight partitions, key -1 (all in the first task) is hot by one row; -2 is one row short.
    key_expr = (
        "CASE WHEN id < 1001 THEN -1 WHEN id < 2001 THEN -2 WHEN id % 5 = 0 THEN -3"
    )
    df = spark.range(0, 16_000, 1, 4).selectExpr(
        f"{key_expr} WHEN id < 15999 THEN id END AS key"
    )
    full_counts_df = spark.createDataFrame(
        df.groupBy("key").agg(F.count("*").alias("n")).toArrow()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        hot_keys_df = skew.select_hot_keys(
            skew.count_frequent_keys(df, "key"), "key", 16_000
        )
        assert collect_sorted_rows(hot_keys_df) == collect_sorted_rows(
            skew.select_hot_keys(full_counts_df, "key")
        )
    assert hot_keys_df.count() == n_hot
