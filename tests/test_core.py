from halfstar.operators.core import compute_k_core
from halfstar.queries import preparation
from halfstar.storage.versions import require_latest_version
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_as_pandas,
    collect_sorted_rows,
)


def reference_k_core(pairs):
    """Compute the 5-core by removing the lowest-degree user or movie, one at a time."""
    while True:
        degrees = pairs.apply(lambda ids: ids.map(ids.value_counts()))
        if pairs.empty or degrees.min(axis=None) >= 5:
            return pairs
        id_col = degrees.min().idxmin()
        pairs = pairs[pairs[id_col] != pairs[id_col][degrees[id_col].idxmin()]]


def test_stored_core_matches_reference_k_core(spark, data_dir, tmp_path):
    expected = read_input_as_pandas(data_dir, "history").drop(columns="week")
    core = reference_k_core(expected[["user_id", "item_id"]].drop_duplicates())
    for entity in ("user", "item"):
        expected[f"{entity}_in_core"] = expected[f"{entity}_id"].isin(
            core[f"{entity}_id"]
        )
    assert_same_rows(
        preparation.dense_rating_core(spark, data_dir, str(tmp_path)), expected
    )
    stored_df = require_latest_version(spark, str(tmp_path)).read("core")
    assert_same_rows(stored_df, expected[expected.user_in_core & expected.item_in_core])


def test_pruning_cascades_and_duplicate_ratings_do_not_increase_degree(spark):
    biclique = [(user, item) for user in (1, 2) for item in (1, 2)]
    chain = [(user, user + offset) for user in range(2, 6) for offset in (0, 1)]
    ratings_df = make_input_df(
        spark, "ratings", [(*pair, 3.0, 0) for pair in biclique + chain * 3]
    )
    core = compute_k_core(ratings_df, min_items=2, min_users=2)
    assert (
        collect_sorted_rows(core.users.table)
        == collect_sorted_rows(core.items.table)
        == [(1, 2), (2, 2)]
    )
