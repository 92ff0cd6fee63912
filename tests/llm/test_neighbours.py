import numpy as np
import pytest

from halfstar.llm import neighbours, queries
from halfstar.llm.hilbert import compute_hilbert_keys
from tests.llm.corpus import FORCE_SHUFFLE_SETTINGS, with_conflicting_columns
from tests.support import collect_sorted_rows, settings


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def recall(neighbours_df, vectors, k, spacing=20):
    """Return recall@k against a brute-force search, asserting that ranks and scores are correct."""
    hits = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == scores[rows.vec_id].tolist()
        hits.append(np.isin(np.argsort(-scores, kind="stable")[:k], rows.vec_id))
    assert len(hits) == len(vectors[::spacing])
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1)
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(keys)))
    assert set(np.abs(np.diff(cells[:, keys.argsort()])).sum(axis=0)) == {1}


def test_recall_on_sample_data(spark, small):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, small, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.float32([row[1] for row in rows])
    assert recall(queries.nearest_embeddings(spark, small), vectors, 20) >= 0.9


def test_recall_when_queries_far_exceed_window_calibration_sample(spark):
    vectors = np.float32(np.random.default_rng(0).normal(size=(3000, 24)))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, 20
    )
    assert len(vectors) // 2 > 5 * neighbours.SAMPLE_QUERIES
    assert recall(neighbours_df, vectors, 20, spacing=2) >= 0.9


def test_search_window_stays_narrow_for_clusters_with_uneven_norms_and_duplicate_skew(
    spark, monkeypatch, caplog
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
    vectors = np.float32(vectors + 0.2 * rng.normal(size=vectors.shape))
    vectors[::3] = vectors[1]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 32 * 200)
    with settings(spark, FORCE_SHUFFLE_SETTINGS), caplog.at_level(
        "INFO", neighbours.__name__
    ):
        neighbours_df = neighbours.find_nearest_neighbours(
            vectors_df.where("vec_id % 20 = 0"), vectors_df, 10
        )
        assert recall(neighbours_df, vectors, 10) >= 0.9
    window_radius, num_vectors, _ = caplog.records[-1].args
    assert window_radius < num_vectors / 15


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0]),
        (3, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ] * 2
    rows = table(spark, rows + list(enumerate(invalid_vectors, start=10)))
    rows = with_conflicting_columns(rows, "score rank digest is_query length")
    neighbours_df = neighbours.find_nearest_neighbours(
        rows.where("vec_id NOT IN (1, 2, 3)"), rows, 5
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    for input_dfs in ((rows, rows.limit(0)), (rows.limit(0), rows.limit(0))):
        empty_df = neighbours.find_nearest_neighbours(*input_dfs, 5)
        assert (empty_df.count(), empty_df.dtypes) == (0, neighbours_df.dtypes)
