import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import feast, queries, whitening
from halfstar.plans.stages import publish
from halfstar.sources.tables import table_path
from tests.llm.corpus import FORCE_SHUFFLE_SETTINGS, with_conflicting_columns
from tests.support import collect_sorted_rows, settings

SPECTRA = {
    "nearly even": np.linspace(1.05, 0.95, 64),
    "steep": np.geomspace(1, 1e-9, 30),
    "one giant": np.append(1e7, np.linspace(2, 1, 40)),
    "all tied": np.ones(20),
    "tied across the cut": np.repeat([5.0, 3.0, 3.0 - 1e-9, 1.0], [7, 6, 8, 9]),
    "low rank": np.append([3.0, 2.0, 1.0], np.zeros(30)),
    "one dimension": np.array([4.0]),
    "long": 1 / np.arange(1, 301),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def embeddings(vectors):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float32())),
    ]
    return pa.table(columns, names=["vec_id", "embedding"])


@pytest.mark.parametrize("name", SPECTRA)
def test_contour_integration_finds_top_eigenpairs(spark, name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    expected = SPECTRA[name][SPECTRA[name] > 0][:16]
    eigenvalues, eigenvectors = feast.compute_top_eigenpairs(
        spark.sparkContext, matrix, 16
    )
    np.testing.assert_allclose(eigenvalues, expected, rtol=1e-8)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-14 * expected[0]
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-7
    )


def test_inertia_counts_and_quadrature_match_dense_solver():
    matrix = make_matrix_with_spectrum(np.arange(20.0) - 5)
    shifts, (eigenvalues, eigenvectors) = np.arange(-6.5, 16), np.linalg.eigh(matrix)
    assert feast.InertiaCounter.of(matrix).above(shifts).tolist() == [
        sum(eigenvalues > s) for s in shifts
    ]
    assert feast.InertiaCounter.of(np.diag([1.0, 2.0, 3.0])).above(np.array([2.0])) == 1
    filter_response = 1 / (
        1 + ((eigenvalues - 4) / 1.5) ** (2 * feast.QUADRATURE_NODES)
    )
    np.testing.assert_allclose(
        feast.apply_spectral_projector(matrix, eigenvectors, 4, 1.5),
        eigenvectors * filter_response,
        atol=1e-13,
    )


def test_raises_when_eigenpair_count_differs_from_inertia_count():
    with pytest.raises(ArithmeticError, match="found"):
        feast.compute_interval_eigenpairs(
            make_matrix_with_spectrum(np.arange(10) / 45),
            feast.SpectralInterval(0.1, 0.05, 4, 3),
        )


def assert_matches_dense_whitening(actual, ids, vectors):
    points = np.floor(64 * np.array(vectors, dtype=float)).astype(int) + 1_000_000
    distinct_points = np.unique(points, axis=0)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    )
    n_components = min(16, n - 1, points.shape[1])
    expected = (
        (points - sums / n)
        @ eigenvectors[:, :n_components]
        / np.sqrt(eigenvalues[:n_components])
    )
    actual = actual.orderBy("vec_id", "component").toPandas()
    whitened = actual.whitened.to_numpy().reshape(-1, n_components)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert actual.vec_id.tolist() == np.repeat(ids, n_components).tolist() and set(
        actual.n
    ) == {n}
    assert actual.component.tolist() == list(range(1, n_components + 1)) * len(ids)
    assert (
        actual.deviation[::n_components].tolist()
        == ((n * points - sums) ** 2).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(whitened, expected * signs, atol=1e-9)
    np.testing.assert_allclose(
        actual.explained[:n_components],
        eigenvalues[:n_components] / eigenvalues.sum(),
        rtol=1e-10,
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-10


def test_sample_embeddings_match_dense_whitening(spark, small):
    columns = (
        pq.read_table(table_path(small, "embeddings")).sort_by("vec_id").to_pydict()
    )
    actual = queries.whitened_embeddings(spark, small)
    assert_matches_dense_whitening(actual, columns["vec_id"], columns["embedding"])


def test_fit_deduplicates_vectors_and_excludes_invalid_ones(spark, tmp_path):
    valid_vectors = (
        np.random.default_rng(0).normal(size=(6, 20)).astype(np.float32).tolist()
    )
    valid_vectors += [valid_vectors[0]] * 300
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([value] + [0.0] * 19 for value in (None, np.nan, -np.inf, 1e30)),
    ]
    pq.write_table(
        embeddings(valid_vectors + invalid_vectors), table_path(tmp_path, "embeddings")
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = queries.whitened_embeddings(spark, str(tmp_path))
        assert_matches_dense_whitening(actual, range(len(valid_vectors)), valid_vectors)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_zero_variance_input_returns_no_components(spark, tmp_path, vectors):
    pq.write_table(embeddings(vectors), table_path(tmp_path, "embeddings"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_full_whitening_gives_identity_covariance_despite_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "ENTRIES_PER_TASK", 100)
    rng = np.random.default_rng(1)
    vectors = 1e8 + rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))
    rows = [*enumerate(vectors.tolist()), (None, None)]
    rows = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(12)
    rows = with_conflicting_columns(rows, "vector whitened n")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        model = whitening.fit_whitening(whitening.FitDataset.of(rows))
    null_row, *whitened_rows = collect_sorted_rows(
        whitening.whiten(rows, model), "vec_id", "vector", "whitened"
    )
    assert null_row == (None, "extra", None)
    covariance = np.cov(np.array([row[2] for row in whitened_rows]).T, bias=True)
    np.testing.assert_allclose(covariance, np.eye(12), atol=1e-9)


@pytest.mark.parametrize("dimensions, width", [(5, 3), (2, 0), (0, 0)])
def test_model_save_and_load_round_trip(spark, tmp_path, dimensions, width):
    rng = np.random.default_rng(2)
    axes = rng.normal(size=(dimensions, width))
    model = whitening.WhiteningModel(
        1e6 + rng.normal(size=dimensions), axes, rng.random(width), 7 / 3
    )
    loaded = whitening.WhiteningModel.load(publish(spark, str(tmp_path), model.save))
    np.testing.assert_equal(vars(loaded), vars(model))
