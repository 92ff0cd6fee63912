import numpy as np
import pandas as pd

from halfstar.operators import traits
from halfstar.operators.biases import fit_biases
from halfstar.operators.catalog import parse_release_year
from halfstar.queries import fitting_sql, inputs, scoring, scoring_sql
from halfstar.storage.versions import require_latest_version
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_as_pandas,
    run_sql_to_pandas,
)


def dense_trait_biases(data_dir):
    """Return the intercept and each catalog movie's trait bias from a dense ridge regression."""
    catalog = read_input_as_pandas(data_dir, "catalog").set_index("item_id")
    genres = catalog.genres.fillna("").str.get_dummies("|")
    features = pd.concat(
        [genres, pd.get_dummies(catalog.release_year // 10)], axis=1
    ).astype(float)
    biases = (
        run_sql_to_pandas(data_dir, fitting_sql.ITEM_BIASES)
        .set_index("item_id")
        .item_bias
    )
    design_matrix = np.column_stack(
        [np.ones(len(biases)), features.reindex(biases.index, fill_value=0)]
    )
    ridge = 3.75**0.5 * np.eye(design_matrix.shape[1])[1:]
    weights = np.linalg.lstsq(
        np.vstack([design_matrix, ridge]), np.pad(biases, (0, len(ridge)))
    )[0]
    return weights[0], weights[0] + features @ weights[1:]


def test_cold_start_predictions_match_dense_ridge_regression(spark, data_dir, tmp_path):
    intercept, trait_biases = dense_trait_biases(data_dir)
    expected = run_sql_to_pandas(
        data_dir, f"FROM ({scoring_sql.SCORE_HOLDOUT}) WHERE prediction IS NULL"
    )
    missing_code = expected.user_bias.isna() + 2 * expected.item_bias.isna()
    expected["missing"] = missing_code.map({1: "user", 2: "item", 3: "both"})
    expected["trait_bias"] = expected.item_id.map(trait_biases).fillna(intercept)
    total_bias = (
        expected.item_bias.fillna(expected.trait_bias)
        + expected.user_bias.fillna(0)
        + expected.time_effect
    )
    mu = read_input_as_pandas(data_dir, "history").rating.mean()
    expected["prediction"] = (mu + total_bias - expected.correction).clip(0.5, 5)
    actual = scoring.predict_cold_start(spark, data_dir, str(tmp_path))
    assert len(expected) > 0
    assert_same_rows(actual, expected[actual.columns])
    version = require_latest_version(spark, f"{tmp_path}/cold_start")
    recomputed_df = traits.TraitModel.load(version).apply(
        inputs.catalog(spark, data_dir)
    )
    for df in (version.read("trait_biases"), recomputed_df):
        assert_same_rows(df, trait_biases.rename("trait_bias").reset_index())


def test_weights_are_unchanged_when_traits_exceed_collect_limit(spark, monkeypatch):
    movies = [(1, "A (1999)", "Saga|Farce"), (2, "B (1990)", "Saga"), (3, "C", "Farce")]
    catalog_df = parse_release_year(make_input_df(spark, "movies", movies))
    biases = fit_biases(
        make_input_df(spark, "ratings", [(1, item, item + 1.0, 0) for item in range(4)])
    )
    expected = traits.fit_traits(biases, catalog_df).weights.table
    monkeypatch.setattr(traits, "MAX_FETCHED_TRAITS", 0)
    assert_same_rows(traits.fit_traits(biases, catalog_df).weights.table, expected)
