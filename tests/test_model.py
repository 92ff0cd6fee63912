import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.operators import penalty, profiles, split, time_curve
from halfstar.operators.biases import fit_biases
from halfstar.operators.catalog import parse_release_year
from halfstar.operators.evaluation import (
    correction_significance,
    overall_rmse,
    prediction_error,
)
from halfstar.operators.model import RatingModel, fit_model
from halfstar.queries import fitting, fitting_sql, inputs, scoring_sql
from halfstar.storage.versions import require_latest_version
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_as_pandas,
    collect_sorted_rows,
    settings,
    run_sql_to_pandas,
)

SAMPLE_RATINGS = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 1, 4.0),
    (2, 2, 2.0),
    (3, 1, 4.5),
    (3, 3, 2.5),
]


@pytest.fixture
def by_hand(spark):
    return make_input_df(spark, "ratings", [(*row, 0) for row in SAMPLE_RATINGS])


def test_biases_match_hand_computed_values(by_hand):
    model = fit_biases(by_hand, lam=1)
    expected = [0.75, -2 / 3, -0.5, 11 / 36, -13 / 36, -1 / 12]
    assert model.mu == 3.5
    assert [row[-1] for row in collect_sorted_rows(model.stacked())] == pytest.approx(
        expected
    )


def test_effect_interval_is_inclusive_and_null_for_single_rating(by_hand):
    intervals_df = profiles.effect_intervals(profiles.summarize(by_hand, "item_id"))
    assert collect_sorted_rows(intervals_df, "item_id", "included", "position") == [
        (1, False, 3),
        (2, True, 1),
        (3, None, 2),
    ]


def test_penalty_sweep_matches_41_separate_fits(spark, data_dir):
    ratings_df = inputs.history(spark, data_dir)
    split_pdf = split.stratified_split(ratings_df, 0.3, purpose="tuning").toPandas()
    initial_train = split_pdf[~split_pdf.is_test]
    test_mask = (
        split_pdf.is_test
        & split_pdf.user_id.isin(initial_train.user_id)
        & split_pdf.item_id.isin(initial_train.item_id)
    )
    test = split_pdf[test_mask]
    train = split_pdf[~test_mask]
    mu = split_pdf.rating.mean()
    expected = pd.DataFrame(
        {"lam": np.arange(41) / 4, "n_fit": len(train), "n_test": len(test)}
    )
    expected["rmse"] = [
        brute_force.rmse(brute_force.baseline(test, train, mu, lam) - test.rating)
        for lam in expected.lam
    ]
    expected["is_best"] = expected.index == expected.rmse.idxmin()
    assert_same_rows(fitting.penalty_sweep(spark, data_dir), expected)


def test_kfold_sweep_handles_users_split_across_batches_and_partitions(spark, odd):
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_batch_conf):
        actual = penalty.kfold_penalty_sweep(
            inputs.history(spark, odd).repartition(6, "ts")
        )
        assert_same_rows(
            actual, run_sql_to_pandas(odd, fitting_sql.KFOLD_PENALTY_SWEEP)
        )


def test_sweep_with_empty_test_set_has_no_best_parameter(spark):
    cold_start_df = make_input_df(spark, "ratings", [(i, i, 3.0, i) for i in range(9)])
    assert collect_sorted_rows(penalty.penalty_sweep(cold_start_df, [0, 2])) == [
        (0.0, 9, 0, None, False),
        (2.0, 9, 0, None, False),
    ]


def test_tuned_biases_are_refitted_on_all_rows(spark, odd):
    [(lam,)] = collect_sorted_rows(
        fitting.penalty_sweep(spark, odd).where("is_best"), "lam"
    )
    ratings = read_input_as_pandas(odd, "history")
    item_bias, user_bias = brute_force.biases(ratings, ratings.rating.mean(), lam)
    actual = fitting.tuned_biases(spark, odd).toPandas().sort_values(["side", "id"])
    assert set(actual.lam) == {lam}
    np.testing.assert_allclose(actual.bias, [*item_bias, *user_bias], atol=1e-12)


def test_span_sweep_matches_brute_force_bootstrap(spark, odd):
    weekly_residuals = run_sql_to_pandas(odd, fitting_sql.WEEKLY_RESIDUAL).sort_values(
        "week"
    )
    x = weekly_residuals.week.to_numpy()
    y = weekly_residuals.residual.to_numpy()

    def out_of_bag_rmse(span, resample_id):
        counts = time_curve.resample_counts(len(x), 1, resample_id)
        hat_matrix = brute_force.smoother_matrix(x.repeat(counts), x[counts == 0], span)
        return brute_force.rmse(hat_matrix @ y.repeat(counts) - y[counts == 0])

    expected = pd.DataFrame({"step": range(10), "span": np.linspace(0.15, 0.65, 10)})
    expected["rmse"] = [
        np.mean([out_of_bag_rmse(span, i) for i in range(25)]) for span in expected.span
    ]
    expected["is_best"] = expected.index == expected.rmse.idxmin()
    assert_same_rows(fitting.span_sweep(spark, odd), expected)


def test_stored_model_matches_refit_with_best_hyperparameters(spark, odd, tmp_path):
    parameters_df = fitting.fit_rating_model(spark, odd, str(tmp_path))
    other_session = spark.newSession()
    version = require_latest_version(other_session, str(tmp_path))
    [(lam,)] = collect_sorted_rows(
        version.read("penalty_sweep").where("is_best"), "lam"
    )
    [(span,)] = collect_sorted_rows(version.read("span_sweep").where("is_best"), "span")
    refitted_model = fit_model(
        inputs.history(spark, odd), inputs.catalog(spark, odd), lam, span
    )
    assert_same_rows(parameters_df, refitted_model.parameters())
    assert_same_rows(
        RatingModel.load(version).predict(inputs.held_back(other_session, odd)),
        refitted_model.predict(inputs.held_back(spark, odd)),
    )


def test_parameters_include_every_model_term(spark, odd):
    terms = (
        inputs.fit_default_model(spark, odd)
        .parameters()
        .toPandas()
        .set_index(["term", "id"])
        .value
    )
    ratings = read_input_as_pandas(odd, "history")
    correction = run_sql_to_pandas(odd, fitting_sql.POPULARITY_CORRECTION)
    item_bias, user_bias = brute_force.biases(ratings, ratings.rating.mean(), 3.75)
    weekly_effects = (
        run_sql_to_pandas(odd, fitting_sql.TIME_EFFECT)
        .query("in_training")
        .set_index("week")
    )
    scalar_terms = {
        "mu": ratings.rating.mean(),
        "lam": 3.75,
        "span": 0.15,
        **correction.iloc[0],
    }
    expected = {
        (term, 0): value for term, value in scalar_terms.items() if term != "n_points"
    }
    for term, values in {
        "item_bias": item_bias,
        "user_bias": user_bias,
        **weekly_effects[["time_effect"]],
    }.items():
        expected.update({(term, key): value for key, value in values.items()})
    assert terms.to_dict() == pytest.approx(expected)


def test_correction_can_be_disabled(spark, odd):
    model = inputs.fit_default_model(spark, odd).without_correction()
    actual = overall_rmse(model.predict(inputs.held_back(spark, odd))).first().rmse
    variants = run_sql_to_pandas(odd, scoring_sql.ABLATION_RMSE).set_index("variant")
    assert actual == pytest.approx(variants.rmse["no_correction"], rel=1e-9)


def test_correction_significance_matches_hand_computed_values(spark, by_hand):
    model = fit_model(by_hand, parse_release_year(make_input_df(spark, "movies", [])))
    # The uncorrected predictions are 3.5, 3.5, 5 (clamped) and 3.5, so the per-user reductions in
    # squared error are 0.75 + 0.25, -0.25 and 0. Subtracting the mean reduction for each of a
    # user's rows leaves 0.625, -0.4375 and -0.1875.
    predictions_df = spark.createDataFrame(
        [
            (1, 0.0, 4.0, 4.5),
            (1, 0.0, 3.0, 3.0),
            (2, 2.0, 4.5, 5.0),
            (3, 0.0, 3.5, 1.0),
        ],
        "user_id bigint, item_bias double, prediction double, rating double",
    )
    extra_columns = {
        "user_bias": F.lit(0.0),
        "time_effect": F.lit(0.0),
        "error": prediction_error(),
    }
    errors_df = predictions_df.withColumns(extra_columns)
    standard_error = np.sqrt(3 / 2 * (0.625**2 + 0.4375**2 + 0.1875**2)) / 4
    all_users_df = correction_significance(errors_df, model)
    assert collect_sorted_rows(all_users_df) == [
        (4, 3, 0.1875, pytest.approx(standard_error), False)
    ]
    single_user_df = correction_significance(errors_df.where("user_id = 1"), model)
    assert collect_sorted_rows(single_user_df) == [(2, 1, 0.5, None, None)]


def test_rejects_millisecond_timestamps(spark):
    ratings_df = make_input_df(
        spark, "ratings", [(1, 1, 3.0, 1_500_000_000), (1, 1, 3.0, 1_500_000_000_000)]
    )
    with pytest.raises(ValueError, match="epoch seconds"):
        fit_model(ratings_df, parse_release_year(make_input_df(spark, "movies", [])))
