"""Queries that tune and fit each term of the rating model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import double, mean_rating
from halfstar.operators import biases, extensions, joint, penalty, time_curve
from halfstar.operators.biases import DEFAULT_PENALTY
from halfstar.operators.lookup import join_lookups
from halfstar.operators.model import (
    PartialFit,
    RatingModel,
    scalars_to_parameter_table,
    with_week,
)
from halfstar.operators.ranking import get_best_parameter
from halfstar.operators.regression import least_squares_line, with_linear_trend
from halfstar.plans.fit import tune_and_fit
from halfstar.plans.stages import publish
from halfstar.queries.inputs import (
    history_with_biases,
    by_movie,
    catalog,
    held_back,
    history,
    output,
)


def fit_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune, fit and save the full model, and return the saved parameters."""
    stage = partial(tune_and_fit, history(spark, data_dir), catalog(spark, data_dir))
    return RatingModel.load(publish(spark, output(spark, out_dir), stage)).parameters()


def item_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's bias with and without regularization."""
    item_summary = by_movie(spark, data_dir)
    mu = double(item_summary.mu)
    return biases.compute_item_biases(
        item_summary.groups, item_summary.mu
    ).table.select(
        "item_id",
        "n",
        mu.alias("mu"),
        (mean_rating() - mu).alias("plain_bias"),
        "item_bias",
    )


def user_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's regularized bias after subtracting the item biases."""
    item_summary = by_movie(spark, data_dir)
    item_bias_lookup = biases.compute_item_biases(
        item_summary.groups, item_summary.mu
    ).select("item_bias")
    return biases.user_biases(
        join_lookups(history(spark, data_dir), item_bias_lookup), item_summary.mu
    )


def bias_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings from the global mean and the item and user biases."""
    predictions = biases.fit_biases(history(spark, data_dir)).apply(
        held_back(spark, data_dir)
    )
    return predictions.select(*RATING_COLUMNS, F.col("baseline").alias("prediction"))


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's test error for 41 penalty values on a 70/30 split of the history."""
    return penalty.penalty_sweep(history(spark, data_dir))


def kfold_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's five-fold cross-validation error for 41 penalty values."""
    return penalty.kfold_penalty_sweep(history(spark, data_dir))


def tuned_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty on a split of the history, then fit item and user biases on all of it."""
    ratings = history(spark, data_dir)
    lam = get_best_parameter(penalty.penalty_sweep(ratings), "lam", DEFAULT_PENALTY)
    biases_df = biases.fit_biases(ratings, lam).stacked()
    return biases_df.select("side", "id", "n", F.lit(lam).alias("lam"), "bias")


def weekly_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's mean residual per week."""
    return time_curve.weekly_residuals(history_with_biases(spark, data_dir))


def time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's time curve at every week in the history and holdout ratings."""
    series = time_curve.weekly_series(history_with_biases(spark, data_dir))
    return time_curve.TimeCurve.fit(spark, series).covering(
        with_week(held_back(spark, data_dir))
    )


def span_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time curve's out-of-bag error for ten spans over 25 resamples of the weeks."""
    return time_curve.span_sweep(
        spark, time_curve.weekly_series(history_with_biases(spark, data_dir))
    )


def popularity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncorrected model's training error per popularity rate, with a linear trend."""
    fit = PartialFit.of(
        history(spark, data_dir), catalog(spark, data_dir), keep_rows=False
    )
    return with_linear_trend(
        fit.popularity_errors(fit.time_curve()), "popularity_rate", "error"
    )


def popularity_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression line that the model subtracts to correct its error on popular movies."""
    fit = PartialFit.of(
        history(spark, data_dir), catalog(spark, data_dir), keep_rows=False
    )
    coefficients = least_squares_line(
        fit.popularity_errors(fit.time_curve()), "popularity_rate", "error"
    )
    return coefficients.select(F.lit(fit.max_year).cast("int").alias("max_year"), "*")


def joint_penalized_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the biases that minimize penalized squared error; one pass only approximates them."""
    return joint.fit_joint_biases(history(spark, data_dir), DEFAULT_PENALTY).stacked()


def joint_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of the jointly fitted biases with that of the one-pass fit."""
    ratings = history(spark, data_dir)
    item_summary = by_movie(spark, data_dir)
    lam = DEFAULT_PENALTY
    one_pass_model = biases.fit_biases_from_sums(
        ratings, item_summary.groups, item_summary.mu, lam
    )
    joint_model = joint.fit_joint_biases(ratings, lam, item_summary)
    return extensions.joint_gain(
        one_pass_model, joint_model, held_back(spark, data_dir)
    )


def joint_least_squares_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit unpenalized item and user effects, and return them with the popularity slope."""
    item_summary = by_movie(spark, data_dir, "release_year")
    model = joint.fit_joint_biases(history(spark, data_dir), 0.0, item_summary)
    slope = joint.popularity_slope(model, item_summary)
    scalar_params = scalars_to_parameter_table(
        spark, mu=model.mu, popularity_slope=slope
    )
    return scalar_params.union(model.stacked().select("side", "id", "bias"))
