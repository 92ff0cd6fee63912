"""Queries that score the holdout ratings and analyze the prediction errors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import double
from halfstar.operators import evaluation, sketches
from halfstar.operators.backtest import backtest
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.model import (
    RatingModel,
    compute_batch_popularity_rates,
    with_week,
)
from halfstar.plans.evaluate import evaluate
from halfstar.plans.score import cold_start, predict, score
from halfstar.plans.stages import publish
from halfstar.plans.workflow import Workflow
from halfstar.queries.fitting import fit_rating_model
from halfstar.queries.inputs import (
    catalog,
    fit_default_model,
    held_back,
    history,
    output,
    stored_model,
)
from halfstar.sources.tables import read_table, table_path
from halfstar.storage.versions import (
    Version,
    require_latest_version,
    find_latest_version,
)


def _predictions(
    spark: SparkSession, data_dir: str, model: RatingModel, reused: bool
) -> DataFrame:
    return model.score(held_back(spark, data_dir), catalog(spark, data_dir), reused)


def _errors(
    spark: SparkSession,
    data_dir: str,
    model: RatingModel | None = None,
    reused: bool = True,
) -> DataFrame:
    model = model or fit_default_model(spark, data_dir, keep_rows=False)
    return evaluation.compute_errors(_predictions(spark, data_dir, model, reused))


def _movie_error_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = _errors(spark, data_dir, reused=False)
    return evaluation.aggregate_errors_by_movie(errors, catalog(spark, data_dir))


def _publish_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> Version:
    model_version = stored_model(spark, data_dir, f"{out_dir}/model")
    stage = partial(
        score, model_version, held_back(spark, data_dir), catalog(spark, data_dir)
    )
    return publish(spark, f"{out_dir}/score", stage)


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from the zipped export to the holdout score, reusing completed stages."""
    return Workflow(
        spark, table_path(data_dir, "rating_archives"), output(spark, out_dir)
    ).run()


def score_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the model and write the prediction and its terms for each holdout rating."""
    return _publish_predictions(spark, data_dir, output(spark, out_dir)).read(
        "predictions"
    )


def predict_with_tuned_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tuned model's prediction for each requested user-movie pair, rated or not.

    Uses the model that ``fit_rating_model`` saved in ``out_dir``, fitting it first if missing.
    """
    out_dir = output(spark, out_dir)
    if find_latest_version(spark, out_dir) is None:
        fit_rating_model(spark, data_dir, out_dir)
    requests = read_table(spark, data_dir, "probe_ratings")
    stage = partial(
        predict,
        require_latest_version(spark, out_dir),
        requests,
        catalog(spark, data_dir),
    )
    return (
        publish(spark, f"{out_dir}/predict", stage)
        .read("predictions")
        .select(
            "user_id",
            "item_id",
            "ts",
            "week",
            "popularity_rate",
            "lam",
            "span",
            "prediction",
        )
    )


def predict_cold_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write predictions for new users and movies, using genres and decade for new movies."""
    out_dir = output(spark, out_dir)
    model_version = stored_model(spark, data_dir, f"{out_dir}/model")
    stage = partial(
        cold_start, model_version, held_back(spark, data_dir), catalog(spark, data_dir)
    )
    return publish(spark, f"{out_dir}/cold_start", stage).read("predictions")


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model at the start of each year and evaluate it on that year's ratings."""
    return backtest(history(spark, data_dir), catalog(spark, data_dir))


def evaluate_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the prediction errors by week, popularity, release year and genre combination.

    Uses the predictions that ``score_holdout`` wrote to ``out_dir``, computing them if missing.
    """
    out_dir = output(spark, out_dir)
    existing_version = find_latest_version(spark, f"{out_dir}/score")
    score_version = existing_version or _publish_predictions(spark, data_dir, out_dir)
    stage = partial(evaluate, score_version, catalog(spark, data_dir))
    return publish(spark, f"{out_dir}/evaluate", stage).read("breakdown")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings with the training mean, week and holdout popularity rate."""
    mu, max_year = (
        history(spark, data_dir).agg(F.avg("rating"), utc_year(F.max("ts"))).first()
    )
    holdout = held_back(spark, data_dir)
    rates = Lookup.build(
        compute_batch_popularity_rates(holdout, catalog(spark, data_dir), max_year),
        "item_id",
    )
    return join_lookups(
        with_week(holdout.select(*RATING_COLUMNS, double(mu).alias("mu"))), rates
    )


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full model's root mean squared error on the held-back ratings."""
    model = fit_default_model(spark, data_dir, keep_rows=False)
    return evaluation.overall_rmse(_predictions(spark, data_dir, model, reused=False))


def ablation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE with and without each model term."""
    model = fit_default_model(spark, data_dir, keep_rows=False)
    return evaluation.run_ablation(_errors(spark, data_dir, model, reused=False), model)


def correction_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the popularity correction significantly changes the holdout error."""
    model = fit_default_model(spark, data_dir, keep_rows=False)
    return evaluation.correction_significance(
        _errors(spark, data_dir, model, reused=False), model
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed error of each scored rating, joined with its movie details."""
    errors = _errors(spark, data_dir, reused=False)
    return evaluation.join_error_details(
        errors, catalog(spark, data_dir), held_back(spark, data_dir)
    )


def error_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error per week, with a smoothed trend to show any residual time effect."""
    error_sums = evaluation.aggregate_errors(
        _errors(spark, data_dir, reused=False), "week"
    )
    return evaluation.error_by_week(error_sums)


def error_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error per popularity rate, with a linear trend to show overcorrection."""
    error_sums = evaluation.aggregate_errors(
        _errors(spark, data_dir, reused=False), "popularity_rate"
    )
    return evaluation.error_by_popularity(error_sums)


def error_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error and number of scored ratings per release year."""
    return evaluation.error_by_release_year(_movie_error_sums(spark, data_dir))


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error per genre combination, ranking the most overpredicted first."""
    return evaluation.error_by_genre(_movie_error_sums(spark, data_dir))


def rare_genre_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error of each genre combination with at most 100 scored ratings."""
    return evaluation.rare_genre_errors(_movie_error_sums(spark, data_dir))


def error_by_training_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error bucketed by the number of training ratings per movie and per user."""
    model = fit_default_model(spark, data_dir, keep_rows=False)
    return evaluation.error_by_support(_errors(spark, data_dir, model), model.biases)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute error per release year."""
    errors = _errors(spark, data_dir, reused=False)
    return sketches.error_quantiles_by_year(errors, catalog(spark, data_dir))
