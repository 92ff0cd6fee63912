"""Scoring stage: predict holdout ratings or requested (user, movie) pairs with a stored model."""

from pyspark.sql import DataFrame

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import double
from halfstar.operators.cleaning import filter_valid_ratings
from halfstar.operators.evaluation import overall_rmse
from halfstar.operators.lookup import Lookup
from halfstar.operators.model import RatingModel
from halfstar.operators.traits import fit_traits, predict_cold_start_rows
from halfstar.storage.versions import Version


def score(
    stored_model: Version, ratings: DataFrame, catalog: DataFrame, out: Version
) -> None:
    """Write ``predictions``, each with its user, movie and timestamp, and overall ``metrics``."""
    model = RatingModel.load(stored_model)
    predictions = out.write(
        "predictions", model.score(ratings.select(*RATING_COLUMNS), catalog)
    )
    out.write("metrics", overall_rmse(predictions))


def predict(
    stored_model: Version, requests: DataFrame, catalog: DataFrame, out: Version
) -> None:
    """Write ``predictions`` and ``metrics`` for all requests with non-null user and movie IDs.

    The ``ts`` and ``rating`` columns are optional and nullable. Ratings never affect predictions;
    valid ones are used only to compute the metrics.
    """
    model = RatingModel.load(stored_model)
    optional_columns_df = out.spark.createDataFrame([], "rating double, ts bigint")
    aligned_requests = requests.unionByName(
        optional_columns_df.limit(0), allowMissingColumns=True
    )
    pairs = aligned_requests.select(*RATING_COLUMNS).dropna(
        subset=["user_id", "item_id"]
    )
    hyperparameters = {
        "lam": double(model.biases.lam),
        "span": double(model.curve.span),
    }
    predictions = out.write(
        "predictions", model.score(pairs, catalog).withColumns(hyperparameters)
    )
    out.write("metrics", overall_rmse(filter_valid_ratings(predictions)))


def cold_start(
    stored_model: Version, ratings: DataFrame, catalog: DataFrame, out: Version
) -> None:
    """Write ``trait_weights``, ``trait_biases`` for all movies, and cold-start ``predictions``."""
    model = RatingModel.load(stored_model)
    trait_model = fit_traits(model.biases, catalog)
    trait_model.save(out)
    trait_biases = Lookup.measure(
        out.write("trait_biases", trait_model.apply(catalog)), "item_id"
    )
    rows = ratings.select(*RATING_COLUMNS)
    out.write(
        "predictions",
        predict_cold_start_rows(model, trait_model, trait_biases, rows, catalog),
    )
