"""Model error analysis. ``error`` is prediction minus rating, so positive means overprediction."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scale import clamp
from halfstar.functions.stats import double, sum_columns, rmse
from halfstar.operators.biases import BiasModel
from halfstar.operators.catalog import DETAIL_COLUMNS, with_movie_details
from halfstar.operators.lookup import join_lookups, materialize_unless_broadcast
from halfstar.operators.model import RatingModel
from halfstar.operators.popularity import popularity_rate
from halfstar.operators.profiles import INTERVAL_STANDARD_ERRORS
from halfstar.operators.ranking import with_row_number
from halfstar.operators.regression import with_linear_trend
from halfstar.operators.smoothing import with_smooth_trend

MODEL_TERMS = ("item_bias", "user_bias", "time_effect", "correction")
ERROR_SUM_COLUMNS = ("n", "error_sum", "square_sum")
# A genre combination is rare if it has at most this many scored ratings.
RARE_GENRE_MAX_RATINGS = 100


def prediction_error() -> Column:
    return F.col("prediction") - F.col("rating")


def compute_errors(predictions: DataFrame) -> DataFrame:
    """Add the ``error`` column and drop rows without a prediction."""
    return predictions.withColumn("error", prediction_error()).filter(
        F.isnotnull("error")
    )


def overall_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the scored and unscored row counts and the RMSE of the scored rows."""
    return predictions.agg(
        F.count("prediction").alias("n_scored"),
        F.count_if(F.isnull("prediction")).alias("n_unscored"),
        rmse(prediction_error()).alias("rmse"),
    )


def compare_variants(
    df: DataFrame, variants: Mapping[str, Column], weight: Column | None = None
) -> DataFrame:
    """Return ``variant, n, rmse`` for each prediction expression, clamped before it is scored."""
    weight = F.lit(1) if weight is None else weight
    rmse_exprs = (
        F.sqrt(
            F.sum(weight * (clamp(prediction) - F.col("rating")) ** 2) / F.sum(weight)
        ).alias(name)
        for name, prediction in variants.items()
    )
    wide_df = df.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("n"), *rmse_exprs)
    return wide_df.unpivot("n", list(variants), "variant", "rmse").select(
        "variant", "n", "rmse"
    )


def uncorrected_prediction(model: RatingModel) -> Column:
    """Return the unclamped prediction for a scored row, without the popularity correction."""
    return (
        double(model.biases.mu)
        + F.col("item_bias")
        + F.col("user_bias")
        + F.col("time_effect")
    )


def run_ablation(errors: DataFrame, model: RatingModel) -> DataFrame:
    """Compute the RMSE as each model term is added, and with the training popularity rates."""
    rates = model.biases.items.select(
        popularity_rate(model.max_year).alias("training_rate")
    )
    mean = double(model.biases.mu)
    uncorrected = uncorrected_prediction(model)
    training_correction = F.coalesce(
        model.correction.at(F.col("training_rate")), F.lit(0.0)
    )
    variants = {
        "mean": mean,
        "item": mean + F.col("item_bias"),
        "item_user": mean + F.col("item_bias") + F.col("user_bias"),
        "no_correction": uncorrected,
        "full": uncorrected - F.col("correction"),
        "training_rate": uncorrected - training_correction,
    }
    terms = errors.select("item_id", "rating", *MODEL_TERMS)
    return compare_variants(
        join_lookups(materialize_unless_broadcast(terms, rates), rates), variants
    )


def correction_significance(errors: DataFrame, model: RatingModel) -> DataFrame:
    """Return one row with the MSE reduction from the popularity correction and its standard error.

    The ``gain`` is tiny, so its statistical significance matters. Errors from the same user are not
    independent, so the standard error is clustered by user.
    """
    reduction = (clamp(uncorrected_prediction(model)) - F.col("rating")) ** 2 - F.col(
        "error"
    ) ** 2
    user_totals = errors.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.sum(reduction).alias("saved")
    )
    n = F.col("rows").cast("double")
    reduction = F.col("saved")
    n_users = F.count("*")
    gain = F.sum(reduction) / F.sum(n)
    rss = (
        F.sum(reduction * reduction)
        - 2 * gain * F.sum(reduction * n)
        + gain * gain * F.sum(n * n)
    )
    se = F.sqrt(
        F.greatest(rss, F.lit(0.0)) * F.try_divide(n_users, n_users - 1)
    ) / F.sum(n)
    return user_totals.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n"),
        n_users.alias("n_users"),
        gain.alias("gain"),
        se.alias("se"),
        (F.abs(gain) > se * INTERVAL_STANDARD_ERRORS).alias("is_clear"),
    )


def join_error_details(
    errors: DataFrame, catalog: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Join movie details onto the errors. Pass their ``source`` to avoid scanning them twice."""
    joined_df = with_movie_details(
        errors.select("item_id", "user_id", "error", "ts"), catalog, source
    )
    return joined_df.select("item_id", "user_id", *DETAIL_COLUMNS, "error", "ts")


def aggregate_errors(errors: DataFrame, *keys: str) -> DataFrame:
    """Compute ``ERROR_SUM_COLUMNS`` per group; the sums can be rolled up to coarser groups."""
    error = F.col("error")
    return errors.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(error).alias("error_sum"),
        F.sum(error * error).alias("square_sum"),
    )


def breakdown(sums: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``ERROR_SUM_COLUMNS`` into each group's ``n``, mean ``error`` and ``rmse``."""
    n = F.col("n")
    return (
        sums.groupBy(*keys)
        .agg(*sum_columns(*ERROR_SUM_COLUMNS))
        .filter(n > 0)
        .select(
            *keys,
            n,
            (F.col("error_sum") / n).alias("error"),
            F.sqrt(F.col("square_sum") / n).alias("rmse"),
        )
    )


def aggregate_errors_by_movie(errors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute error sums per movie, with its popularity rate, genres and release year.

    Aggregating before the join avoids adding string columns to every rating row.
    """
    sums = aggregate_errors(errors, "item_id", "popularity_rate")
    return sums.join(
        catalog.select("item_id", "genres", "release_year"), "item_id", "left"
    )


def error_by_week(week_sums: DataFrame) -> DataFrame:
    """Return the mean error per week, with a smoothed trend to show any residual time effect."""
    weeks = breakdown(week_sums, "week").drop("rmse")
    return with_smooth_trend(weeks, "week", "error").drop("se_fit")


def error_by_popularity(rate_sums: DataFrame) -> DataFrame:
    """Return the mean error per popularity rate, with a linear trend to show overcorrection."""
    rates = breakdown(
        rate_sums.dropna(subset="popularity_rate"), "popularity_rate"
    ).drop("rmse")
    return with_linear_trend(rates, "popularity_rate", "error")


def error_by_release_year(movie_sums: DataFrame) -> DataFrame:
    """Return the mean error per release year; movies with a null year form their own group."""
    return breakdown(movie_sums, "release_year").drop("rmse")


def error_by_genre(movie_sums: DataFrame) -> DataFrame:
    """Return the mean error per genre combination, ranked with the most overpredicted first."""
    genres = breakdown(movie_sums, "genres").drop("rmse")
    # Round to nine decimals so that floating-point summation order cannot break ties.
    return with_row_number(
        genres, [F.round("error", 9).desc(), F.asc_nulls_last("genres")]
    )


def rare_genre_errors(
    movie_sums: DataFrame, max_ratings: int = RARE_GENRE_MAX_RATINGS
) -> DataFrame:
    """Return the mean error per genre combination with at most ``max_ratings`` scored ratings."""
    return (
        breakdown(movie_sums, "genres").drop("rmse").filter(F.col("n") <= max_ratings)
    )


def error_by_support(errors: DataFrame, biases: BiasModel) -> DataFrame:
    """Break down errors by movie and by user training rating count, in power-of-two bins."""
    support = F.expr("shiftleft(1L, length(bin(trained_on)) - 1)")

    def aggregate_side(side: str, counts: DataFrame) -> DataFrame:
        key = f"{side}_id"
        sums = aggregate_errors(errors, key).join(
            counts.select(key, F.col("n").alias("trained_on")), key
        )
        return sums.select(
            F.lit(side).alias("side"), support.alias("support"), *ERROR_SUM_COLUMNS
        )

    sums = aggregate_side("item", biases.items.table).unionByName(
        aggregate_side("user", biases.users.table)
    )
    return breakdown(sums, "side", "support")
