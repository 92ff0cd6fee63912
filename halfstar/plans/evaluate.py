"""Evaluation stage: break down the error of stored predictions by dimension."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators import evaluation
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize
from halfstar.storage.versions import Version


def _union_error_dimensions(
    weekly_errors: DataFrame, movie_errors: DataFrame
) -> DataFrame:
    sources = {
        "overall": weekly_errors.withColumn("overall", F.lit("all")),
        "week": weekly_errors,
        "popularity_rate": movie_errors,
        "release_year": movie_errors,
        "genres": movie_errors,
    }

    def aggregate_dimension(dimension: str) -> DataFrame:
        labels = F.lit(dimension).alias("dimension"), F.col(dimension).cast(
            "string"
        ).alias("level")
        errors = evaluation.breakdown(sources[dimension], dimension)
        return errors.select(*labels, "n", "error", "rmse")

    return reduce(DataFrame.unionByName, map(aggregate_dimension, sources))


def evaluate(scored: Version, catalog: DataFrame, out: Version) -> None:
    """Write row-level ``errors``, one table per diagnostic, and a combined ``breakdown``."""
    errors = evaluation.compute_errors(scored.read("predictions"))
    weekly_errors, movie_errors = run_concurrently(
        out.spark,
        [
            lambda: materialize(evaluation.aggregate_errors(errors, "week")),
            lambda: materialize(evaluation.aggregate_errors_by_movie(errors, catalog)),
        ],
    )
    out.write_all(
        errors=lambda: evaluation.join_error_details(errors, catalog),
        error_by_week=lambda: evaluation.error_by_week(weekly_errors),
        error_by_popularity=lambda: evaluation.error_by_popularity(movie_errors),
        error_by_release_year=lambda: evaluation.error_by_release_year(movie_errors),
        error_by_genre=lambda: evaluation.error_by_genre(movie_errors),
        rare_genre_error=lambda: evaluation.rare_genre_errors(movie_errors),
        breakdown=lambda: _union_error_dimensions(weekly_errors, movie_errors),
    )
