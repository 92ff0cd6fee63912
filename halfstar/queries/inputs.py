"""Shared helpers that prepare query inputs and resolve output directories."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.biases import fit_and_apply
from halfstar.operators.catalog import parse_release_year
from halfstar.operators.cleaning import filter_valid_ratings
from halfstar.operators.model import RatingModel, fit_model
from halfstar.operators.profiles import RatingSummary, summarize
from halfstar.plans.stages import publish
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import new_scratch_path
from halfstar.storage.versions import Version


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid historical ratings used to train models."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def held_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid holdout ratings used to evaluate models."""
    return filter_valid_ratings(read_table(spark, data_dir, "probe_ratings"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog and parse the release years."""
    return parse_release_year(read_table(spark, data_dir, "movies"))


def by_movie(spark: SparkSession, data_dir: str, *details: str) -> RatingSummary:
    """Aggregate the history by movie, joining only the catalog columns named in ``details``."""
    movie_details = (
        catalog(spark, data_dir).select("item_id", *details) if details else None
    )
    return summarize(history(spark, data_dir), "item_id", movie_details)


def by_user(spark: SparkSession, data_dir: str) -> RatingSummary:
    """Aggregate the history by user."""
    return summarize(history(spark, data_dir), "user_id")


def history_with_biases(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Return the history with its fitted bias terms and the catalog columns in ``details``."""
    item_summary = by_movie(spark, data_dir, *details)
    return fit_and_apply(history(spark, data_dir), item_summary, details=details)[1]


def fit_default_model(
    spark: SparkSession, data_dir: str, keep_rows: bool = True
) -> RatingModel:
    """Fit the full model on the history with the default penalty and span."""
    return fit_model(
        history(spark, data_dir), catalog(spark, data_dir), keep_rows=keep_rows
    )


def stored_model(spark: SparkSession, data_dir: str, location: str) -> Version:
    """Fit and save the default model, and return the published version."""
    return publish(
        spark, location, fit_default_model(spark, data_dir, keep_rows=False).save
    )


def output(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if it is set, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark)
