"""Streaming and incremental queries that update stored results as ratings arrive.

Each stream processes the available files and then stops. When rerun with the same ``out_dir``,
it resumes and processes only the new files.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.model import RatingModel
from halfstar.plans import incremental
from halfstar.queries.inputs import catalog, history, output, stored_model
from halfstar.sources.tables import read_table, stream_table
from halfstar.storage.versions import find_latest_version
from halfstar.streaming import feed, lines


def _load_or_fit_model(spark: SparkSession, data_dir: str, out_dir: str) -> RatingModel:
    """Load the saved model, fitting it only on the first run so restarts score consistently."""
    location = f"{out_dir}/model"
    model_version = find_latest_version(spark, location) or stored_model(
        spark, data_dir, location
    )
    return RatingModel.load(model_version)


def stream_ingest_rating_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream rating lines into typed and quarantine tables, and return totals per file."""
    out_dir = output(spark, out_dir)
    for query in lines.start_line_ingest(
        stream_table(spark, data_dir, "rating_lines"), out_dir
    ):
        query.awaitTermination()
    return lines.compute_file_totals(spark, out_dir)


def stream_weekly_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's weekly mean rating, including late events."""
    out_dir = output(spark, out_dir)
    events = stream_table(spark, data_dir, "rating_feed")
    feed.start_weekly_ratings(events, out_dir).awaitTermination()
    return feed.weekly_ratings_table(spark, out_dir).read().drop("se")


def stream_item_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and standard error from the feed."""
    out_dir = output(spark, out_dir)
    events = stream_table(spark, data_dir, "rating_feed")
    feed.start_item_profiles(
        events, catalog(spark, data_dir), out_dir
    ).awaitTermination()
    return feed.item_profiles_table(spark, out_dir).read()


def stream_score_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming rating with the saved model."""
    out_dir = output(spark, out_dir)
    events = stream_table(spark, data_dir, "rating_feed")
    model = _load_or_fit_model(spark, data_dir, out_dir)
    feed.start_scoring(events, model, f"{out_dir}/scored").awaitTermination()
    return feed.read_scored_events(spark, f"{out_dir}/scored")


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the saved model's daily error and cold-start count on the feed."""
    out_dir = output(spark, out_dir)
    events = stream_table(spark, data_dir, "rating_feed")
    model = _load_or_fit_model(spark, data_dir, out_dir)
    feed.start_error_monitor(events, model, f"{out_dir}/monitor").awaitTermination()
    return feed.read_daily_errors(spark, f"{out_dir}/monitor")


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table and return each row's merge outcome."""
    table = incremental.current_ratings_table(spark, output(spark, out_dir))
    if find_latest_version(spark, table.location) is None:
        incremental.initialize_current_ratings(table, history(spark, data_dir))
    return incremental.merge_feed(table, read_table(spark, data_dir, "rating_feed"))


def refresh_biases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored global mean and biases from the feed without retuning."""
    out_dir = output(spark, out_dir)
    ratings = history(spark, data_dir)
    if find_latest_version(spark, out_dir) is None:
        incremental.initialize_biases(ratings, out_dir)
    events = read_table(spark, data_dir, "rating_feed")
    return incremental.read_refreshed_biases(
        incremental.refresh_biases(ratings, events, out_dir)
    )
