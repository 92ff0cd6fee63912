"""Streaming jobs over the live rating feed.

Events can be redelivered after any delay and can arrive years late, so no watermark is used: each
event is counted exactly once, and a late event updates the aggregates for its event time. Each job
stores its output table and its checkpoint under a single ``location``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import start_of_day
from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import sum_columns
from halfstar.operators import profiles
from halfstar.operators.cleaning import filter_valid_ratings
from halfstar.operators.evaluation import prediction_error
from halfstar.operators.model import RatingModel
from halfstar.sources.tables import RATING_FIELDS
from halfstar.storage.upserts import KeyedTable
from halfstar.storage.versions import Version, find_latest_version
from halfstar.streaming.runner import (
    Sink,
    read_committed_batches,
    make_idempotent_sink,
    start,
)

PROFILE_FIELDS = "n bigint, avg_rating double, se double"
DAILY_FIELDS = "received_day bigint, n_scored bigint, n_unscored bigint, error_sum double, square_sum double"


def _first_occurrence_mask(event_ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(event_ids), dtype=bool)
    is_first[np.unique(event_ids, return_index=True)[1]] = True
    return pa.array(is_first)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return the feed's valid events, deduplicated by ``event_id``.

    Streaming ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated
    map-side first. Otherwise a producer stuck resending one event would overload a single task.
    """
    first_in_batch = F.arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
    return (
        filter_valid_ratings(feed)
        .filter(first_in_batch("event_id"))
        .dropDuplicates(["event_id"])
    )


def _start_update_query(
    updates_df: DataFrame, sink: Sink, location: str, trigger_interval: str | None
) -> StreamingQuery:
    writer = updates_df.writeStream.outputMode("update").foreachBatch(sink)
    return start(
        updates_df.sparkSession, writer, f"{location}/progress", trigger_interval
    )


def weekly_ratings_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``start_weekly_ratings``: weekly count, mean and standard error."""
    return KeyedTable(spark, location, f"week bigint, {PROFILE_FIELDS}", ("week",))


def start_weekly_ratings(
    feed: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the weekly aggregates updated by each micro-batch."""
    table = weekly_ratings_table(feed.sparkSession, location)
    weekly_df = profiles.weekly_profile(deduplicate_events(feed))
    return _start_update_query(
        weekly_df,
        lambda batch_df, _: table.upsert(batch_df),
        location,
        trigger_interval,
    )


def item_profiles_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``start_item_profiles``: movie metadata and rating statistics."""
    schema = f"item_id bigint, title string, genres string, release_year int, {PROFILE_FIELDS}"
    return KeyedTable(spark, location, schema, ("item_id",))


def start_item_profiles(
    feed: DataFrame,
    catalog: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the movie profiles updated by each micro-batch.

    Movie metadata is joined in the sink to keep it out of the state store.
    """
    table = item_profiles_table(feed.sparkSession, location)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(profiles.item_profile(batch_df, catalog))

    return _start_update_query(
        profiles.aggregate_moments(deduplicate_events(feed), "item_id"),
        upsert_batch,
        location,
        trigger_interval,
    )


def start_scoring(
    feed: DataFrame,
    model: RatingModel,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each event and appends it with its prediction."""

    def write_batch(batch_df: DataFrame, _: Version | None, version: Version) -> None:
        scored_df = model.predict(batch_df)
        version.write(
            "predictions", scored_df.select("event_id", *RATING_COLUMNS, "prediction")
        )

    return _start_update_query(
        deduplicate_events(feed),
        make_idempotent_sink(location, write_batch),
        location,
        trigger_interval,
    )


def read_scored_events(spark: SparkSession, location: str) -> DataFrame:
    """Read all predictions committed by ``start_scoring``."""
    schema = f"event_id bigint, {RATING_FIELDS}, prediction double"
    return read_committed_batches(spark, location, "predictions", schema)


def start_error_monitor(
    feed: DataFrame,
    model: RatingModel,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that accumulates prediction errors and cold-start counts by day received."""
    received_day = start_of_day(F.unix_seconds("received_at")).alias("received_day")
    error = prediction_error()

    def write_batch(
        batch_df: DataFrame, previous: Version | None, version: Version
    ) -> None:
        daily_df = (
            model.predict(batch_df)
            .groupBy(received_day)
            .agg(
                F.count("prediction").alias("n_scored"),
                F.count_if(F.isnull("prediction")).alias("n_unscored"),
                F.sum(error).alias("error_sum"),
                F.sum(error * error).alias("square_sum"),
            )
        )
        if previous is not None:
            combined_df = daily_df.unionByName(previous.read("days"))
            daily_df = combined_df.groupBy("received_day").agg(
                *sum_columns(*daily_df.columns[1:])
            )
        version.write("days", daily_df)

    return _start_update_query(
        deduplicate_events(feed),
        make_idempotent_sink(location, write_batch),
        location,
        trigger_interval,
    )


def read_daily_errors(spark: SparkSession, location: str) -> DataFrame:
    """Read daily scored and unscored counts, mean error and RMSE from ``start_error_monitor``."""
    latest = find_latest_version(spark, location)
    daily_df = spark.read.schema(DAILY_FIELDS).parquet(
        *([f"{latest.path}/days"] if latest else [])
    )
    return daily_df.select(
        "received_day",
        "n_scored",
        "n_unscored",
        F.try_divide("error_sum", "n_scored").alias("error"),
        F.sqrt(F.try_divide("square_sum", "n_scored")).alias("rmse"),
    )
