"""Queries that validate, clean and split the ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import cleaning, split
from halfstar.plans.prepare import union_splits, prepare
from halfstar.plans.stages import publish
from halfstar.plans.thin import union_parts, thin
from halfstar.queries.inputs import held_back, history, output
from halfstar.sources.tables import read_table


def prepare_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write train and holdout tables from the zipped export, and return their union."""
    archives = read_table(spark, data_dir, "rating_archives")
    return union_splits(
        publish(spark, output(spark, out_dir), partial(prepare, archives))
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, off-scale ratings, uncataloged movies and duplicates in both rating tables."""
    movies = read_table(spark, data_dir, "movies")

    def audit_table(table_name: str) -> DataFrame:
        findings = cleaning.audit_ratings(
            read_table(spark, data_dir, table_name), movies
        )
        return findings.select(F.lit(table_name).alias("table_name"), "*")

    return audit_table("ratings").unionByName(audit_table("probe_ratings"))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-movie pair."""
    return cleaning.get_latest_ratings(history(spark, data_dir))


def feed_rows_not_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed events that do not duplicate a row in the history."""
    feed = read_table(spark, data_dir, "rating_feed").drop("received_at")
    return cleaning.anti_join_history(feed, read_table(spark, data_dir, "ratings"))


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating ranges used as strata, with their holdout and tuning sample sizes."""
    sample_sizes = {
        "n_holdout": split.sample_size(F.col("n"), split.HOLDOUT_FRACTION),
        "n_tuning": split.sample_size(F.col("n"), split.TUNING_FRACTION),
    }
    return split.rating_strata(history(spark, data_dir)).withColumns(sample_sizes)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with a deterministic 10% sample of each stratum marked for testing."""
    return split.stratified_split(history(spark, data_dir))


def repair_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine history and holdout ratings, moving those of unseen users or movies to training."""
    return split.repair_cold_start(history(spark, data_dir), held_back(spark, data_dir))


def dense_rating_core(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 5-core (at least five movies per user and five users per movie) separately."""
    stage = partial(thin, history(spark, data_dir))
    return union_parts(publish(spark, output(spark, out_dir), stage))
