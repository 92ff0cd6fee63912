"""Exploratory queries for the movie, user, time, popularity and genre effects in the history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import popularity, profiles, sketches
from halfstar.operators.profiles import RatingSummary
from halfstar.operators.smoothing import with_smooth_trend
from halfstar.plans.explore import read_count_bands, explore, store_count_charts
from halfstar.plans.stages import publish
from halfstar.queries.inputs import by_movie, by_user, catalog, history, output
from halfstar.session import run_concurrently

# The default count bucket width, and a narrower one for small datasets.
BUCKET_WIDTHS = (popularity.COUNT_BUCKET_WIDTH, 10)


def _item_and_user_summaries(spark: SparkSession, data_dir: str) -> list[RatingSummary]:
    return run_concurrently(
        spark,
        [partial(summarize, spark, data_dir) for summarize in (by_movie, by_user)],
    )


def explore_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the source table for every exploration chart and return the levels of all effects."""
    stage = partial(explore, history(spark, data_dir), catalog(spark, data_dir))
    return publish(spark, output(spark, out_dir), stage).read("effects")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's size, mean rating, year ranges and number of genre combinations."""
    summarize_movies = partial(by_movie, spark, data_dir, "genres", "release_year")
    users = history(spark, data_dir).select("user_id").distinct()
    return profiles.dataset_summary(
        *run_concurrently(spark, [summarize_movies, users.count])
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three ratings, joined with their movie details."""
    return profiles.preview(history(spark, data_dir), catalog(spark, data_dir))


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's details, rating count, mean and standard error."""
    moments = profiles.aggregate_moments(history(spark, data_dir), "item_id")
    return profiles.item_profile(moments, catalog(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean and standard error."""
    return profiles.user_profile(history(spark, data_dir))


def ratings_with_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the count, mean and standard error of its movie and of its user."""
    return profiles.with_group_stats(
        history(spark, data_dir), *_item_and_user_summaries(spark, data_dir)
    )


def item_effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by mean rating and flag confidence intervals that contain the global mean."""
    return profiles.effect_intervals(by_movie(spark, data_dir)).drop("se")


def user_effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by mean rating and flag confidence intervals that contain the global mean."""
    return profiles.effect_intervals(by_user(spark, data_dir)).drop("se")


def effect_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies and users below and above the global mean, in total and significantly so."""
    item_counts, user_counts = (
        profiles.count_effect_directions(summary).select(F.lit(side).alias("side"), "*")
        for side, summary in zip(
            ("item", "user"), _item_and_user_summaries(spark, data_dir)
        )
    )
    return item_counts.unionByName(user_counts)


def weekly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each week."""
    return profiles.weekly_profile(history(spark, data_dir)).drop("se")


def weekly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mean rating with its smoothed trend and the trend's 95% confidence band."""
    return with_smooth_trend(
        weekly_rating(spark, data_dir).drop("n"), "week", "avg_rating"
    )


def rating_by_count_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of mean movie rating by rating count, for wide and narrow buckets."""
    items = by_movie(spark, data_dir)

    def compute_trend(width: int) -> DataFrame:
        return popularity.count_bucket_trend(items, width).select(
            F.lit(width).alias("width"), "*"
        )

    wide_trend, narrow_trend = run_concurrently(
        spark, [partial(compute_trend, width) for width in BUCKET_WIDTHS]
    )
    return wide_trend.unionByName(narrow_trend)


def count_spread_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of per-movie rating counts for each release year."""
    return popularity.count_spread_by_year(by_movie(spark, data_dir, "release_year"))


def count_outlier_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each movie by whether its rating count is an outlier for its release year."""
    return popularity.classify_count_outliers(
        by_movie(spark, data_dir, "title", "release_year")
    )


def count_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed trend of per-movie rating counts by release year."""
    trend = popularity.count_trend_by_year(by_movie(spark, data_dir, "release_year"))
    return trend.drop("centre", "lo", "hi")


def count_chart_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the count trend's 95% band and the count buckets' error bars (2 SE)."""
    stage = partial(store_count_charts, by_movie(spark, data_dir, "release_year"))
    return read_count_bands(publish(spark, output(spark, out_dir), stage))


def popularity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's number of ratings per year since its release."""
    return popularity.compute_popularity_rates(
        by_movie(spark, data_dir, "release_year")
    )


def rating_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of mean movie rating by popularity rate (ratings per year)."""
    return popularity.popularity_rate_trend(by_movie(spark, data_dir, "release_year"))


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genre combinations meeting each of four size thresholds, and their rating share."""
    return profiles.genre_coverage(by_movie(spark, data_dir, "genres"))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre combinations by mean rating, with confidence intervals and a ``frequent`` flag."""
    return profiles.genre_profile(by_movie(spark, data_dir, "genres"))


def approx_audience_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count for each genre combination."""
    return sketches.estimate_audience_by_genre(
        history(spark, data_dir), catalog(spark, data_dir)
    )


def approx_count_quartiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of per-movie rating counts for each release year."""
    return sketches.count_quartiles_by_year(
        history(spark, data_dir), catalog(spark, data_dir)
    )
