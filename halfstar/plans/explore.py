"""Exploration stage: build the source table for each chart of the effects in a rating history."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import MOMENT_COLUMNS, sum_columns, rating_summary_columns
from halfstar.operators import popularity, profiles
from halfstar.operators.profiles import RatingSummary
from halfstar.operators.smoothing import with_smooth_trend
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize
from halfstar.storage.versions import Version


def _union_effects(
    items: RatingSummary, users: RatingSummary, weekly_profile: DataFrame
) -> DataFrame:
    def label_profile(effect: str, profile: DataFrame, level: Column) -> DataFrame:
        labels = F.lit(effect).alias("effect"), level.cast("string").alias("level")
        return profile.select(*labels, "n", "avg_rating", "se")

    def summarize_moments(effect: str, moments: DataFrame, level: Column) -> DataFrame:
        profile = moments.select(level.alias("level"), *rating_summary_columns())
        return label_profile(effect, profile, F.col("level"))

    overall = items.table.agg(*sum_columns(*MOMENT_COLUMNS)).dropna()
    effect_dfs = [
        summarize_moments("overall", overall, F.lit("all")),
        summarize_moments("item", items.table, F.col("item_id")),
        summarize_moments("user", users.table, F.col("user_id")),
        summarize_moments("genres", profiles.genre_moments(items), F.col("genres")),
        label_profile("week", weekly_profile, F.col("week")),
        label_profile(
            "count_bucket", popularity.rating_by_count_bucket(items), F.col("bucket")
        ),
        label_profile(
            "popularity_rate",
            popularity.rating_by_rate(items),
            F.col("popularity_rate"),
        ),
    ]
    return reduce(DataFrame.unionByName, effect_dfs)


def _count_chart_builders(items: RatingSummary) -> dict[str, Callable[[], DataFrame]]:
    def build_bucket_chart() -> DataFrame:
        return profiles.with_confidence_interval(popularity.count_bucket_trend(items))

    return {
        "count_trend_by_year": lambda: popularity.count_trend_by_year(items),
        "rating_by_count_bucket": build_bucket_chart,
    }


def store_count_charts(items: RatingSummary, out: Version) -> None:
    """Write only the two rating-count chart tables, each with its confidence interval."""
    out.write_all(**_count_chart_builders(items))


def read_count_bands(version: Version) -> DataFrame:
    """Return ``chart, x, n_items, centre, lo, hi`` for the two stored rating-count charts."""
    trend = version.read("count_trend_by_year").selectExpr(
        "'count_trend' AS chart",
        "bigint(release_year) AS x",
        "n_items",
        "centre",
        "lo",
        "hi",
    )
    buckets = version.read("rating_by_count_bucket").select(
        F.lit("count_bucket"), "bucket", "n", "avg_rating", "lo", "hi"
    )
    return trend.union(buckets)


def explore(ratings: DataFrame, catalog: DataFrame, out: Version) -> None:
    """Write one table per chart, plus ``effects``, the union of every effect's levels.

    The ratings are scanned three times, to aggregate by movie, by user and by week.
    """
    items, users, weekly_profile = run_concurrently(
        out.spark,
        [
            lambda: profiles.summarize(ratings, "item_id", catalog),
            lambda: profiles.summarize(ratings, "user_id"),
            lambda: materialize(profiles.weekly_profile(ratings)),
        ],
    )
    out.write_all(
        weekly_rating=lambda: with_smooth_trend(weekly_profile, "week", "avg_rating"),
        **_count_chart_builders(items),
        item_profile=lambda: profiles.effect_intervals(
            items, "title", "genres", "release_year"
        ),
        user_profile=lambda: profiles.effect_intervals(users),
        genre_profile=lambda: profiles.genre_profile(items),
        effects=lambda: _union_effects(items, users, weekly_profile),
        rating_by_popularity=lambda: popularity.popularity_rate_trend(items),
        count_spread_by_year=lambda: popularity.count_spread_by_year(items),
        genre_coverage=lambda: profiles.genre_coverage(items),
        summary=lambda: profiles.dataset_summary(items, users.groups.rows),
    )
