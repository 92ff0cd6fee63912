"""Rating statistics by movie, user, week and genre combination."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import nearest_week, utc_year
from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import (
    MOMENT_COLUMNS,
    double,
    sum_columns,
    rating_summary_columns,
    rating_moments,
)
from halfstar.operators.catalog import DETAIL_COLUMNS
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import with_row_number

# Confidence intervals are the mean plus or minus this many standard errors.
INTERVAL_STANDARD_ERRORS = 2
# Minimum number of ratings for a genre combination to count as frequent.
FREQUENT_GENRE_MIN_RATINGS = 100_000
COVERAGE_THRESHOLDS = (FREQUENT_GENRE_MIN_RATINGS, 10_000, 1_000, 100)


@dataclass(frozen=True)
class RatingSummary:
    """Materialized rating moments, one row per movie or user, plus dataset-wide totals.

    Most analyses use this summary instead of rescanning the ratings. The global mean ``mu``
    and the years of the first and last rating are ``None`` if there are no ratings.
    """

    groups: Lookup
    n_ratings: int
    mu: float | None
    first_year: int | None
    max_year: int | None

    @property
    def table(self) -> DataFrame:
        return self.groups.table

    @property
    def key(self) -> str:
        return self.groups.key


def summarize(
    ratings: DataFrame, key: str, details: DataFrame | None = None
) -> RatingSummary:
    """Aggregate by ``item_id`` or ``user_id``, left-joining any ``details`` (one row per key)."""
    aggregated = ratings.groupBy(key).agg(
        *rating_moments(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    lookup, totals = Lookup.build_with_totals(
        aggregated if details is None else aggregated.join(details, key, "left"),
        key,
        n_ratings=F.coalesce(F.sum("n"), F.lit(0)),
        mu=F.sum("rating_sum") / F.sum("n"),
        first_year=utc_year(F.min("first_ts")),
        max_year=utc_year(F.max("last_ts")),
    )
    return RatingSummary(lookup, **totals)


def aggregate_moments(ratings: DataFrame, key: Column | str) -> DataFrame:
    """Compute the ``MOMENT_COLUMNS`` per key for a batch or streaming DataFrame of ratings."""
    return ratings.groupBy(key).agg(*rating_moments())


def item_profile(item_moments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each rated movie's catalog details, rating count, mean rating and standard error."""
    enriched = item_moments.join(catalog, "item_id", "left")
    return enriched.select("item_id", *DETAIL_COLUMNS, *rating_summary_columns())


def user_profile(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count, mean rating and standard error."""
    return aggregate_moments(ratings, "user_id").select(
        "user_id", *rating_summary_columns()
    )


def weekly_profile(ratings: DataFrame) -> DataFrame:
    """Return each week's rating count, mean rating and standard error, omitting empty weeks."""
    weekly_moments = aggregate_moments(ratings, nearest_week(F.col("ts")).alias("week"))
    return weekly_moments.select("week", *rating_summary_columns())


def with_group_stats(
    ratings: DataFrame, items: RatingSummary, users: RatingSummary
) -> DataFrame:
    """Join the per-movie and per-user count, mean and standard error onto each rating."""

    def build_stats_lookup(summary: RatingSummary, prefix: str) -> Lookup:
        names = (f"{prefix}_n", f"{prefix}_avg", f"{prefix}_se")
        columns = (
            column.alias(name) for column, name in zip(rating_summary_columns(), names)
        )
        return summary.groups.for_counted_rows().select(*columns)

    return join_lookups(
        ratings, build_stats_lookup(items, "item"), build_stats_lookup(users, "user")
    )


def with_confidence_interval(profile: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi``: the mean rating minus and plus two standard errors."""
    mean = F.col("avg_rating")
    margin = F.col("se") * INTERVAL_STANDARD_ERRORS
    return profile.withColumns({"lo": mean - margin, "hi": mean + margin})


def effect_intervals(summary: RatingSummary, *detail_columns: str) -> DataFrame:
    """Rank profiles by mean rating and flag whether their confidence interval contains ``mu``.

    An interval that excludes the global mean is evidence of a real movie or user effect.
    """
    profile = with_confidence_interval(
        summary.table.select(summary.key, *detail_columns, *rating_summary_columns())
    )
    flagged = profile.withColumn(
        "included", double(summary.mu).between(F.col("lo"), F.col("hi"))
    )
    return with_row_number(flagged, ["avg_rating", summary.key])


def count_effect_directions(summary: RatingSummary) -> DataFrame:
    """Return one row counting ids below and above the global mean, and those significantly so."""
    mu = double(summary.mu)
    return with_confidence_interval(
        summary.table.select(*rating_summary_columns())
    ).agg(
        F.count("*").alias("n_ids"),
        F.count_if(F.col("avg_rating") < mu).alias("n_below"),
        F.count_if(F.col("avg_rating") > mu).alias("n_above"),
        F.count_if(F.col("hi") < mu).alias("n_clearly_below"),
        F.count_if(F.col("lo") > mu).alias("n_clearly_above"),
        F.count_if(F.isnull("se")).alias("n_no_interval"),
    )


def genre_moments(items: RatingSummary) -> DataFrame:
    """Aggregate moments by the full ``genres`` string, treating null as its own group."""
    return items.table.groupBy("genres").agg(*sum_columns(*MOMENT_COLUMNS))


def genre_profile(
    items: RatingSummary, frequent_from: int = FREQUENT_GENRE_MIN_RATINGS
) -> DataFrame:
    """Rank genre combinations by mean rating, with confidence intervals and a ``frequent`` flag."""
    profile = with_confidence_interval(
        genre_moments(items).select("genres", *rating_summary_columns())
    )
    flagged = profile.withColumn("frequent", F.col("n") >= frequent_from)
    return with_row_number(flagged, ["avg_rating", F.asc_nulls_last("genres")])


def genre_coverage(
    items: RatingSummary, thresholds: Sequence[int] = COVERAGE_THRESHOLDS
) -> DataFrame:
    """Count the genre combinations meeting each threshold ``min_n``, with their share of ratings."""

    def coverage_struct(min_n: int) -> Column:
        qualifying_count = F.when(F.col("n") >= min_n, F.col("n"))
        return F.struct(
            F.lit(min_n).cast("bigint").alias("min_n"),
            F.count(qualifying_count).alias("n_genres"),
            F.coalesce(F.sum(qualifying_count) / F.sum("n"), F.lit(0.0)).alias("share"),
        )

    coverage_df = genre_moments(items).agg(
        F.array(*map(coverage_struct, thresholds)).alias("levels")
    )
    return coverage_df.select(F.inline("levels"))


def dataset_summary(items: RatingSummary, n_users: int) -> DataFrame:
    """Return one row with the dataset's size, mean rating, years and genre combination count."""
    by_genres = items.table.groupBy("genres").agg(
        F.min("release_year").alias("earliest"), F.max("release_year").alias("latest")
    )
    return by_genres.agg(
        F.lit(items.n_ratings).cast("bigint").alias("n_ratings"),
        F.lit(n_users).cast("bigint").alias("n_users"),
        F.lit(items.groups.rows).cast("bigint").alias("n_items"),
        double(items.mu).alias("mu"),
        F.count("*").alias("n_genre_combinations"),
        F.lit(items.first_year).cast("int").alias("first_year"),
        F.lit(items.max_year).cast("int").alias("max_year"),
        F.min("earliest").alias("min_release_year"),
        F.max("latest").alias("max_release_year"),
    )


def preview(ratings: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` ratings with their position and movie details.

    Positions follow the order of user, movie, timestamp and rating.
    """
    sort_columns = ("user_id", "item_id", "ts", "rating")
    head = ratings.orderBy(*sort_columns).limit(n)
    collected = head.agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("rows")
    )
    numbered = collected.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )
    return numbered.join(catalog, "item_id", "left").select(
        "position", *RATING_COLUMNS, *DETAIL_COLUMNS
    )
