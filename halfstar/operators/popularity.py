"""Movie popularity: rating counts and their relationship to movie age and average rating.

The operators take a per-movie ``RatingSummary`` that includes a ``release_year`` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stats import mean_rating
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.profiles import RatingSummary
from halfstar.operators.regression import with_linear_trend
from halfstar.operators.smoothing import TREND_SPAN, with_smooth_trend

COUNT_BUCKET_WIDTH = 1000
# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def popularity_rate(max_year: int | None) -> Column:
    """Return a movie's ``n`` ratings per year from ``release_year`` to ``max_year``, as an integer.

    Rounds half to even. The rate is null unless the movie is at least a year old.
    """
    age = movie_age(max_year)
    return F.when(age > 0, F.rint(F.col("n") / age).cast("bigint")).alias(
        "popularity_rate"
    )


def movie_age(max_year: int | None) -> Column:
    """Return the number of years from ``release_year`` to ``max_year``."""
    return F.lit(max_year).cast("int") - F.col("release_year")


def compute_popularity_rates(items: RatingSummary) -> DataFrame:
    """Return each rated movie's rating count, age as of ``max_year``, and popularity rate."""
    age = movie_age(items.max_year).alias("age")
    return items.table.select(
        "item_id", "n", "release_year", age, popularity_rate(items.max_year)
    )


def _mean_of_movie_means(items: RatingSummary, group_key: Column) -> DataFrame:
    movie_mean = mean_rating()
    return items.table.groupBy(group_key).agg(
        F.count("*").alias("n"),
        F.avg(movie_mean).alias("avg_rating"),
        (F.stddev_samp(movie_mean) / F.sqrt(F.count("*"))).alias("se"),
    )


def rating_by_count_bucket(
    items: RatingSummary, width: int = COUNT_BUCKET_WIDTH
) -> DataFrame:
    """Aggregate movie means by ``bucket``: the rating count rounded to a multiple of ``width``."""
    bucket = F.rint(F.col("n") / width).cast("bigint") * width
    return _mean_of_movie_means(items, bucket.alias("bucket"))


def rating_by_rate(items: RatingSummary) -> DataFrame:
    """Aggregate movie means by popularity rate, including the null rate."""
    return _mean_of_movie_means(items, popularity_rate(items.max_year))


def count_bucket_trend(
    items: RatingSummary, width: int = COUNT_BUCKET_WIDTH
) -> DataFrame:
    """Return ``rating_by_count_bucket`` with a fitted linear trend."""
    return with_linear_trend(
        rating_by_count_bucket(items, width), "bucket", "avg_rating"
    )


def popularity_rate_trend(items: RatingSummary) -> DataFrame:
    """Return the average movie mean per non-null popularity rate, with a fitted linear trend."""
    rates = rating_by_rate(items).dropna(subset="popularity_rate")
    points = rates.select("popularity_rate", F.col("n").alias("n_items"), "avg_rating")
    return with_linear_trend(points, "popularity_rate", "avg_rating")


def _items_with_release_year(items: RatingSummary) -> DataFrame:
    return items.table.filter(F.isnotnull("release_year"))


def _count_boxplot_stats(items: RatingSummary, value: Column) -> DataFrame:
    """Build a histogram of ``movies`` by release year and rating count, with box-plot statistics.

    Each row has the year's ``quartiles`` of ``value`` and whether it is ``inside`` the fences.
    Exact quartiles are computed from the histogram rather than from individual movies. ``N``
    ratings allow at most ``sqrt(2N)`` distinct counts, so each window partition stays small
    regardless of how many movies the year has.
    """
    quartiles = F.percentile(value, [0.25, 0.5, 0.75], F.col("movies"))
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[2]
    fence_margin = (q3 - q1) * IQR_MULTIPLIER + FENCE_TOLERANCE
    return (
        _items_with_release_year(items)
        .groupBy("release_year", "n")
        .agg(F.count("*").alias("movies"))
        .withColumn("quartiles", quartiles.over(Window.partitionBy("release_year")))
        .withColumn("inside", value.between(q1 - fence_margin, q3 + fence_margin))
    )


def count_spread_by_year(items: RatingSummary, sqrt_scale: bool = True) -> DataFrame:
    """Compute box-plot statistics of ratings per movie by release year, on the count scale.

    By default they are computed on a square-root scale and transformed back, which reduces the
    influence of very popular movies.
    """
    value, power = (F.sqrt("n"), 2) if sqrt_scale else (F.col("n"), 1)
    is_inlier = F.col("inside")
    quartiles = (
        (F.first("quartiles")[index] ** power).alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    )
    is_first_year = F.col("release_year") == F.lit(items.first_year).cast("int")
    return (
        _count_boxplot_stats(items, value)
        .groupBy("release_year")
        .agg(
            F.sum("movies").alias("n_items"),
            *quartiles,
            F.min(F.when(is_inlier, F.col("n"))).cast("double").alias("whisker_lo"),
            F.max(F.when(is_inlier, F.col("n"))).cast("double").alias("whisker_hi"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("movies"))).alias("n_outliers"),
        )
        .withColumn("is_first_rating_year", is_first_year)
    )


def classify_count_outliers(items: RatingSummary) -> DataFrame:
    """Label each movie in ``place`` as above, below or inside its release year's whiskers.

    Movies without a release year are excluded.
    """
    whiskers = count_spread_by_year(items).select(
        "release_year", "whisker_lo", "whisker_hi"
    )
    n = F.col("n")
    label = F.when(n > F.col("whisker_hi"), "above").when(
        n < F.col("whisker_lo"), "below"
    )
    return join_lookups(
        _items_with_release_year(items), Lookup.build(whiskers, "release_year")
    ).select(
        "item_id",
        "title",
        "release_year",
        "n",
        label.otherwise("inside").alias("place"),
    )


def count_trend_by_year(items: RatingSummary, span: float = TREND_SPAN) -> DataFrame:
    """Fit a smooth trend to the square root of ratings per movie by release year.

    ``centre`` and its 95% band from ``lo`` to ``hi`` are on the count scale, clipped at zero.
    """
    yearly_stats = (
        _items_with_release_year(items)
        .groupBy("release_year")
        .agg(
            F.count("*").alias("n_items"),
            F.avg(F.sqrt("n")).alias("root"),
            F.var_pop(F.sqrt("n")).alias("scatter"),
        )
    )
    curve = with_smooth_trend(
        yearly_stats, "release_year", "root", span, "n_items", "scatter"
    )
    fit = F.col("fit")
    band_sources = {"centre": "fit", "lo": "fit_lo", "hi": "fit_hi"}
    band_columns = (
        F.when(F.col(sqrt_column) < 0, 0.0)
        .otherwise(F.col(sqrt_column) ** 2)
        .alias(name)
        for name, sqrt_column in band_sources.items()
    )
    fit_columns = fit.alias("sqrt_fit"), "se_fit", (fit * fit).alias("fit")
    return curve.select("release_year", "n_items", *fit_columns, *band_columns)
