"""Load an unzipped text export into a table partitioned by rating year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.scale import RATING_COLUMNS
from halfstar.operators.catalog import parse_release_year, with_movie_details
from halfstar.sources.lines import (
    parse_movie_lines,
    parse_rating_lines,
    reject_rating_lines,
)
from halfstar.storage.versions import Version


def load_text_export(
    rating_lines: DataFrame, movie_lines: DataFrame, out: Version
) -> None:
    """Write ``ratings`` enriched with movie details, the ``catalog`` and the ``rejected_lines``."""
    catalog = out.write("catalog", parse_release_year(parse_movie_lines(movie_lines)))
    ratings = with_movie_details(
        parse_rating_lines(rating_lines).select(*RATING_COLUMNS), catalog
    )
    ratings_with_year = ratings.withColumn("rating_year", utc_year(F.col("ts")))
    # Rebalance to get well-sized files in each partition and to split skewed years across tasks.
    out.write(
        "ratings",
        ratings_with_year.hint("rebalance", "rating_year"),
        partition_by="rating_year",
    )
    out.write("rejected_lines", reject_rating_lines(rating_lines))


def yearly_totals(version: Version) -> DataFrame:
    """Return per-year counts of rows, users, movies and missing details, and the mean rating."""
    by_year = version.read("ratings").groupBy("rating_year")
    return by_year.agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(F.isnull("title")).alias("n_unlisted"),
        F.count_if(F.isnull("release_year")).alias("n_without_year"),
        F.avg("rating").alias("avg_rating"),
    )
