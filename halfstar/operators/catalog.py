"""Parse the movie catalog and join its details onto ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.titles import release_year, without_year
from halfstar.operators import skew
from halfstar.operators.lookup import Lookup, join_lookups

DETAIL_COLUMNS = ("title", "genres", "release_year")


def parse_release_year(movies: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``DETAIL_COLUMNS``, splitting the release year out of each title."""
    title = F.col("title")
    return movies.select(
        "item_id",
        without_year(title).alias("title"),
        "genres",
        release_year(title).alias("release_year"),
    )


def with_movie_details(
    df: DataFrame, catalog: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Left join the catalog onto ``df``; its columns are null for movies not in the catalog.

    If ``df`` is expensive to recompute, pass the ``source`` it was derived from so that hot key
    detection scans that instead.
    """
    movies = Lookup.measure(catalog, "item_id")
    if source is not None and not movies.fits_broadcast:
        movies = replace(movies, hot=skew.hot_keys(source, "item_id"))
    return join_lookups(df, movies)
