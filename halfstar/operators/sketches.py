"""Approximate aggregations using mergeable sketches, where exact ones would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.catalog import with_movie_details
from halfstar.operators.lookup import Lookup, materialize_unless_broadcast


def estimate_audience_by_genre(
    ratings: DataFrame, catalog: DataFrame, precision: int = 14
) -> DataFrame:
    """Return the exact rating count and approximate distinct user count per genre combination.

    The HyperLogLog sketch has ``2 ** precision`` registers; 14 gives a standard error below 1%.
    """
    return (
        with_movie_details(ratings, catalog.select("item_id", "genres"))
        .groupBy("genres")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias(
                "approx_users"
            ),
        )
    )


def _quantiles_by_year(
    df: DataFrame, value_col: str, count_col: str, accuracy: int, **levels: float
) -> DataFrame:
    by_year = df.groupBy("release_year").agg(
        F.count("*").alias(count_col),
        F.percentile_approx(value_col, list(levels.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(levels)
    )
    return by_year.select("release_year", count_col, *quantile_cols)


def count_quartiles_by_year(
    ratings: DataFrame, catalog: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate quartiles of ratings per movie by release year, with rank error ``1 / accuracy``."""
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("n"))
    with_year = counts.join(catalog.dropna(subset="release_year"), "item_id")
    return _quantiles_by_year(
        with_year, "n", "n_items", accuracy, q1=0.25, median=0.5, q3=0.75
    )


def error_quantiles_by_year(
    errors: DataFrame, catalog: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 absolute error by release year, with rank error ``1 / accuracy``."""
    abs_errors = errors.select("item_id", F.abs("error").alias("size"))
    years = catalog.select("item_id", "release_year")
    with_year = with_movie_details(
        materialize_unless_broadcast(abs_errors, Lookup.measure(years, "item_id")),
        years,
    )
    return _quantiles_by_year(
        with_year, "size", "n", accuracy, p50=0.5, p90=0.9, p99=0.99
    )
