"""Audit and clean raw ratings: nulls, invalid values and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS, is_valid_rating, on_scale
from halfstar.functions.stats import sum_columns
from halfstar.operators.lookup import Lookup, join_lookups

# Must exceed the number of half-star steps on the rating scale; see ``recency_key``.
RECENCY_BASE = 16


def filter_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep rows with a user, movie, timestamp and on-scale rating. Does not deduplicate."""
    return raw_ratings.filter(is_valid_rating())


def _count_findings(table: DataFrame, **counts: Column) -> DataFrame:
    totals = table.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items())
    )
    return totals.unpivot([], list(counts), "finding", "n")


def audit_ratings(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows for each data quality ``finding``: nulls, off-scale ratings, duplicates, etc."""
    row_findings = _count_findings(
        raw_ratings,
        rows=F.count("*"),
        **{f"null_{name}": F.count_if(F.isnull(name)) for name in RATING_COLUMNS},
        off_scale=F.count_if(~on_scale(F.col("rating"))),
        valid=F.count_if(is_valid_rating()),
    )
    item_counts = (
        filter_valid_ratings(raw_ratings)
        .groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy("user_id", "item_id")
        .agg(*sum_columns("n"), F.count("*").alias("n_distinct"))
        .groupBy("item_id")
        .agg(*sum_columns("n", "n_distinct"), F.count("*").alias("n_pairs"))
        .join(movies.select("item_id", F.lit(True).alias("listed")), "item_id", "left")
    )
    n = F.col("n")
    group_findings = _count_findings(
        item_counts,
        unlisted_movie=F.sum(F.when(F.isnull("listed"), n)),
        repeated_row=F.sum(n - F.col("n_distinct")),
        repeated_pair=F.sum(n - F.col("n_pairs")),
    )
    return row_findings.unionByName(group_findings)


def recency_key() -> Column:
    """Return an integer sort key that orders valid ratings by timestamp, then by rating.

    The maximum of an integer can use hash aggregation, whereas that of a struct requires a sort.
    """
    return F.col("ts") * RECENCY_BASE + (F.col("rating") * 2).cast("bigint")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-movie pair, with the pair's rating count ``n``."""
    pairs = ratings.groupBy("user_id", "item_id").agg(
        F.max(recency_key()).alias("latest"), F.count("*").alias("n")
    )
    rating = F.col("latest") % RECENCY_BASE / 2
    ts = F.expr(f"latest div {RECENCY_BASE}")
    return pairs.select(
        "user_id", "item_id", rating.alias("rating"), ts.alias("ts"), "n"
    )


def anti_join_history(new_ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Return the new rows, valid or not, that match no history row on all four rating columns.

    The comparison is null-safe, and NaN equals NaN. The history is usually much larger, so it is
    first pruned with a semi join on a row hash before full rows are compared.
    """
    row_hash = F.xxhash64("user_id", "item_id", "ts")
    row_struct = F.struct(*RATING_COLUMNS)
    new_hashes = Lookup.build(
        new_ratings.select(row_hash.alias("_print")).distinct(), "_print"
    )
    candidates = join_lookups(
        history.withColumn("_print", row_hash), new_hashes, how="left_semi"
    )
    existing_rows = Lookup.build(
        candidates.select(row_struct.alias("_row")).distinct(), "_row"
    )
    return join_lookups(
        new_ratings.withColumn("_row", row_struct), existing_rows, how="left_anti"
    ).drop("_row")
