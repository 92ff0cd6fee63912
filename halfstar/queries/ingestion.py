"""Queries that parse raw exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.catalog import with_movie_details
from halfstar.plans.stages import publish_table
from halfstar.queries.inputs import catalog, history, output
from halfstar.sources import archives, lines
from halfstar.sources.tables import read_table


def archive_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbered lines of the rating and catalog files in all readable zip archives."""
    blocks = archives.extract_text_blocks(
        read_table(spark, data_dir, "rating_archives")
    )
    return archives.extract_member_lines(blocks)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable and complete, and count its valid lines."""
    return archives.audit_archives(read_table(spark, data_dir, "rating_archives"))


def ingest_rating_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the well-formed rating lines and write them to a typed table."""
    ratings = lines.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return publish_table(ratings.drop("file_name"), output(spark, out_dir), "ratings")


def rating_line_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed rating lines with their source and rejection reason."""
    rejects = lines.reject_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return publish_table(rejects, output(spark, out_dir), "quarantine")


def ingest_movie_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the catalog lines and write them to a table, keeping the last line for each movie."""
    movies = lines.parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    return publish_table(movies, output(spark, out_dir), "movies")


def parse_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with the release year moved from each title into its own column."""
    return catalog(spark, data_dir)


def enrich_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid ratings enriched with a timestamp column and movie details."""
    timestamped = history(spark, data_dir).withColumn(
        "rated_at", F.timestamp_seconds("ts")
    )
    enriched = with_movie_details(timestamped, catalog(spark, data_dir))
    return publish_table(enriched, output(spark, out_dir), "ratings")
