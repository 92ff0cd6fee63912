"""Readers for the Parquet input tables, with explicit schemas to avoid schema inference."""

from pyspark.sql import DataFrame, SparkSession

RATING_FIELDS = "user_id bigint, item_id bigint, rating double, ts bigint"
LINE_FIELDS = "line_id bigint, file_name string, line string"
SCHEMAS = {
    "ratings": RATING_FIELDS,
    "probe_ratings": RATING_FIELDS,
    "movies": "item_id bigint, title string, genres string",
    "rating_feed": f"event_id bigint, {RATING_FIELDS}, received_at timestamp",
    "rating_lines": LINE_FIELDS,
    "movie_lines": LINE_FIELDS,
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one of the input tables as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a literal path to a single file but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
