"""Streaming ingestion of raw rating lines into a typed table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.lines import parse_rating_lines, reject_rating_lines
from halfstar.sources.tables import LINE_FIELDS, RATING_FIELDS
from halfstar.streaming.runner import start


def start_line_ingest(
    lines: DataFrame, location: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append each line, exactly once, to ``<location>/ratings`` or ``<location>/quarantine``."""
    tables = {
        "ratings": parse_rating_lines(lines),
        "quarantine": reject_rating_lines(lines),
    }
    return [
        start(
            lines.sparkSession,
            df.writeStream.format("parquet").option("path", f"{location}/{name}"),
            f"{location}/progress/{name}",
            trigger_interval,
        )
        for name, df in tables.items()
    ]


def read_ingested_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Read the parsed ratings ingested so far, with their ``line_id`` and ``file_name``."""
    schema = f"line_id bigint, file_name string, {RATING_FIELDS}"
    return spark.read.schema(schema).parquet(f"{location}/ratings")


def read_quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines quarantined so far, with their rejection ``reason``."""
    return spark.read.schema(f"{LINE_FIELDS}, reason string").parquet(
        f"{location}/quarantine"
    )


def compute_file_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute control totals per source file to reconcile both output tables with the export."""
    lines = read_ingested_ratings(spark, location).unionByName(
        read_quarantined_lines(spark, location), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.count("rating").alias("n_accepted"),
        F.count("reason").alias("n_rejected"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
        F.max("ts").alias("max_ts"),
    )
