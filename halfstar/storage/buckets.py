"""Bucketed, sorted Parquet tables that Spark can join and group by key without a shuffle.

Bucketing metadata can only come from the catalog. A query plan retains that metadata, so the
catalog entry can be dropped immediately. The tables are external, so their files are not deleted.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.files import qualify_path


def _unique_table_name() -> str:
    return f"halfstar_{uuid4().hex}"


def _load_and_drop_table(spark: SparkSession, table_name: str) -> DataFrame:
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_buckets(
    table: DataFrame, path: str, keys: Sequence[str], buckets: int, **options: str
) -> DataFrame:
    """Write a DataFrame that already has one partition per bucket, and read it back."""
    spark = table.sparkSession
    table_name = _unique_table_name()
    writer = table.write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=qualify_path(spark.sparkContext, path),
        **options,
    )
    return _load_and_drop_table(spark, table_name)


def read_buckets(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Read a bucketed table written by ``write_buckets`` in this or an earlier session."""
    table_name = _unique_table_name()
    bucket_cols = ", ".join(f"`{key}`" for key in keys)
    location = (
        qualify_path(spark.sparkContext, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet "
        f"CLUSTERED BY ({bucket_cols}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return _load_and_drop_table(spark, table_name)
