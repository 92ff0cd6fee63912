"""Run a stage and publish its output as a new version, or reuse a completed version."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.storage.scratch import scratch_scope
from halfstar.storage.versions import (
    Version,
    require_latest_version,
    find_latest_version,
    new_version,
)

log = logging.getLogger(__name__)

Stage = Callable[[Version], object]


def publish(spark: SparkSession, location: str, stage: Stage, **inputs: Any) -> Version:
    """Run a stage and return the committed version, reloaded as a later session would read it."""
    with scratch_scope(spark), new_version(spark, location, inputs=inputs) as out:
        log.info("writing %s", out.path)
        stage(out)
    return require_latest_version(spark, location)


def publish_once(
    spark: SparkSession, location: str, stage: Stage, **inputs: Any
) -> Version:
    """Reuse the latest version if it was built from the same ``inputs``; otherwise ``publish``."""
    latest_version = find_latest_version(spark, location)
    if latest_version is not None and latest_version.notes.get("inputs") == inputs:
        log.info("reusing %s", latest_version.path)
        return latest_version
    return publish(spark, location, stage, **inputs)


def publish_table(
    df: DataFrame, location: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish a single table, replacing the location's previous output, and read it back."""
    version = publish(
        df.sparkSession, location, lambda out: out.write(name, df, partition_by)
    )
    return version.read(name)


def fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Hash the metadata of all files under ``paths`` to detect changes without reading them."""
    listing = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
