"""Versioned job output with atomic commits.

Each run writes plain Parquet tables into the next numbered directory under the output location and
commits them by writing a small manifest::

    <location>/v00000001/ratings/...
    <location>/v00000001/catalog/...
    <location>/v00000001/_manifest.json

Readers use the latest directory that has a manifest. They therefore never see partial output, a
failed rerun leaves the previous version intact, and a job can read the tables it is about to
replace. Versions are never deleted. Each location supports only one writer at a time.

The ``_recent`` file points to a recent version, so the latest can be found without a full listing.
It is only a hint: if it is stale, truncated or missing, the lookup just takes longer.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.storage import files
from halfstar.storage.buckets import read_buckets, write_buckets

MANIFEST = "_manifest.json"
HINT = "_recent"
DIGITS = 8


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)


@dataclass
class Version:
    """The output tables of one run, along with its JSON-serializable metadata (``notes``)."""

    spark: SparkSession = field(repr=False)
    location: str
    name: str
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    layouts: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.location}/{self.name}"

    @property
    def number(self) -> int:
        return int(self.name[1:])

    def read(self, table: str) -> DataFrame:
        """Read a table from this version using its recorded schema."""
        return self.spark.read.schema(self.schemas[table]).parquet(
            f"{self.path}/{table}"
        )

    def write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table to this version and return a DataFrame over the written files."""
        rows.write.parquet(f"{self.path}/{table}", partitionBy=partition_by)
        return self._register(table, rows)

    def write_in_place(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        buckets: int,
        marker_columns: Sequence[str],
    ) -> DataFrame:
        """Like ``write``, but preserve bucketing. Only ``read_in_place`` exposes ``marker_columns``."""
        write_buckets(rows, f"{self.path}/{table}", keys, buckets, compression="zstd")
        self.layouts[table] = {
            "schema": _schema_ddl(rows),
            "keys": list(keys),
            "buckets": buckets,
        }
        return self._register(table, rows.drop(*marker_columns))

    def read_in_place(self, table: str) -> DataFrame:
        """Like ``read``, but expose the table's bucketing to Spark if it was written bucketed."""
        if table not in self.layouts:
            return self.read(table)
        return read_buckets(self.spark, f"{self.path}/{table}", **self.layouts[table])

    def write_apart(self, rows: DataFrame, by: str, tables: Sequence[str]) -> None:
        """Write several tables in one pass, routing each row to the table named in column ``by``."""
        sc = self.spark.sparkContext
        staging_dir = f"{self.path}/_{by}"
        rows.write.parquet(staging_dir, partitionBy=by)
        for table in tables:
            if files.exists(sc, f"{staging_dir}/{by}={table}"):
                files.rename(sc, f"{staging_dir}/{by}={table}", f"{self.path}/{table}")
                self._register(table, rows.drop(by))
            else:
                self.write(table, rows.drop(by).limit(0))

    def _register(self, table: str, rows: DataFrame) -> DataFrame:
        self.schemas[table] = _schema_ddl(rows)
        return self.read(table)

    def write_all(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write several independent tables concurrently."""

        def build_and_write(table: str) -> None:
            self.write(table, builders[table]())

        run_concurrently(
            self.spark, [partial(build_and_write, table) for table in builders]
        )


def version_name(number: int) -> str:
    return f"v{number:0{DIGITS}d}"


def _last_version_number(spark: SparkSession, location: str) -> int:
    """Return the highest version number, committed or not, or 0 if there are no versions."""
    sc = spark.sparkContext
    name = files.read_text(sc, f"{location}/{HINT}") or ""
    if len(name) != 1 + DIGITS or not files.exists(sc, f"{location}/{name}"):
        name = next(files.names_descending(sc, f"{location}/v{'[0-9]' * DIGITS}"), "v0")
    number = int(name[1:])
    while files.exists(sc, f"{location}/{version_name(number + 1)}"):
        number += 1
    return number


def iter_committed_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield the committed versions at a location, newest first."""
    for name in map(version_name, range(_last_version_number(spark, location), 0, -1)):
        manifest = files.read_text(spark.sparkContext, f"{location}/{name}/{MANIFEST}")
        if manifest is not None:
            yield Version(spark, location, name, **json.loads(manifest))


def find_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version at a location, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, location), None)


def require_latest_version(spark: SparkSession, location: str) -> Version:
    """Return the latest committed version at a location, or raise ``FileNotFoundError``."""
    version = find_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no finished output at {location}")
    return version


@contextmanager
def new_version(spark: SparkSession, location: str, **notes: Any) -> Iterator[Version]:
    """Open the next version at a location and commit it if the block exits without an error."""
    version = Version(
        spark, location, version_name(_last_version_number(spark, location) + 1), notes
    )
    yield version
    contents = {
        "notes": version.notes,
        "schemas": version.schemas,
        "layouts": version.layouts,
    }
    manifest = json.dumps(contents, indent=2)
    files.create_text(spark.sparkContext, f"{version.path}/{MANIFEST}", manifest)
    files.write_text(
        spark.sparkContext, f"{location}/{HINT}", version.name, overwrite=True
    )
