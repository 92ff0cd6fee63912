"""Intermediate tables, written to the shared folder named by ``spark.checkpoint.dir``.

A result that is read more than once is written here rather than cached. That cuts its lineage,
survives the loss of any executor, and gives the optimizer true sizes and column pruning.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.session import is_local
from halfstar.storage.buckets import write_buckets
from halfstar.storage.files import TemporaryDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, or else the warehouse if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return warehouse_dir


@cache
def _get_application_dir(context: SparkContext, parent: str) -> TemporaryDirectory:
    return TemporaryDirectory(context, parent)


def _get_current_scratch_dir(spark: SparkSession) -> TemporaryDirectory:
    return _SCOPE.get() or _get_application_dir(
        spark.sparkContext, get_shared_dir(spark)
    )


def _create_scratch_dir(spark: SparkSession) -> TemporaryDirectory:
    return TemporaryDirectory(spark.sparkContext, _get_current_scratch_dir(spark).path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit."""
    scratch_dir = _create_scratch_dir(spark)
    token = _SCOPE.set(scratch_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scratch_dir.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the current scope or the application exits."""
    return f"{_get_current_scratch_dir(spark).path}/{uuid4().hex}"


def _write_and_read(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once."""
    return _write_and_read(table, new_scratch_path(table.sparkSession))


def materialize_bucketed(
    table: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed and sorted so that joins on ``keys`` avoid a shuffle."""
    return materialize_partitions(table.repartition(buckets, *keys), keys, buckets)


def materialize_partitions(
    table: DataFrame, keys: Sequence[str], buckets: int, **options: str
) -> DataFrame:
    """Like ``materialize_bucketed``, for a DataFrame that already has one partition per bucket."""
    return write_buckets(
        table, new_scratch_path(table.sparkSession), keys, buckets, **options
    )


def _observe_metrics(
    table: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return table.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = _observe_metrics(table, metrics)
    return materialize(observed_df), observation.get


class RollingTable:
    """Checkpointed state for an iterative job. Storing a new state deletes the previous one.

    If ``spark`` is given, states are stored in the scratch scope that is active at construction
    and outlive any nested scopes.
    """

    def __init__(self, spark: SparkSession | None = None) -> None:
        self._home = spark and _get_current_scratch_dir(spark)
        self._folder: TemporaryDirectory | None = None

    def store(self, table: DataFrame) -> DataFrame:
        return self._replace(table, _write_and_read)

    def store_in_buckets(self, table: DataFrame, key: str, buckets: int) -> DataFrame:
        """Store rows already in ``buckets`` partitions by ``key``, without a shuffle."""
        return self._replace(table, partial(write_buckets, keys=[key], buckets=buckets))

    def add_in_buckets(self, table: DataFrame, key: str, buckets: int) -> DataFrame:
        """Like ``store_in_buckets``, but add a table to the current state without replacing it."""
        return write_buckets(
            table, f"{self._folder.path}/{uuid4().hex}", [key], buckets
        )

    def _replace(
        self, table: DataFrame, write_fn: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        spark = table.sparkSession
        state_dir = TemporaryDirectory(
            spark.sparkContext, (self._home or _get_current_scratch_dir(spark)).path
        )
        stored_df = write_fn(table, f"{state_dir.path}/state")
        if self._folder is not None:
            self._folder.remove()
        self._folder = state_dir
        return stored_df

    def store_with_totals(
        self, table: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        observed_df, observation = _observe_metrics(table, metrics)
        return self.store(observed_df), observation.get
