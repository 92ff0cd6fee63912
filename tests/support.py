"""Test helpers for running SQL over a directory of tables and comparing results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.queries.inputs_sql import INPUT_CTES
from halfstar.sources.tables import SCHEMAS, table_path
from tests.datasets import to_arrow_table

Rows = DataFrame | pa.Table | pd.DataFrame

# Disable broadcast joins so that every join uses the strategy it would on very large tables.
NO_BROADCAST = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def read_input_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table defined in ``INPUT_CTES``, such as ``history``, into pandas."""
    return run_sql_to_pandas(data_dir, f"WITH {INPUT_CTES} FROM {name}")


def make_input_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _as_arrow(rows: Rows) -> pa.Table:
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order, with floats within ``tolerance``.

    Types are not checked when ``expected`` is a pandas DataFrame, because pandas widens integers
    and converts integer columns with nulls to floats.
    """
    check_types = not isinstance(expected, pd.DataFrame)
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        assert (
            not check_types or actual_col.type == expected_col.type
        ), f"{actual_col} is not {expected_col}"
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store early, so some may be missing.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(map(store.lastStageAttempt, retained_stage_ids))


def count_rows_read(stages: list) -> int:
    """Return the total number of rows that the stages read from files."""
    return sum(stage.inputRecords() for stage in stages)


@contextmanager
def traffic(spark: SparkSession, in_bytes: bool = False) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's shuffle and output metrics.

    The keys are ``shuffled_rows`` and ``written_rows``, or ``shuffled_bytes`` and
    ``written_bytes`` if ``in_bytes`` is set.
    """
    metrics = Counter()
    with stages_run(spark) as stages:
        yield metrics
    for stage in stages:
        row_counts = {
            "shuffled_rows": stage.shuffleWriteRecords(),
            "written_rows": stage.outputRecords(),
        }
        byte_counts = {
            "shuffled_bytes": stage.shuffleWriteBytes(),
            "written_bytes": stage.outputBytes(),
        }
        metrics.update(byte_counts if in_bytes else row_counts)
