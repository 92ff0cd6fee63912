"""Global row numbering and ranking without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.storage.scratch import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add consecutive global row numbers following ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. The result is
    materialized so the partitioning cannot change, then shifted by one offset per partition.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    partitions = sorted(partition_stats.collect())
    start_positions = accumulate((part.n for part in partitions), initial=start)
    offsets = pa.Table.from_pylist(
        [
            {"_range": part[0], "_offset": position - part.first}
            for part, position in zip(partitions, start_positions)
        ],
        pa.schema({"_range": pa.int32(), "_offset": pa.int64()}),
    )
    with_offsets = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(output_column)
    )


def mark_best(curve: DataFrame, loss_column: str, param_column: str) -> DataFrame:
    """Add ``is_best`` to a loss curve, which has one row per value of a small parameter grid.

    Flags the row with the lowest non-null loss, breaking ties by the lowest parameter value.
    """
    candidate = F.when(F.isnotnull(loss_column), F.struct(loss_column, param_column))
    collected = curve.agg(
        F.sort_array(F.collect_list(F.struct(*curve.columns))).alias("points"),
        F.min(candidate)[param_column].alias("winner"),
    )
    is_best = F.col(param_column).eqNullSafe(F.col("winner"))
    return collected.select(F.inline("points"), "winner").select(
        *curve.columns, is_best.alias("is_best")
    )


def get_best_parameter(curve: DataFrame, param_column: str, default: float) -> float:
    """Return the parameter flagged by ``mark_best``, or ``default`` if there was no test data."""
    best_row = curve.filter("is_best").select(param_column).first()
    return default if best_row is None else best_row[0]
