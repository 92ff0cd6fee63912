"""Tests comparing packed shuffles with Spark's native shuffle."""

import pytest
from pyspark.sql import functions as F

from halfstar.operators import packs
from halfstar.operators.lookup import Lookup
from halfstar.operators.placement import BucketedRows
from halfstar.storage.scratch import materialize_bucketed
from tests.support import assert_same_rows, traffic


@pytest.fixture(params=[1, 10**9], ids=["in packs", "too many buckets for packs"])
def rows(spark, request, monkeypatch):
    """Return rows with a hot key, duplicates and nulls; each partition spans several chunks."""
    monkeypatch.setattr(packs, "MIN_PACK_ROWS", request.param)
    monkeypatch.setattr(packs, "ROWS_HELD", 1000)
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 500 - 9 << 33 END AS key"
    return spark.range(0, 30_000, 1, 2).selectExpr(
        key_expr, "nullif(string(id % 4), '0') AS text"
    )


def test_bucket_partitioning_matches_native_repartition(rows):
    packed_df = packs.repartition_into_buckets(rows, ["key"], 5)
    native_df = rows.repartition(5, "key")
    assert_same_rows(
        *(df.withColumn("at", F.spark_partition_id()) for df in (packed_df, native_df))
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "keys", [[], [7, None, 1 << 33, 1 << 33, 5]], ids=["empty", "odd keys"]
)
def test_bucketed_join_matches_plain_join(spark, rows, keys):
    lookup_df = spark.createDataFrame(
        zip(keys, ["é", "b", None, "d", "e"]), "key long, name string"
    )
    joined_df = packs.bucketed_lookup_join(rows, Lookup.measure(lookup_df, "key"), 5)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))


def test_packing_reduces_shuffle_bytes(spark):
    cardinalities = {"user_id": 10**5, "item_id": 10**4, "rating": 10, "ts": 10**9}
    column_exprs = (
        f"pmod(xxhash64(id, {n}), {n}) AS {name}" for name, n in cardinalities.items()
    )
    ratings_df = spark.range(100_000).selectExpr(*column_exprs)
    with traffic(spark, in_bytes=True) as native_metrics:
        materialize_bucketed(ratings_df, ["user_id"], 4)
    with traffic(spark, in_bytes=True) as packed_metrics:
        assert (
            BucketedRows.build(ratings_df, "user_id", 400_000).rows.count() == 100_000
        )
    assert packed_metrics["shuffled_bytes"] < 0.7 * native_metrics["shuffled_bytes"]
