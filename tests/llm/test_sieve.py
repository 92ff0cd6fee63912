from pyspark.sql import functions as F

from halfstar.llm.sieve import attach_with_bloom_filter, apply_bloom_filter
from halfstar.operators.lookup import Lookup
from tests.llm.corpus import FORCE_SHUFFLE_SETTINGS
from tests.support import collect_sorted_rows, settings


def test_bloom_filter_has_no_false_negatives_at_any_size(spark):
    df = spark.range(-5000, 5000, numPartitions=2).select(
        "id", F.struct("id").alias("key")
    )
    lookup = Lookup(df.filter("id % 10 = 0").select("key"), "key", 1000)
    rows_by_filter_size = {
        num_words: collect_sorted_rows(apply_bloom_filter(df, lookup, num_words), "id")
        for num_words in (1, 4096)
    }
    assert (
        len(rows_by_filter_size[1]) == 10_000 and len(rows_by_filter_size[4096]) < 1100
    )
    assert set(rows_by_filter_size[4096]) >= {(k,) for k in range(-5000, 5000, 10)}


def test_bloom_filter_join_preserves_duplicates_and_drops_null_keys(spark):
    df = spark.createDataFrame([(None,), (1,), (1,), (2,)], "key long")
    lookup_df = spark.createDataFrame(
        [(None, 5), (1, 6), (1, 7), (3, 8)], "key long, value long"
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = attach_with_bloom_filter(
            df.withColumn("_word", F.lit("extra")), Lookup(lookup_df, "key", 4)
        )
        assert collect_sorted_rows(joined_df, "key", "value") == [
            (1, 6),
            (1, 6),
            (1, 7),
            (1, 7),
        ]
