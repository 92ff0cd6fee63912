"""Bucketed storage that lets iterative algorithms join to the same rows without reshuffling them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import skew
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.packs import bucketed_lookup_join, repartition_into_buckets
from halfstar.session import shuffle_partitions
from halfstar.storage.scratch import materialize_partitions

MIN_BUCKET_ROWS = 100_000
MAX_BUCKET_ROWS = 1_000_000
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# These columns tell downstream steps that the rows are still partitioned by bucket.
SALT_COLUMN = "_own_slice"
SALTING_COLUMNS = (SALT_COLUMN, skew.IS_HOT)


def choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, adjusted to avoid tiny or oversized buckets."""
    preferred_buckets = min(
        shuffle_partitions(spark), math.ceil(max(n_rows, 1) / MIN_BUCKET_ROWS)
    )
    min_buckets = math.ceil(n_rows / MAX_BUCKET_ROWS)
    return min(
        max(preferred_buckets, min_buckets), int(spark.conf.get(MAX_BUCKETS_SETTING))
    )


@dataclass(frozen=True)
class BucketedRows:
    """Materialized rows bucketed by ``key``, with each hot key salted across several buckets."""

    key: str
    stored: DataFrame
    hot: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        n_rows: int,
        hot_keys: DataFrame | None = None,
        lookup: Lookup | None = None,
        drop_columns: Sequence[str] = (),
    ) -> Self:
        """Bucket and materialize ``df``, which has approximately ``n_rows`` rows.

        The input is scanned twice unless ``hot_keys`` is provided. The optional ``lookup`` is
        joined after the shuffle if it can be broadcast, and before it otherwise. ``drop_columns``
        are dropped after that join and are not stored.
        """
        hot_keys = skew.hot_keys(df, key) if hot_keys is None else hot_keys
        bucket_keys = [key, skew.SLICE]
        n_buckets = choose_bucket_count(df.sparkSession, n_rows)
        if lookup and not lookup.fits_broadcast:
            df = bucketed_lookup_join(df, lookup, n_buckets)
            lookup = None
        salted = skew.salt_and_flag_hot_keys(df, key, hot_keys)
        if lookup:
            bucketed = join_lookups(
                repartition_into_buckets(salted, bucket_keys, n_buckets), lookup
            ).drop(*drop_columns)
        else:
            bucketed = repartition_into_buckets(
                salted.drop(*drop_columns), bucket_keys, n_buckets
            )
        return cls(
            key,
            materialize_partitions(
                bucketed, bucket_keys, n_buckets, compression="zstd"
            ),
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        return self.stored.drop(skew.SLICE, skew.IS_HOT)

    def join(self, other: DataFrame) -> DataFrame:
        """Inner-join ``other``, which must have unique keys. Only ``other`` is shuffled."""
        return self._join(other, "merge").drop(skew.SLICE, skew.IS_HOT)

    def join_in_place(self, other: DataFrame) -> DataFrame:
        """Like ``join``, for a table whose keys come from these rows. Keeps ``SALTING_COLUMNS``."""
        return self._join(other, "shuffle_hash").withColumnRenamed(
            skew.SLICE, SALT_COLUMN
        )

    def _join(self, other: DataFrame, join_hint: str) -> DataFrame:
        replicated = skew.replicate_hot_keys(other, self.key, self.hot).hint(join_hint)
        return self.stored.join(replicated, [self.key, skew.SLICE])
