"""Hot-key detection and salting, to balance shuffles when the data is skewed by user or movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import shuffle_partitions

SAMPLE_SHARE = 0.02
# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_FILL = 0.5
# The minimum support that Spark's ``freqItems`` accepts.
MIN_SUPPORT = 1e-4
# Salt buckets are hash-partitioned, so keep them small enough that a few can share a partition.
SLICES_PER_PARTITION = 16
SLICE = "_slice"
IS_HOT = "_is_hot"


def select_hot_keys(
    counts: DataFrame, key: str, n_rows: int | None = None
) -> DataFrame:
    """Return keys whose ``n`` exceeds half a shuffle partition, with their salt count ``_slices``.

    With ``p`` shuffle partitions there are fewer than ``2p`` such keys, so the result is always
    small enough to broadcast. If ``counts`` omits some keys, pass the total row count as ``n_rows``.
    """
    spark = counts.sparkSession
    n_rows = counts.agg(F.sum("n")).first()[0] if n_rows is None else n_rows
    fill_ratio = F.col("n") * (shuffle_partitions(spark) / (n_rows or 1))
    salt_count = F.ceil(fill_ratio * SLICES_PER_PARTITION).cast("int").alias("_slices")
    return spark.createDataFrame(
        counts.filter(fill_ratio > HOT_FILL).select(key, salt_count).toArrow()
    )


def count_frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the exact row count ``n`` for a set of candidate keys that includes every hot key.

    Map-side aggregation helps less as key cardinality grows, so counting every key approaches a
    full shuffle. A first pass with ``2p`` counters per task finds the candidates.
    """
    support = HOT_FILL / shuffle_partitions(rows.sparkSession)
    if support >= MIN_SUPPORT:
        rows = rows.filter(F.col(key).isin(rows.freqItems([key], support).first()[0]))
    return rows.groupBy(key).agg(F.count("*").alias("n"))


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Run ``select_hot_keys`` on a sample; an estimate is enough as it only affects partitioning."""
    sample = rows.select(key).sample(SAMPLE_SHARE, seed=0)
    counts = sample.groupBy(key).agg(F.count("*").alias("n")).persist()
    try:
        return select_hot_keys(counts, key)
    finally:
        counts.unpersist()


def _with_salt_counts(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(hot), key, "left").fillna(1, ["_slices"])


def _with_salt(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add a salt derived from each row's ids and, to spread duplicate rows, its input partition.

    Unlike a random salt, this is deterministic across task retries.
    """
    id_hash = F.hash(
        key, *(name for name in rows.columns if name.endswith("_id"))
    ).cast("bigint")
    salt = F.pmod(id_hash + F.spark_partition_id(), F.col("_slices")).cast("int")
    return _with_salt_counts(rows, key, hot).withColumn(SLICE, salt)


def salt_hot_keys(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Distribute the rows of each hot key across its salt buckets; all other rows get salt 0."""
    return _with_salt(rows, key, hot).drop("_slices")


def salt_and_flag_hot_keys(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Salt the rows like ``salt_hot_keys`` and flag those with a hot key in ``IS_HOT``."""
    return (
        _with_salt(rows, key, hot)
        .withColumn(IS_HOT, F.col("_slices") > 1)
        .drop("_slices")
    )


def replicate_hot_keys(table: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Replicate each hot key's rows once per salt, to join with the output of ``salt_hot_keys``."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    return (
        _with_salt_counts(table, key, hot).withColumn(SLICE, all_salts).drop("_slices")
    )


def cluster_by(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Repartition and sort by key; keys flagged ``hot`` are spread over several partitions."""
    salted = _with_salt(rows, key, hot)
    clustered = salted.repartition(key, SLICE).sortWithinPartitions(key)
    return clustered.select(*rows.columns, (F.col("_slices") > 1).alias("hot"))
