"""Helpers for checkpointed streaming queries that can be stopped and restarted at any time."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.session import defaults, is_local
from halfstar.storage.versions import (
    Version,
    find_latest_version,
    new_version,
    version_name,
)

Sink = Callable[[DataFrame, int], None]

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Event ids are never evicted, so the deduplication state outgrows the default on-heap state store.
ROCKSDB_STATE_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query, storing its offsets and state in ``checkpoint_location``.

    With a ``trigger_interval`` (such as "1 minute") the query keeps running. Without one, it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = dict(ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and Spark never coalesces these partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, defaults(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
            .start()
        )


def make_idempotent_sink(
    location: str, write_batch: Callable[[DataFrame, Version | None, Version], object]
) -> Sink:
    """Return a ``foreachBatch`` sink that commits one version per micro-batch, even on replay.

    ``write_batch`` receives the micro-batch, the previous committed version (or ``None``) and the
    new version to write to.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        previous = find_latest_version(batch_df.sparkSession, location)
        if previous is not None and previous.notes["batch_id"] == batch_id:
            # Already committed, but the state store only advances if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.persist()
        try:
            with new_version(
                batch_df.sparkSession, location, batch_id=batch_id
            ) as version:
                previously_abandoned = previous.notes["abandoned"] if previous else []
                newly_abandoned = range(
                    previous.number + 1 if previous else 1, version.number
                )
                version.notes["abandoned"] = [*previously_abandoned, *newly_abandoned]
                write_batch(batch_df, previous, version)
        finally:
            batch_df.unpersist()

    return sink


def read_committed_batches(
    spark: SparkSession, location: str, table: str, schema: str
) -> DataFrame:
    """Read a table across all batches committed by ``make_idempotent_sink``, in a single scan.

    Only the latest manifest is read, since it lists every version abandoned by a failed attempt.
    """
    latest = find_latest_version(spark, location)
    committed_numbers = (
        set(range(1, latest.number + 1)) - set(latest.notes["abandoned"])
        if latest
        else ()
    )
    paths = (
        f"{location}/{version_name(number)}/{table}" for number in committed_numbers
    )
    return spark.read.schema(schema).parquet(*paths)
