"""Shuffle rows into buckets as compressed Arrow payloads ("packs").

Spark's row format uses eight bytes per field and compresses poorly. Ratings take about half the
space when each task batches its rows by target bucket and sends them in columnar format.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.functions.arrays import find_run_starts
from halfstar.operators import skew
from halfstar.operators.lookup import Lookup, join_lookups

ROWS_HELD = 1 << 19
ROWS_PER_BATCH = 1 << 16
# Each pack has header overhead. If there are so many buckets that packs fall below this size,
# a plain row shuffle is cheaper.
MIN_PACK_ROWS = 128
BUCKET = "_bucket"

Batches = Iterator[pa.RecordBatch]


def _serialize_arrow(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_arrow(pack: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(pack.as_py(), options=options).read_all()


def _rebatch(tables: Iterable[pa.Table], min_rows: int) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for table in tables:
        buffer.append(table)
        if (n_buffered := n_buffered + len(table)) >= min_rows:
            chunk = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            n_buffered = 0
            yield chunk
    if n_buffered:
        yield pa.concat_tables(buffer).combine_chunks()


def _pack_by_bucket(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Serialize rows into ``pack`` payloads by ``BUCKET``, matching Spark's bucket assignment."""

    def pack_batches(batches: Batches) -> Batches:
        for chunk in _rebatch(map(pa.table, batches), ROWS_HELD):
            bucket_ids, data = chunk[BUCKET].to_numpy(), chunk.drop_columns(BUCKET)
            order = bucket_ids.astype(np.min_scalar_type(buckets)).argsort(
                kind="stable"
            )
            starts = find_run_starts(bucket_ids[order])
            packs = [
                _serialize_arrow(data.take(indices))
                for indices in np.split(order, starts[1:])
            ]
            yield pa.record_batch({BUCKET: bucket_ids[order[starts]], "pack": packs})

    with_bucket_id = rows.withColumn(BUCKET, F.pmod(F.hash(*keys), F.lit(buckets)))
    return with_bucket_id.mapInArrow(pack_batches, f"{BUCKET} int, pack binary")


def _should_pack(buckets: int) -> bool:
    return buckets * MIN_PACK_ROWS <= ROWS_HELD


def repartition_into_buckets(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Hash-partition rows exactly as ``repartition`` would, ready to be written as buckets."""
    if not _should_pack(buckets):
        return rows.repartition(buckets, *keys)

    def unpack_batches(batches: Batches) -> Batches:
        tables = (
            _deserialize_arrow(pack) for batch in batches for pack in batch["pack"]
        )
        for chunk in _rebatch(tables, ROWS_PER_BATCH):
            yield from chunk.to_batches()

    shuffled = _pack_by_bucket(rows, keys, buckets).repartitionById(buckets, BUCKET)
    return shuffled.mapInArrow(unpack_batches, rows.schema)


def _left_join(rows: pa.Table, table: pa.Table, keys: list[str]) -> pa.Table:
    def index_keys(side: pa.Table, index_name: str) -> pa.Table:
        return side.select(keys).append_column(
            index_name, pa.array(np.arange(len(side)))
        )

    index_pairs = index_keys(rows, "_row").join(
        index_keys(table, "_match"), keys, use_threads=False
    )
    left = rows.take(index_pairs["_row"])
    right = table.drop_columns(keys).take(index_pairs["_match"])
    return pa.table(
        left.columns + right.columns, names=left.column_names + right.column_names
    )


def bucketed_lookup_join(rows: DataFrame, lookup: Lookup, buckets: int) -> DataFrame:
    """Left-join a lookup that is too large to broadcast, like ``join_lookups``.

    The join key must have the same type on both sides. Each task holds its bucket of the lookup
    in memory (the build side) and streams the rows against it (the probe side).
    """
    if not _should_pack(buckets):
        return join_lookups(rows, lookup)
    key = lookup.key
    join_keys = [lookup.key, skew.SLICE]
    hot_keys = skew.hot_keys(rows, key) if lookup.hot is None else lookup.hot
    build_df = skew.replicate_hot_keys(lookup.table, key, hot_keys)
    probe_df = skew.salt_hot_keys(rows, key, hot_keys)
    build_schema = to_arrow_schema(build_df.schema)

    def join_partition(batches: Batches) -> Batches:
        build_table = build_schema.empty_table()
        tagged_batches = (
            zip(batch["of_rows"].to_pylist(), batch["pack"]) for batch in batches
        )
        for is_probe, packs in groupby(
            (pair for pairs in tagged_batches for pair in pairs), itemgetter(0)
        ):
            tables = (_deserialize_arrow(pack) for _, pack in packs)
            if is_probe:
                for chunk in _rebatch(tables, max(ROWS_PER_BATCH, len(build_table))):
                    yield from _left_join(chunk, build_table, join_keys).to_batches()
            else:
                build_table = pa.concat_tables(tables).combine_chunks()

    build_packs, probe_packs = (
        _pack_by_bucket(side, join_keys, buckets).withColumn(
            "of_rows", F.lit(side is probe_df)
        )
        for side in (build_df, probe_df)
    )
    shuffled = (
        build_packs.union(probe_packs)
        .repartitionById(buckets, BUCKET)
        .sortWithinPartitions("of_rows")
    )
    columns = dict.fromkeys([*probe_df.columns, *build_df.columns])
    output_schema = probe_df.join(build_df, join_keys, "left").select(*columns).schema
    return shuffled.mapInArrow(join_partition, output_schema).drop(skew.SLICE)
