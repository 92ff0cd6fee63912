"""Corpus sharding, and resharding that minimizes data movement.

A shard is a list of Parquet files, and a document's size is its UTF-8 text length in bytes plus
one. Transfers are planned as a minimum-cost flow from the old shard sizes to the new capacities.
Most files fall within a single transfer and only need a metadata update. A file that spans several
transfers is split into *blocks* of documents and rewritten, without shuffling any text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.batches import sizes_to_offsets
from halfstar.llm.flow import min_cost_flow
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import shuffle_partitions
from halfstar.storage.scratch import materialize_with_metrics
from halfstar.storage.versions import Version

LANES_PER_PARTITION = 4
MIN_SPLIT_COPIES = 256
BLOCKS_PER_SIZE = 64
# A group may be split if it exceeds both this fraction of a shard and MIN_SPLIT_ROWS rows.
MAX_BLOCK_SHARE = 0.005
MIN_SPLIT_ROWS = 32
GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2


def document_size(text: str = "text") -> Column:
    """Return the number of bytes a document counts against a shard's capacity."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


class ShardFile(NamedTuple):
    shard: int
    uri: str
    rows: int
    size: int


def _read_shard_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read each document as a ``row`` struct, with its file ``uri`` and row ``index``."""
    docs = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    metadata = docs.metadataColumn("_metadata")
    location_cols = metadata["file_path"].alias("uri"), metadata["row_index"].alias(
        "index"
    )
    return docs.select(F.struct("*").alias("row"), *location_cols)


def _aggregate_sizes(rows: DataFrame, key: str) -> DataFrame:
    """Return the document count (``rows``) and total ``size`` per key."""
    size = F.sum(document_size("row.text"))
    return rows.groupBy(key).agg(F.count("*").alias("rows"), size.alias("size"))


def _is_oversized(max_size: float) -> Column:
    return (F.col("size") > max_size) & (F.col("rows") > MIN_SPLIT_ROWS)


def _write_shard_files(
    rows: DataFrame, output_dir: str, *sort_cols: Column | str
) -> list[ShardFile]:
    """Write the rows to a new subdirectory, partitioned by ``shard``, and return per-file stats."""
    path = f"{output_dir}/{uuid4().hex}"
    schema = rows.schema["row"].dataType
    docs = rows.sortWithinPartitions("shard", *sort_cols).select("row.*", "shard")
    docs.write.parquet(path, partitionBy="shard", compression="zstd")
    shard = F.regexp_extract("uri", r"shard=([0-9]+)/[^/]+\z", 1).cast("int")
    file_stats = _aggregate_sizes(
        _read_shard_files(rows.sparkSession, schema, [path]), "uri"
    )
    return sorted(ShardFile(*row) for row in file_stats.select(shard, "*").collect())


def _build_file_lookup(
    spark: SparkSession, columns: Sequence[str], rows: list[tuple]
) -> Lookup:
    """Build a lookup keyed by file ``uri`` from tuples of a URI and integer column values."""
    schema = pa.schema({"uri": pa.string(), **dict.fromkeys(columns, pa.int64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return Lookup(spark.createDataFrame(table), "uri", len(rows), table["uri"].nbytes)


@dataclass(frozen=True)
class ShardSet:
    """A set of ``count`` document shards with a common ``schema``, and its files in read order."""

    spark: SparkSession
    schema: StructType
    count: int
    files: list[ShardFile]

    def sizes(self) -> np.ndarray:
        sizes = np.zeros(self.count, dtype=np.int64)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read the documents with their ``shard`` and contiguous, zero-based ``slot`` within it."""
        file_offsets, row_counts = [], [0] * self.count
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        rows = self.scan([file.uri for file in self.files])
        with_offsets = join_lookups(
            rows, _build_file_lookup(self.spark, ("shard", "first"), file_offsets)
        )
        return with_offsets.selectExpr(
            "row.*", "int(shard) AS shard", "first + index AS slot"
        )

    def scan(self, uris: Sequence[str]) -> DataFrame:
        return _read_shard_files(self.spark, self.schema, list(map(unquote, uris)))

    def save(self, version: Version) -> None:
        """Store the layout in a version's metadata so that it is committed atomically."""
        version.notes.update(
            schema=self.schema.jsonValue(), count=self.count, files=self.files
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        schema = StructType.fromJson(version.notes["schema"])
        files = version.notes["files"]
        return cls(
            version.spark,
            schema,
            version.notes["count"],
            [ShardFile(*f) for f in files],
        )


def write_shards(docs: DataFrame, count: int, output_dir: str) -> ShardSet:
    """Write the initial shard layout, hash-partitioning documents by text.

    Identical texts go to the same shard, so sizes may be skewed until ``reshard`` rebalances them.
    They also go to the same file, unless they are both too numerous for one task and too large for
    balanced shards. Null texts are treated as empty; null ids and duplicate rows are preserved.
    Input columns named ``shard`` or ``slot`` are dropped.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("content"))
    num_buckets = LANES_PER_PARTITION * shuffle_partitions(spark)
    content_stats, totals = materialize_with_metrics(
        _aggregate_sizes(rows, "content"), rows=F.sum("rows"), size=F.sum("size")
    )
    rows_per_split = max(MIN_SPLIT_COPIES, (totals["rows"] or 0) // num_buckets)
    hot_keys = content_stats.filter(
        _is_oversized(MAX_BLOCK_SHARE * (totals["size"] or 0) / count)
    )
    split_counts = hot_keys.select(
        "content", F.ceil(F.col("rows") / rows_per_split).alias("parts")
    )
    with_splits = join_lookups(rows, Lookup.build(split_counts, "content"))
    salt = F.pmod(
        F.xxhash64("row.doc_id", F.spark_partition_id()), F.coalesce("parts", F.lit(1))
    )
    bucket = F.pmod(F.xxhash64("content", salt), F.lit(math.ceil(num_buckets / count)))
    partitioned = with_splits.withColumn(
        "shard", F.pmod("content", F.lit(count))
    ).repartition("shard", bucket)
    return ShardSet(
        spark,
        docs.schema,
        count,
        _write_shard_files(partitioned, output_dir, "content", "row.doc_id"),
    )


def _plan_file_splits(
    shards: ShardSet, flow: np.ndarray
) -> tuple[list[ShardFile], list[tuple]]:
    """Return the files that stay intact, and ``uri, shard, start, end`` byte ranges for the rest.

    Each source shard's transfers map to consecutive byte ranges across its files, starting with the
    data that stays in that shard.
    """
    intact_files, splits = [], []
    for shard, files in groupby(shards.files, key=lambda file: file.shard):
        targets = sorted(
            np.flatnonzero(flow[shard]).tolist(), key=lambda target: target != shard
        )
        bounds = sizes_to_offsets(flow[shard, targets])
        for file in files:
            file_bounds = bounds.clip(0, file.size).tolist()
            ranges = zip(targets, file_bounds, file_bounds[1:])
            file_splits = [
                (file.uri, target, start, end)
                for target, start, end in ranges
                if start < end
            ]
            if len(file_splits) == 1:
                intact_files.append(file._replace(shard=file_splits[0][1]))
            else:
                splits += file_splits
            bounds -= file.size
    return intact_files, splits


def _rewrite_split_files(
    shards: ShardSet, splits: list[tuple], max_block_size: float, output_dir: str
) -> list[ShardFile]:
    """Write each block of the split files to the shard whose byte range contains its midpoint.

    A block groups a file's documents by size bucket and hash bucket, so identical texts stay
    together. The longest documents sort first, so the ones that move are short and match the split
    boundaries closely. An oversized block is distributed by text hash instead. Only hot keys (texts
    whose duplicates alone are oversized) get their own block and are distributed row by row.
    """
    rows = shards.scan(sorted({split[0] for split in splits})).withColumn(
        "copies", F.xxhash64("row.text")
    )
    hot_keys = (
        _aggregate_sizes(rows, "copies")
        .filter(_is_oversized(max_block_size))
        .selectExpr("copies", "1 flood")
    )
    is_hot_key = F.isnotnull("flood")
    size = document_size("row.text")
    hash_bucket = F.when(is_hot_key, F.col("copies")).otherwise(
        F.pmod("copies", F.lit(BLOCKS_PER_SIZE))
    )
    block_key = F.struct(
        F.xxhash64("uri").alias("file"), -F.floor(F.log2(size)), hash_bucket
    )
    rows = join_lookups(rows, Lookup.build(hot_keys, "copies")).withColumn(
        "block", block_key
    )
    file_window = Window.partitionBy("block.file").orderBy("block")
    block_offset = F.sum("size").over(file_window) - F.col("size")
    blocks = _aggregate_sizes(rows, "block").withColumn("before", block_offset)
    relative_position = (
        F.when(is_hot_key, F.col("index") * GOLDEN_FRACTION % 1)
        .when(_is_oversized(max_block_size), F.col("copies") / 2.0**64 + 0.5)
        .otherwise(0.5)
    )
    position = F.col("before") + F.floor(relative_position * (F.col("size") - 1))
    ranges = _build_file_lookup(shards.spark, ("shard", "start", "end"), splits)
    candidates = join_lookups(rows, Lookup.build(blocks, "block"), ranges, how="inner")
    assigned = candidates.filter(
        (F.col("start") <= position) & (position < F.col("end"))
    )
    return _write_shard_files(assigned, output_dir, "uri", "index")


def reshard(
    shards: ShardSet,
    capacities: int | Sequence[int],
    output_dir: str,
    costs: np.ndarray | None = None,
) -> ShardSet:
    """Rebalance shards to new ``capacities`` in bytes or, given an int, to that many equal shards.

    ``costs`` is the integer cost per byte of moving data from each old shard (row) to each new
    shard (column). By default, staying in place is free and any move costs 1. Each shard meets its
    capacity to within half a block per split. Identical texts in one file stay together unless they
    alone would violate that bound.

    New files are written under ``output_dir``. Existing files are never modified, and those that
    were not split are reused. Every row ends up in exactly one shard, regardless of nulls, length
    or duplicates. Among plans of equal cost, the one that fills lower-numbered shards first is
    chosen. Empty shards have no files.
    """
    sizes = shards.sizes()
    if isinstance(capacities, int):
        capacities = [-(-int(sizes.sum()) // capacities)] * capacities
    if costs is None:
        costs = 1 - np.eye(shards.count, len(capacities), dtype=np.int8)
    files, splits = _plan_file_splits(shards, min_cost_flow(sizes, capacities, costs))
    if splits:
        files += _rewrite_split_files(
            shards, splits, MAX_BLOCK_SHARE * min(filter(None, capacities)), output_dir
        )
    files.sort(key=lambda file: file.shard)
    return ShardSet(shards.spark, shards.schema, len(capacities), files)
