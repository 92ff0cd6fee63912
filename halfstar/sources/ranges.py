"""Read raw bytes from files of any size, on any storage that Spark's built-in readers support.

Spark's binary reader loads each file into memory whole. Its text reader splits a file across tasks
and, given an explicit separator, preserves every byte between separators (a "run"). Joining the
runs with the separator therefore reconstructs the file.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.files import make_header_reader
from halfstar.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]

BYTE_ORDER_MARK = "\ufeff"
CONCURRENT_REQUESTS = 32
RANGE_BYTES = 1 << 15
# Maximum run of bytes without a separator that a task buffers. Compressed data contains each
# separator every few hundred bytes, plain text has line endings, and the unwritten part of a
# download is zero-filled.
MAX_RUN_BYTES = 1 << 26
SEPARATORS = (b"\n", b"\r", b"\0")


def _normalize_uri(uri: str) -> str:
    """Convert a hostless URI from listing form (``file:///a``) to row form (``file:/a``)."""
    return uri.replace(":///", ":/", 1)


def list_input_files(table: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, including empty files."""
    return list(map(_normalize_uri, table.inputFiles()))


def escape_glob_paths(uris: Iterable[str]) -> list[str]:
    """Decode URIs and escape glob characters so that Spark's readers match exactly these files."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(uris)]


def filter_files_by_magic_bytes(
    spark: SparkSession, uris: Sequence[str], prefix: bytes
) -> list[str]:
    """Return the URIs of the files whose decompressed content starts with ``prefix``.

    Spark has no reader that stops after a file's first bytes. As with file listing, the driver
    instead makes one small request per file, concurrently.
    """
    read_header = make_header_reader(spark.sparkContext, len(prefix))
    with ThreadPoolExecutor(CONCURRENT_REQUESTS) as pool:
        headers = pool.map(read_header, map(unquote, uris))
        return [uri for uri, header in zip(uris, headers) if header == prefix]


def _reassemble_byte_ranges(separator: bytes, batches: Batches) -> Batches:
    """Rejoin each split's runs with the separator and yield ranges with split-relative offsets."""
    current_split, offset = None, 0
    for batch in batches:
        split_changed = np.diff(batch["split"].flatten()).any(axis=0)
        first_indices = [0, *(np.flatnonzero(split_changed) + 1)]
        splits = batch["split"].take(first_indices).to_pylist()
        runs = pa.ListArray.from_arrays([*first_indices, len(batch)], batch["run"])
        for split, joined in zip(splits, pc.binary_join(runs, separator)):
            content, offset = joined.as_py() + separator, (
                offset if split == current_split else 0
            )
            starts = range(0, len(content), RANGE_BYTES)
            yield pa.record_batch(
                {
                    "split": [split] * len(starts),
                    "offset": [offset + start for start in starts],
                    "size": [
                        min(RANGE_BYTES, len(content) - start) for start in starts
                    ],
                    "content": [
                        content[start : start + RANGE_BYTES] for start in starts
                    ],
                }
            )
            current_split, offset = split, offset + len(content)


def _read_ranges_by_separator(
    spark: SparkSession, lengths: Mapping[str, int], separator: bytes, max_run: int
) -> tuple[DataFrame, list[str]]:
    """Return the byte ranges and URIs of the files that have no run longer than ``max_run``."""
    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", max_run
    )
    runs = reader.text(
        escape_glob_paths(lengths), lineSep=separator.decode(), recursiveFileLookup=True
    )
    file_hash = F.xxhash64("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    split = F.struct(file_hash.alias("file"), split_start.alias("start")).alias("split")
    ranges = materialize(
        runs.select(split, F.col("value").cast("binary").alias("run")).mapInArrow(
            partial(_reassemble_byte_ranges, separator),
            "split struct<file bigint, start bigint>, offset bigint, size bigint, content binary",
        )
    )
    files = spark.createDataFrame(
        pa.table({"uri": list(lengths), "length": [*lengths.values()]})
    )
    by_file = Window.partitionBy("uri")
    bom = BYTE_ORDER_MARK.encode()
    # The reader drops a leading BOM and oversized runs; the last run may lack a separator.
    splits = Lookup.build(
        ranges.groupBy("split")
        .agg(F.sum("size").alias("size"))
        .join(files, F.col("split.file") == F.xxhash64("uri"))
        .withColumn("lost", F.col("length") - F.sum("size").over(by_file))
        .withColumn(
            "before", F.sum("size").over(by_file.orderBy("split")) - F.col("size")
        )
        .filter(F.col("lost") <= len(bom))
        .select(
            "split", "uri", "length", "before", (F.col("lost") > 0).alias("marked")
        ),
        "split",
    )
    raw_offset = F.col("before") + F.col("offset")
    has_bom = F.col("marked")
    offset = raw_offset + F.when(has_bom & (raw_offset > 0), len(bom)).otherwise(0)
    content = F.concat(
        F.when(has_bom & (raw_offset == 0), bom).otherwise(b""), "content"
    )
    max_size = F.least(F.col("length") - offset, F.lit(RANGE_BYTES + len(bom))).cast(
        "int"
    )
    restored_df = join_lookups(ranges, splits, how="inner").select(
        "uri",
        offset.alias("offset"),
        F.substring(content, 1, max_size).alias("content"),
    )
    return (
        restored_df,
        splits.table.select("uri").distinct().toArrow()["uri"].to_pylist(),
    )


def read_byte_ranges(spark: SparkSession, lengths: Mapping[str, int]) -> DataFrame:
    """Read files, given by URI and length, as ``uri, offset, content`` rows of a few kilobytes.

    Splits are read in parallel and materialized to scratch space. A file with an oversized run is
    retried with the next separator, and finally with no limit on run length.
    """
    range_dfs, pending = [], dict(lengths)
    for separator, max_run in [
        *((sep, MAX_RUN_BYTES) for sep in SEPARATORS),
        (b"\n", 2**31 - 1),
    ]:
        ranges, completed_uris = _read_ranges_by_separator(
            spark, pending, separator, max_run
        )
        range_dfs.append(ranges)
        for uri in completed_uris:
            del pending[uri]
        if not pending:
            return reduce(DataFrame.union, range_dfs)
    raise OSError(f"{next(iter(pending))} became shorter while it was read")


class OutsideWindowError(ValueError):
    """Raised on a read at an offset that a ``FileWindow`` does not cover or has streamed past."""


class FileWindow(io.RawIOBase):
    """A partial view of a file that buffers the tail and streams one earlier segment forward-only.

    ``ranges`` yields ``(offset, content)`` pairs, first for the tail and then for the segment.
    """

    def __init__(self, length: int, ranges: Iterator[tuple[int, bytes]]) -> None:
        tail = bytearray()
        for offset, content in ranges:
            tail += content
            if offset + len(content) == length:
                break
        self._length = length
        self._position = 0
        self._ranges = ranges
        self._tail = (length - len(tail), bytes(tail))
        self._current = (0, b"")

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base = (0, self._position, self._length)[whence]
        self._position = max(base + offset, 0) if whence else offset
        return self._position

    def read(self, size: int = -1) -> bytes:
        end = self._length if size < 0 else min(self._length, self._position + size)
        chunks = []
        while self._position < end:
            offset, content = self._range_at(self._position)
            chunks.append(content[self._position - offset : end - offset])
            self._position += len(chunks[-1])
        return b"".join(chunks)

    def _range_at(self, position: int) -> tuple[int, bytes]:
        if position >= self._tail[0]:
            return self._tail
        while self._current[0] + len(self._current[1]) <= position:
            self._current = next(self._ranges, self._tail)
        if position < self._current[0]:
            raise OutsideWindowError(position)
        return self._current


def map_windows(
    ranges: DataFrame,
    windows: DataFrame,
    func: Callable[[dict, FileWindow], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row of ``windows`` and its ``FileWindow`` over ``ranges``.

    ``ranges`` is the output of ``read_byte_ranges``. Each window has a file's ``uri`` and
    ``length``, the ``tail`` offset, the ``start`` and ``end`` of its segment, and optionally more
    integer columns. Only the ranges that overlap the tail or the segment are shuffled.
    """

    def process_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for window, window_rows in groupby(rows, key=lambda row: row["window"]):
            window_ranges = ((row["offset"], row["content"]) for row in window_rows)
            yield from func(window, FileWindow(window["length"], window_ranges))

    offset = F.col("offset")
    size = F.octet_length("content")
    in_tail = offset + size > F.col("tail")
    in_segment = (offset + size > F.col("start")) & (offset < F.col("end"))
    return (
        join_lookups(ranges, Lookup.build(windows, "uri"), how="inner")
        .filter((size > 0) & (in_tail | in_segment))
        .select(
            F.struct(windows.columns).alias("window"),
            in_tail.alias("held"),
            offset,
            "content",
        )
        .repartition("window")
        .sortWithinPartitions("window", F.desc("held"), "offset")
        .mapInArrow(process_partition, schema)
    )
