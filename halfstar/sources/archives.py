"""Read the text export's zip archives, as ``archive_id``, ``file_name`` and ``zip_bytes`` rows.

A zip member is not splittable, so a single task has to decompress it. That task does as little as
possible: Python chunks the text into line-aligned blocks, which are repartitioned before they are
split and parsed. This keeps one very large archive from becoming a straggler.

Large zip files are never loaded into memory whole. Spark reads them as byte ranges, the central
directory identifies the ranges of the required members, and those ranges are streamed through the
same decoder that handles small files.
"""

import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import with_row_number
from halfstar.sources.lines import is_rating_line
from halfstar.sources.ranges import (
    Batches,
    FileWindow,
    OutsideWindowError,
    read_byte_ranges,
    list_input_files,
    map_windows,
)
from halfstar.sources.tables import SCHEMAS
from halfstar.storage.scratch import materialize_with_metrics

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

# Maximum size of a zip file that a task loads into memory.
MAX_HELD_BYTES = 1 << 26
# For larger files, the central directory is first searched for in the last TAIL_BYTES, and each
# task decompresses the members that start within one PART_BYTES-sized part.
TAIL_BYTES = 1 << 20
PART_BYTES = 1 << 25
BLOCK_CHARACTERS = 1 << 18
BATCH_CHARACTERS = 1 << 22
BLOCK_FIELDS = "archive_id bigint, member string, first_line bigint, text string"
BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
    }
)

# Exceptions the standard library raises for truncated, corrupt, encrypted or non-zip files. It
# never accesses storage directly: a storage outage fails Spark's own read, which is then retried.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.zip"
    )
    uris = list_input_files(raw_df)
    if not uris:
        raise FileNotFoundError(f"no .zip file at {path}")
    listing_df = spark.createDataFrame(pa.table({"file_name": uris}))
    file_path = F.col("_metadata.file_path")
    is_small = F.col("length") <= MAX_HELD_BYTES
    metadata_cols = file_path.alias("file_name"), F.col("modificationTime").alias(
        "written"
    )
    small_df = raw_df.filter(is_small).select(
        *metadata_cols, F.col("content").alias("zip_bytes")
    )
    large_df = raw_df.filter(~is_small).select(
        *metadata_cols, file_path.alias("uri"), "length"
    )
    files = small_df.unionByName(large_df, allowMissingColumns=True)
    # The reader skips empty files. Add them back: they are failed downloads and must be reported.
    return files.unionByName(
        listing_df.join(files, "file_name", "left_anti"), allowMissingColumns=True
    )


def read_archives(
    spark: SparkSession, path: str, archive_format: str = "zip"
) -> DataFrame:
    """Read the zip files under a path, or a table of zip files if the format is ``parquet``.

    Files are numbered by modification time. Large files have ``uri`` and ``length`` instead of
    ``zip_bytes`` and are read as byte ranges, so there is no file size limit.
    """
    if archive_format == "parquet":
        return spark.read.schema(SCHEMAS["rating_archives"]).parquet(path)
    files = _read_zip_files(spark, path)
    sort_cols = ["written", "file_name"]
    ids_df = with_row_number(files.select(*sort_cols), sort_cols, "archive_id").drop(
        "written"
    )
    numbered_df = join_lookups(files, Lookup.measure(ids_df, "file_name"))
    return numbered_df.select("archive_id", "file_name", "zip_bytes", "uri", "length")


def _list_export_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the rating and catalog members, sorted by header offset."""
    member_names = (RATINGS_MEMBER, MOVIES_MEMBER)
    members = [
        info
        for info in archive.infolist()
        if info.filename.rpartition("/")[2] in member_names
    ]
    offsets = {
        info.header_offset
        for info in members
        if 0 <= info.header_offset < archive.start_dir
    }
    if len(offsets) < len(members):
        raise zipfile.BadZipFile("members lie on top of each other or outside the file")
    return sorted(members, key=lambda info: info.header_offset)


def _iter_member_blocks(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo
) -> Iterator[dict]:
    first_line = 1
    with io.TextIOWrapper(archive.open(info), "utf-8", errors="replace") as member:
        while text := member.read(BLOCK_CHARACTERS) + member.readline():
            text = text.removesuffix("\n")
            yield {"member": info.filename, "first_line": first_line, "text": text}
            first_line += text.count("\n") + 1
    if first_line == 1:
        yield {"member": info.filename}


def _iter_archive_blocks(
    archive_id: int, source: BinaryIO, first: int = 0, last: float = math.inf
) -> Iterator[dict]:
    """Yield blocks of members starting in ``[first, last]``, ending with an ID-only row on error."""
    try:
        archive = zipfile.ZipFile(source)
        for info in _list_export_members(archive):
            if first <= info.header_offset <= last:
                for block in _iter_member_blocks(archive, info):
                    yield {"archive_id": archive_id, **block}
    except DAMAGE:
        yield {"archive_id": archive_id}


def _to_record_batches(blocks: Iterable[dict]) -> Batches:
    rows, num_chars = [], 0
    for block in blocks:
        rows.append(block)
        num_chars += len(block.get("text", ""))
        if num_chars >= BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
            rows, num_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def _decompress_in_memory(batches: Batches) -> Batches:
    return _to_record_batches(
        block
        for batch in batches
        for archive_id, content in zip(*batch.columns)
        for block in _iter_archive_blocks(
            archive_id.as_py(), io.BytesIO(content.as_py() or b"")
        )
    )


def _decompress_part(part: dict, source: FileWindow) -> Batches:
    return _to_record_batches(
        _iter_archive_blocks(part["archive_id"], source, part["start"], part["last"])
    )


def _plan_part_windows(window: dict, source: FileWindow) -> Batches:
    """Yield one window per part of a zip file, or extend ``tail`` to cover the central directory.

    A part spans from its first member's offset (``start``) past the end of the member at offset
    ``last``. A corrupt central directory yields an empty part, so the error recurs when that part
    is decompressed.
    """
    try:
        archive = zipfile.ZipFile(source)
        members, parts = _list_export_members(archive), []
    except OutsideWindowError as error:
        members, parts = [], [window | {"tail": error.args[0]}]
    except DAMAGE:
        members, parts = [], [window | {"last": 0}]
    for _, part_members in groupby(
        members, key=lambda info: info.header_offset // PART_BYTES
    ):
        part_members = list(part_members)
        # A local file header is 30 bytes plus two variable-length fields of up to 64 KB each.
        end = (
            max(info.header_offset + info.compress_size for info in part_members)
            + 30
            + (1 << 17)
        )
        bounds = {
            "start": part_members[0].header_offset,
            "last": part_members[-1].header_offset,
        }
        parts.append(window | bounds | {"end": min(end, window["length"])})
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _decompress_large_archives(files: pa.Table, spark: SparkSession) -> DataFrame:
    """Return the text blocks of zip files specified by ``archive_id``, ``uri`` and ``length``."""
    ranges = read_byte_ranges(
        spark, dict(zip(files["uri"].to_pylist(), files["length"].to_pylist()))
    )
    windows = spark.createDataFrame(files).withColumn(
        "tail", F.col("length") - TAIL_BYTES
    )
    reset_exprs = [*windows.columns, "0L AS start", "-1L AS last", "0L AS end"]
    while True:
        windows = windows.selectExpr(reset_exprs).distinct()
        windows, metrics = materialize_with_metrics(
            map_windows(
                ranges, windows, _plan_part_windows, windows.schema.simpleString()
            ),
            cut_off=F.count_if(F.col("last") < 0),
        )
        if not metrics["cut_off"]:
            return map_windows(ranges, windows, _decompress_part, BLOCK_FIELDS)


def _decompress_archives(archives: DataFrame) -> DataFrame:
    if "uri" not in archives.columns:
        return archives.select("archive_id", "zip_bytes").mapInArrow(
            _decompress_in_memory, BLOCK_FIELDS
        )
    blocks = _decompress_archives(archives.filter(F.isnull("uri")).drop("uri"))
    large_files = (
        archives.filter(F.isnotnull("uri"))
        .select("archive_id", "uri", "length")
        .toArrow()
    )
    return (
        blocks.union(_decompress_large_archives(large_files, archives.sparkSession))
        if len(large_files)
        else blocks
    )


def extract_text_blocks(archives: DataFrame) -> DataFrame:
    """Extract the text of all rating and catalog members as line-aligned blocks.

    An empty member produces one row with null ``text``. An unreadable archive (null, truncated,
    not a zip file, or with a corrupt rating or catalog member) produces a single row with null
    ``member``. Corruption may only be detected at the end of a member, so the blocks are
    materialized first and those from unreadable archives are then filtered out.
    """
    blocks, metrics = materialize_with_metrics(
        _decompress_archives(archives).repartition(
            "archive_id", "member", "first_line"
        ),
        failures=F.count_if(F.isnull("member")),
    )
    if not metrics["failures"]:
        return blocks
    failed_df = blocks.filter(F.isnull("member"))
    failed_ids = Lookup(
        failed_df.select("archive_id"), "archive_id", metrics["failures"]
    )
    valid_df = join_lookups(
        blocks.filter(F.isnotnull("member")), failed_ids, how="left_anti"
    )
    return valid_df.union(failed_df.distinct())


def is_member(name: str) -> Column:
    """Return whether the base name of ``member`` equals ``name``."""
    return F.substring_index("member", "/", -1) == name


def extract_member_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into rows of ``archive_id``, ``member``, 1-based ``line_no`` and ``line``."""
    lines = blocks.select(
        "*", F.posexplode(F.split("text", "\n")).alias("offset", "line")
    )
    line_no = F.col("first_line") + F.col("offset")
    return lines.select("archive_id", "member", line_no.alias("line_no"), "line")


def unreadable_archives(archives: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``archive_id`` and ``file_name`` of the archives that must be downloaded again."""
    failed_df = blocks.filter(F.isnull("member"))
    return archives.select("archive_id", "file_name").join(
        failed_df, "archive_id", "left_semi"
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's ``status`` (unreadable, incomplete or ok) and line counts."""
    is_ratings = is_member(RATINGS_MEMBER)
    is_movies = is_member(MOVIES_MEMBER)
    lines = F.split("text", "\n")
    counts = {
        "n_rating_lines": F.when(is_ratings, F.array_size(lines)),
        "n_movie_lines": F.when(is_movies, F.array_size(lines)),
        "n_accepted": F.when(is_ratings, F.array_size(F.filter(lines, is_rating_line))),
    }
    stats_df = (
        extract_text_blocks(archives)
        .groupBy("archive_id")
        .agg(
            F.bool_or(F.isnull("member")).alias("unreadable"),
            (F.bool_or(is_ratings) & F.bool_or(is_movies)).alias("complete"),
            *(F.sum(count).alias(name) for name, count in counts.items()),
        )
    )
    status = F.when(F.col("unreadable"), "unreadable").when(F.col("complete"), "ok")
    return (
        archives.select("archive_id", "file_name")
        .join(stats_df, "archive_id", "left")
        .select(
            "archive_id",
            "file_name",
            status.otherwise("incomplete").alias("status"),
            *counts,
        )
        .fillna(0, list(counts))
    )
