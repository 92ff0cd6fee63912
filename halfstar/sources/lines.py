"""The text export: ``user_id::item_id::rating::ts`` and ``item_id::title::genres`` lines.

There is no header and no quoting. The parsers take a table with a ``line`` column and keep
the other columns, which tell where the line came from.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import with_row_number
from halfstar.sources.ranges import (
    BYTE_ORDER_MARK,
    filter_files_by_magic_bytes,
    list_input_files,
    escape_glob_paths,
)
from halfstar.storage.scratch import materialize

SEPARATOR = "::"

# Validation patterns for the fields of a rating line. The rating pattern matches 0.5, 1, ..., 5 as
# text, so that an invalid high-precision decimal cannot be rounded to a valid rating.
ID_PATTERN = "[0-9]{1,18}"
RATING_FIELD_PATTERNS = {
    "user_id": ID_PATTERN,
    "item_id": ID_PATTERN,
    "rating": r"0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)",
    "ts": "[0-9]{1,10}",
}


def _matches_fields(text: Column, *field_patterns: str) -> Column:
    line_pattern = SEPARATOR.join(f" *+{pattern} *+" for pattern in field_patterns)
    return text.rlike(rf"\A{line_pattern}\z")


def is_rating_line(line: Column) -> Column:
    """Return whether a line has exactly four valid rating fields, ignoring surrounding spaces."""
    return _matches_fields(line, *RATING_FIELD_PATTERNS.values())


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )


def _prepend_bom(lines: DataFrame) -> DataFrame:
    """Prepend a BOM to each file's first line, materializing first to keep positions stable."""
    lines = materialize(lines)
    first_positions = lines.groupBy("file_name").agg(F.min("place").alias("first"))
    prefix = F.when(F.col("place") == F.col("first"), BYTE_ORDER_MARK).otherwise("")
    joined_df = join_lookups(lines, Lookup.build(first_positions, "file_name"))
    return joined_df.withColumn("line", F.concat(prefix, "line")).drop("first")


def _read_positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, line, place`` rows, restoring the BOMs that Spark's reader strips.

    This way a line reads the same whether or not it is first in its file, on any storage backend.
    Only files that start with a BOM are materialized; all others are read in place.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    all_uris = list_input_files(text_df)
    bom_uris = filter_files_by_magic_bytes(spark, all_uris, BYTE_ORDER_MARK.encode())
    if not bom_uris:
        return _with_line_positions(text_df)
    plain_df, bom_stripped_df = (
        _with_line_positions(
            spark.read.text(escape_glob_paths(uris), recursiveFileLookup=True)
        )
        for uris in (set(all_uris).difference(bom_uris), bom_uris)
    )
    return plain_df.union(_prepend_bom(bom_stripped_df))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under a path as ``file_name`` and ``line`` rows."""
    return _read_positioned_lines(spark, path).drop("place")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, with a sequential ``line_id`` ordered by file name and position."""
    return with_row_number(
        _read_positioned_lines(spark, path), ["file_name", "place"], "line_id"
    ).drop("place")


def _rating_fields() -> dict[str, Column]:
    def get_field(position: int) -> Column:
        return F.substring_index(
            F.substring_index("line", SEPARATOR, position), SEPARATOR, -1
        )

    return {
        "user_id": get_field(1).try_cast("bigint"),
        "item_id": get_field(2).try_cast("bigint"),
        "rating": get_field(3).try_cast("double"),
        "ts": get_field(4).try_cast("bigint"),
    }


def _rejection_reason(line: Column) -> Column:
    fields = F.split(line, SEPARATOR)
    reason = F.when(F.trim(line) == "", "blank")
    reason = reason.when(F.size(fields) != len(RATING_FIELD_PATTERNS), "field_count")
    for position, (name, pattern) in enumerate(RATING_FIELD_PATTERNS.items()):
        reason = reason.when(~_matches_fields(F.get(fields, position), pattern), name)
    return reason


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse the valid lines, replacing ``line`` with the four typed rating columns."""
    return (
        lines.filter(is_rating_line(F.col("line")))
        .withColumns(_rating_fields())
        .drop("line")
    )


def reject_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with the first applicable rejection ``reason``.

    The reason is ``blank``, ``field_count`` or the name of the first field that fails validation.
    """
    line = F.col("line")
    return lines.filter(~is_rating_line(line)).withColumn(
        "reason", _rejection_reason(line)
    )


def split_valid_and_rejected_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the four parsed rating columns and the ``reject_rating_lines`` output in one pass."""
    fields = _rating_fields()
    reject_struct = F.struct("*", _rejection_reason(F.col("line")).alias("reason"))
    reject_col = F.when(~is_rating_line(F.col("line")), reject_struct).alias("reject")
    parsed_df = materialize(
        lines.select(*(fields[name].alias(name) for name in fields), reject_col)
    )
    is_valid = F.isnull("reject.reason")
    return parsed_df.filter(is_valid).drop("reject"), parsed_df.filter(
        ~is_valid
    ).select("reject.*")


def _is_movie_line(line: Column) -> Column:
    return _matches_fields(F.substring_index(line, SEPARATOR, 1), ID_PATTERN)


def parse_movie_lines(
    lines: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse the latest line for each movie by the ``order_by`` columns, which are retained.

    Lines are split on their first two separators; missing fields default to empty strings.
    """
    line = F.col("line")
    latest_df = (
        lines.filter(_is_movie_line(line))
        .groupBy(
            F.substring_index(line, SEPARATOR, 1).try_cast("bigint").alias("item_id")
        )
        .agg(F.max(F.struct(*order_by, "line")).alias("latest"))
        .select("item_id", "latest.*")
    )
    fields = F.split(line, SEPARATOR, 3)
    title, genres = (
        F.coalesce(F.get(fields, position), F.lit("")) for position in (1, 2)
    )
    return latest_df.select(
        "item_id", title.alias("title"), genres.alias("genres"), *order_by
    )


def reject_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the catalog lines without a valid ID, with ``reason`` ``blank`` or ``item_id``."""
    line = F.col("line")
    reason = F.when(F.trim(line) == "", "blank").otherwise("item_id")
    return lines.filter(~_is_movie_line(line)).withColumn("reason", reason)
