"""Column expressions for parsing catalog titles and genre strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a space and a parenthesized release year at the very end of a title.
YEAR_SUFFIX_PATTERN = r" \(([0-9]*)\)\z"


def release_year(title: Column) -> Column:
    """Extract the year from a title's suffix; null if it is missing or overflows an ``int``."""
    return F.regexp_extract(title, YEAR_SUFFIX_PATTERN, 1).try_cast("int")


def without_year(title: Column) -> Column:
    """Strip the year suffix from a title."""
    return F.regexp_replace(title, YEAR_SUFFIX_PATTERN, "")


def split_genres(genres: Column) -> Column:
    """Split a ``|``-delimited genre string into distinct, non-empty names, without normalizing."""
    return F.array_distinct(F.array_remove(F.split(genres, r"\|"), ""))
