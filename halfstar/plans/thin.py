"""Thinning stage: extract the k-core of the history, which is dense enough to factorize."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.operators.core import compute_k_core
from halfstar.storage.versions import Version

PARTS = ("core", "set_aside")


def thin(ratings: DataFrame, out: Version) -> None:
    """Write the ``core`` and ``set_aside`` rows, with k-core membership flags for user and movie."""
    flagged_ratings = compute_k_core(ratings).mark(ratings.select(*RATING_COLUMNS))
    part = F.when(F.col("user_in_core") & F.col("item_in_core"), PARTS[0]).otherwise(
        PARTS[1]
    )
    out.write_apart(flagged_ratings.withColumn("part", part), "part", PARTS)


def union_parts(version: Version) -> DataFrame:
    """Return the union of the stored ``core`` and ``set_aside`` rows."""
    return DataFrame.union(*map(version.read, PARTS))
