"""Preparation stage: parse zipped exports and split the ratings into train and holdout sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.operators.catalog import parse_release_year, with_movie_details
from halfstar.operators.split import HOLDOUT_FRACTION, SEED, holdout_split
from halfstar.session import run_concurrently
from halfstar.sources import archives as zips
from halfstar.sources import lines as text
from halfstar.storage.versions import Version

LINE_ORDER = ("archive_id", "member", "line_no")
SPLITS = ("train", "holdout")


def prepare(
    archives: DataFrame, out: Version, seed: int = SEED, share: float = HOLDOUT_FRACTION
) -> None:
    """Write ``train``, ``holdout`` and a single ``catalog`` for all archives.

    Every holdout user and movie also appears in train. Invalid input does not fail the stage; it
    is quarantined in ``rejected_lines`` and ``unreadable_archives``.
    """
    blocks = zips.extract_text_blocks(archives)
    rating_lines = zips.extract_member_lines(
        blocks.filter(zips.is_member(zips.RATINGS_MEMBER))
    )
    movie_lines = zips.extract_member_lines(
        blocks.filter(zips.is_member(zips.MOVIES_MEMBER))
    )
    movies = parse_release_year(text.parse_movie_lines(movie_lines, LINE_ORDER))
    ratings, rejected_lines = text.split_valid_and_rejected_ratings(rating_lines)
    rejected_lines = rejected_lines.union(text.reject_movie_lines(movie_lines))
    split_ratings, catalog, *_ = run_concurrently(
        out.spark,
        [
            lambda: holdout_split(ratings, share, seed),
            lambda: out.write("catalog", movies),
            lambda: out.write("rejected_lines", rejected_lines),
            lambda: out.write(
                "unreadable_archives", zips.unreadable_archives(archives, blocks)
            ),
        ],
    )
    out.write_apart(
        with_movie_details(split_ratings.select(*RATING_COLUMNS, "split"), catalog),
        "split",
        SPLITS,
    )


def union_splits(version: Version) -> DataFrame:
    """Return the union of the stored train and holdout rows, labeled by a ``split`` column."""
    train, holdout = (
        version.read(split).withColumn("split", F.lit(split)) for split in SPLITS
    )
    return train.unionByName(holdout)
