"""Validation and clamping for the rating scale: 0.5 to 5 stars, in half-star steps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def on_scale(rating: Column) -> Column:
    """Check whether a rating is one of 0.5, 1, ..., 5. Returns false for NaN and null for null."""
    half_stars = rating * 2
    return rating.between(MIN_RATING, MAX_RATING) & (F.rint(half_stars) == half_stars)


def is_valid_rating() -> Column:
    """Check that ``user_id``, ``item_id`` and ``ts`` are not null and ``rating`` is on the scale."""
    has_required_fields = (
        F.isnotnull("user_id") & F.isnotnull("item_id") & F.isnotnull("ts")
    )
    return has_required_fields & on_scale(F.col("rating"))


def clamp(value: Column) -> Column:
    """Clamp a value to the rating range. Unlike ``greatest`` and ``least``, preserves nulls."""
    return (
        F.when(value < MIN_RATING, MIN_RATING)
        .when(value > MAX_RATING, MAX_RATING)
        .otherwise(value)
    )
