"""Means, standard errors and loss functions.

Means and standard errors of ratings are derived from a count, a sum and a sum of squares. Half-star
values sum exactly in floating point, so these partial aggregates can be merged in any order, across
partitions, groups or micro-batches, with bit-identical results.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_COLUMNS = ("n", "rating_sum", "square_sum")


def rating_moments() -> list[Column]:
    """Return aggregate expressions that compute ``MOMENT_COLUMNS`` from rating rows."""
    rating = F.col("rating")
    return [
        F.count("*").alias("n"),
        F.sum(rating).alias("rating_sum"),
        F.sum(rating * rating).alias("square_sum"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def mean_rating() -> Column:
    """Compute the mean rating from ``MOMENT_COLUMNS``."""
    return F.col("rating_sum") / F.col("n")


def rating_summary_columns() -> list[Column]:
    """Derive ``n``, ``avg_rating`` and ``se`` from ``MOMENT_COLUMNS``; ``se`` is null if n is 1."""
    n = F.col("n").cast("double")
    total = F.col("rating_sum")
    variance_numerator = F.greatest(n * F.col("square_sum") - total * total, F.lit(0.0))
    se = F.sqrt(F.try_divide(variance_numerator, n * n * (n - 1)))
    return [F.col("n"), mean_rating().alias("avg_rating"), se.alias("se")]


def shrunk_mean(value: Column, regularization: float) -> Column:
    """Aggregate to a mean shrunk toward zero, as if ``regularization`` zeros were in the group."""
    return F.sum(value) / (F.count("*") + float(regularization))


def rmse(error: Column) -> Column:
    """Aggregate to the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def double(value: float | None) -> Column:
    """Return a ``double`` literal. Accepts ``None``, which statistics return for empty input."""
    return F.lit(value).cast("double")


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to a simple fraction, so that 0.07 of 100 rows is exactly 7."""
    return Fraction(value).limit_denominator(1_000_000)


def student_t_critical_value(dof: float, confidence: float = 0.95) -> float:
    """Return the two-sided critical value of Student's t-distribution for ``dof >= 1``.

    With ``t = sqrt(dof) * tan(angle)`` the density is proportional to ``cos(angle) ** (dof - 1)``.
    Its integral is concave, so Newton's method converges monotonically from zero.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)
    total_mass = (
        math.sqrt(math.pi)
        / 2
        * math.exp(math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2))
    )
    angle = 0.0
    for _ in range(30):
        integral = angle / 2 * weights @ np.cos(angle / 2 * (nodes + 1)) ** (dof - 1)
        angle += (confidence * total_mass - integral) / math.cos(angle) ** (dof - 1)
    return math.sqrt(dof) * math.tan(angle)
