"""Least-squares linear regression on aggregated points, with confidence bands."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import double, student_t_critical_value
from halfstar.storage.scratch import materialize_with_metrics


@dataclass(frozen=True)
class LinearFit:
    """The coefficients of a line fitted to ``n_points`` points."""

    n_points: int
    intercept: float
    slope: float

    def at(self, x: Column) -> Column:
        return x * self.slope + self.intercept


def _coefficients(x: str, y: str) -> dict[str, Column]:
    return {
        "n_points": F.regr_count(y, x),
        "intercept": F.coalesce(F.regr_intercept(y, x), F.regr_avgy(y, x), F.lit(0.0)),
        "slope": F.coalesce(F.regr_slope(y, x), F.lit(0.0)),
    }


def least_squares_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the ordinary least-squares fit of ``y`` on ``x``.

    If the slope is undefined, the line is constant at the mean of ``y``, or zero for empty input.
    """
    return points.agg(*(expr.alias(name) for name, expr in _coefficients(x, y).items()))


def fit_line(points: DataFrame, x: str, y: str) -> LinearFit:
    """Collect the result of ``least_squares_line`` as a ``LinearFit``."""
    return LinearFit(*least_squares_line(points, x, y).first())


def with_linear_trend(points: DataFrame, x: str, y: str) -> DataFrame:
    """Add the fitted value ``fit`` and its 95% confidence limits, ``fit_lo`` and ``fit_hi``.

    The fit is null with fewer than two points, and the limits with fewer than three.
    """
    points, stats = materialize_with_metrics(
        points,
        **_coefficients(x, y),
        x_mean=F.regr_avgx(y, x),
        sxx=F.regr_sxx(y, x),
        syy=F.regr_syy(y, x),
    )
    line = LinearFit(stats["n_points"], stats["intercept"], stats["slope"])
    fit = margin = double(None)
    if stats["sxx"]:
        fit = line.at(F.col(x))
    if stats["sxx"] and line.n_points > 2:
        dof = line.n_points - 2
        residual_se = math.sqrt(
            max(stats["syy"] - line.slope**2 * stats["sxx"], 0.0) / dof
        )
        leverage = (F.col(x) - stats["x_mean"]) ** 2 / stats["sxx"] + 1 / line.n_points
        margin = F.sqrt(leverage) * (residual_se * student_t_critical_value(dof))
    return points.withColumns(
        {"fit": fit, "fit_lo": fit - margin, "fit_hi": fit + margin}
    )
