"""Local linear smoothing with tricube weights (LOESS of degree 1; Cleveland, 1979).

Spark first aggregates the observations to one point per position. Each task then evaluates a block
of positions, and receives only the blocks of points that its windows can overlap.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import double, to_exact_fraction, student_t_critical_value
from halfstar.functions.vectors import map_vector_batches
from halfstar.operators.ranking import with_row_number
from halfstar.storage.scratch import materialize_with_metrics

TREND_SPAN = 0.2
POSITIONS_PER_TASK = 1024
CELLS_PER_STEP = 1 << 16


def _neighbour_count(span: float, observations: int) -> int:
    return max(1, math.floor(to_exact_fraction(span) * observations))


@dataclass(frozen=True)
class Series:
    """Sorted distinct positions ``x``, each with ``count`` observations whose mean is ``y``."""

    x: np.ndarray
    y: np.ndarray
    count: np.ndarray

    @classmethod
    def of_weeks(cls, weekly_df: DataFrame, y: str) -> Self:
        """Fetch one value per ``week``. All ten-digit epoch seconds together make 16,536 weeks."""
        table = (
            weekly_df.select(F.col("week").cast("double"), y).toArrow().sort_by("week")
        )
        return cls(
            *(column.to_numpy() for column in table.columns), np.ones(len(table))
        )

    def smooth(self, positions: np.ndarray, span: float) -> np.ndarray:
        """Return one row per position: the fit, its sum of squared coefficients, and its leverage.

        Each fit uses the nearest ``span`` fraction of the observations. Positions outside the
        series' range are clamped to it.
        """
        return self.smooth_over(
            positions, _neighbour_count(span, int(self.count.sum()))
        )

    def smooth_over(self, positions: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Like ``smooth``, but each fit uses the nearest ``n_neighbours`` observations."""
        clamped = np.clip(positions, self.x[0], self.x[-1])
        windows = np.column_stack([clamped, self._bandwidths(clamped, n_neighbours)])
        n_batches = min(
            len(clamped), math.ceil(len(clamped) * len(self.x) / CELLS_PER_STEP)
        )
        return np.vstack(
            [self._smooth(*batch.T) for batch in np.array_split(windows, n_batches)]
        )

    def _smooth(self, positions: np.ndarray, bandwidths: np.ndarray) -> np.ndarray:
        first = self.x.searchsorted(np.min(positions - bandwidths))
        last = self.x.searchsorted(np.max(positions + bandwidths))
        window = slice(max(first - 1, 0), last + 1)
        local = Series(self.x[window], self.y[window], self.count[window])
        offset = local.x - positions[:, None]
        coefficients = local._coefficients(offset, bandwidths[:, None])
        fit = coefficients @ (local.count * local.y)
        leverage = np.sum(coefficients, axis=1, where=offset == 0)
        return np.column_stack([fit, coefficients**2 @ local.count, leverage])

    def _bandwidths(self, positions: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the smallest radius around each position that covers ``n_neighbours`` observations.

        Nearest neighbours are contiguous, so take the best-centred window that holds enough.
        """
        cum_counts = np.cumsum(self.count)
        end_indices = np.searchsorted(
            cum_counts, cum_counts - self.count + n_neighbours
        )
        ends = self.x[end_indices[end_indices < len(cum_counts)]]
        starts = self.x[: len(ends)]
        next_window = np.searchsorted(starts + ends, 2 * positions)
        candidates = np.clip([next_window - 1, next_window], 0, len(ends) - 1)
        return np.maximum(
            positions - starts[candidates], ends[candidates] - positions
        ).min(axis=0)

    def _coefficients(self, offset: np.ndarray, bandwidth: np.ndarray) -> np.ndarray:
        """Return the smoother matrix: one observation's weight per ``x`` (column) and fit (row)."""

        def weighted_sum(values: np.ndarray) -> np.ndarray:
            return (values @ self.count)[:, None]

        distance = np.abs(offset)
        in_window = distance < bandwidth
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = distance / bandwidth
            base = np.where(in_window, 1 - scaled * scaled * scaled, 0.0)
            weight = base * base * base
            centre = weighted_sum(weight * offset) / weighted_sum(weight)
            slope_term = weight * (offset - centre)
            smoother = weight / weighted_sum(weight) - slope_term * (
                centre / weighted_sum(slope_term * (offset - centre))
            )
        # A linear fit needs two positions; with fewer, fall back to the nearest observations' mean.
        underdetermined = in_window.sum(axis=1) < 2
        nearest = distance[underdetermined] == distance[underdetermined].min(
            axis=1, keepdims=True
        )
        smoother[underdetermined] = nearest / weighted_sum(nearest)
        return smoother


def choose_task_count(n_positions: int) -> int:
    """Return the number of tasks to use for evaluating ``n_positions`` positions."""
    return max(1, math.ceil(n_positions / POSITIONS_PER_TASK))


def smooth_at(series: Series, position: Column, span: float) -> Column:
    """Return the three values of ``Series.smooth`` at ``position`` as an array column."""
    return map_vector_batches(
        F.array(position.cast("double")), lambda batch: series.smooth(batch[:, 0], span)
    )


def _replicate_to_windows(
    points: DataFrame, x: str, n_points: int, n_neighbours: int
) -> DataFrame:
    """Assign each point a ``_block`` and replicate it to every ``_task`` that may need that block."""
    if n_points <= POSITIONS_PER_TASK:
        return points.withColumns(dict.fromkeys(("_block", "_task"), F.lit(0)))
    block = F.floor(F.col("_block") / POSITIONS_PER_TASK).cast("int")
    blocked = with_row_number(points, [x], "_block", start=0).withColumn(
        "_block", block
    )
    counts = (
        blocked.groupBy("_block")
        .agg(F.sum("_n"))
        .toArrow()
        .sort_by("_block")[1]
        .to_numpy()
    )
    cum_counts = np.cumsum(counts)
    first_task = np.searchsorted(cum_counts, cum_counts - counts - n_neighbours)
    last_task = np.searchsorted(cum_counts, cum_counts + n_neighbours).clip(
        max=len(cum_counts) - 1
    )
    tasks = F.sequence(
        *(F.lit(bounds)[F.col("_block")] for bounds in (first_task, last_task))
    )
    return blocked.withColumn("_task", F.explode(tasks))


def with_smooth_trend(
    points: DataFrame,
    x: str,
    y: str,
    span: float = TREND_SPAN,
    count: str | None = None,
    variance: str | None = None,
) -> DataFrame:
    """Add the LOESS ``fit``, ``se_fit`` and 95% confidence limits ``fit_lo`` and ``fit_hi``.

    Expects one row per ``x``. If a row aggregates several observations, ``y`` is their mean, and
    ``count`` and ``variance`` name the columns with their count and population variance. The
    standard error and the limits are null with less than one residual degree of freedom.
    """
    n = F.col(count) if count else F.lit(1)
    within_variance = F.col(variance) if variance else F.lit(0.0)
    points, sizes = materialize_with_metrics(
        points.withColumn("_n", n), points=F.count("*"), observations=F.sum("_n")
    )
    n_neighbours = _neighbour_count(span, sizes["observations"] or 0)

    def smooth_block(table: pa.Table) -> pa.Table:
        table = table.sort_by(x)
        series = Series(
            *(table[name].to_numpy().astype(float) for name in (x, y, "_n"))
        )
        in_block = table["_block"].to_numpy() == table["_task"].to_numpy()
        values = series.smooth_over(series.x[in_block], n_neighbours)
        block_rows = table.filter(in_block).drop_columns(["_n", "_block", "_task"])
        return block_rows.append_column("_curve", pa.array(values.tolist()))

    fit, squared_coefficients, leverage = (F.col("_curve")[index] for index in range(3))
    by_task = _replicate_to_windows(points, x, sizes["points"], n_neighbours).groupBy(
        "_task"
    )
    curve, totals = materialize_with_metrics(
        by_task.applyInArrow(
            smooth_block, f"{points.drop('_n').schema.toDDL()}, _curve array<double>"
        ),
        df=F.sum(n * (1 - leverage)),
        misfit=F.sum(n * (within_variance + (F.col(y) - fit) ** 2)),
    )
    se = margin = double(None)
    if (totals["df"] or 0) >= 1 - 1e-9:
        se = F.sqrt(squared_coefficients * (totals["misfit"] / totals["df"]))
        margin = se * student_t_critical_value(totals["df"])
    trend_cols = {
        "fit": fit,
        "se_fit": se,
        "fit_lo": fit - margin,
        "fit_hi": fit + margin,
    }
    return curve.withColumns(trend_cols).drop("_curve")
