"""Joint least-squares estimation of movie and user biases, with optional L2 regularization.

Given the movie biases, the optimal user biases have a closed form. Substituting it leaves a
symmetric linear system in the movie biases alone, which the preconditioned conjugate gradient
method solves in far fewer passes than alternating updates. No one-hot columns are built.
"""

import logging

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import double
from halfstar.operators.biases import BiasModel, compute_item_biases
from halfstar.operators.blocks import BlockMatrix
from halfstar.operators.lookup import Lookup
from halfstar.operators.matrix import SparseMatrix
from halfstar.operators.popularity import popularity_rate
from halfstar.operators.profiles import RatingSummary, summarize
from halfstar.storage.scratch import RollingTable

log = logging.getLogger(__name__)

TOLERANCE = 5e-4
MAX_ITERATIONS = 1000


def _regularized_user_means(
    matrix: BlockMatrix, items: DataFrame, lam: float, with_values: bool
) -> RDD:
    """Compute each user's regularized mean of a per-movie value.

    If ``with_values`` is set, each matrix entry's own value is added before averaging.
    """
    return matrix.per_user(
        matrix.items.vectors(items),
        lambda values, item_values: [
            item_values[0] + with_values * values,
            np.ones(len(values)),
        ],
        lambda sums: [sums[0] / (sums[1] + lam)],
    )


def _with_user_sums(
    matrix: BlockMatrix, items: DataFrame, users: RDD, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of a per-user value over each movie's matrix entries."""
    sums = matrix.table(
        matrix.items,
        matrix.per_item(users, lambda _, user_values: user_values),
        output_col,
    )
    return items.join(sums.hint("merge"), "item_id")


def _solve_user_biases(matrix: BlockMatrix, items: DataFrame, lam: float) -> DataFrame:
    users = matrix.per_user(
        matrix.items.vectors(items.select("item_id", "item_bias")),
        lambda values, biases: [np.ones(len(values)), values - biases[0]],
        lambda sums: [sums[0], sums[1] / (sums[0] + lam)],
    )
    return matrix.table(matrix.users, users, "n", "user_bias").withColumn(
        "n", F.expr("bigint(n)")
    )


def _initial_solver_state(
    matrix: BlockMatrix, items: DataFrame, lam: float
) -> DataFrame:
    """Initialize each movie with its single-pass bias and normal equation residual (``gap``)."""
    negated_biases = items.selectExpr("item_id", "-item_bias AS taken_out")
    users = _regularized_user_means(matrix, negated_biases, lam, with_values=True)
    initial_columns = {"gap": -F.col("user_biases"), "direction": F.lit(0.0)}
    state = _with_user_sums(matrix, items, users, "user_biases").withColumns(
        initial_columns
    )
    return state.select("item_id", "n", "item_bias", "gap", "direction")


def _solve_conjugate_gradient(
    matrix: BlockMatrix, initial_state: DataFrame, lam: float, tolerance: float
) -> DataFrame:
    """Solve for the movie biases by driving the residuals (``gap``) to zero.

    A unit step along ``direction`` reduces the residuals by ``matvec``, the system matrix times the
    direction. That is the diagonal term minus ``echo``, the offsetting change in the user biases.
    """
    diagonal = F.col("n") + float(lam)
    residual = F.col("gap")
    direction = F.col("direction")
    matvec = diagonal * direction - F.col("echo")
    states = RollingTable()
    prev_sq_norm = float("inf")
    state = states.store(initial_state)
    for iteration in range(MAX_ITERATIONS):
        max_error, sq_norm = state.agg(
            F.max(F.abs(residual) / diagonal), F.sum(residual * residual / diagonal)
        ).first()
        log.info(
            "pass %d: the effects are off by at most %.1e", iteration, max_error or 0.0
        )
        if max_error is None or max_error <= tolerance:
            return state.select("item_id", "n", "item_bias")
        state = state.withColumn(
            "direction", residual / diagonal + direction * (sq_norm / prev_sq_norm)
        )
        user_means = _regularized_user_means(
            matrix, state.select("item_id", "direction"), lam, with_values=False
        )
        state, totals = states.store_with_totals(
            _with_user_sums(matrix, state, user_means, "echo"),
            curvature=F.sum(direction * matvec),
        )
        step = sq_norm / totals["curvature"]
        prev_sq_norm = sq_norm
        updates = {
            "item_bias": F.col("item_bias") + direction * step,
            "gap": residual - matvec * step,
        }
        state = state.withColumns(updates).drop("echo")
    raise ArithmeticError(
        f"the joint effects did not settle in {MAX_ITERATIONS} passes"
    )


def fit_joint_biases(
    ratings: DataFrame,
    lam: float,
    item_summary: RatingSummary | None = None,
    tolerance: float = TOLERANCE,
) -> BiasModel:
    """Fit the biases that minimize the squared error plus an L2 penalty weighted by ``lam``.

    Each bias converges to within ``tolerance`` of its optimum given all the others. With no penalty
    the biases are only identified up to a constant, so the user biases are centered to average 0
    over the ratings.
    """
    item_summary = item_summary or summarize(ratings, "item_id")
    deviation = (F.col("rating") - double(item_summary.mu)).alias("value")
    matrix = SparseMatrix.build(ratings.select("user_id", "item_id", deviation)).blocks
    initial_state = _initial_solver_state(
        matrix,
        compute_item_biases(item_summary.groups, item_summary.mu, lam).table,
        lam,
    )
    items = Lookup(
        _solve_conjugate_gradient(matrix, initial_state, lam, tolerance),
        "item_id",
        item_summary.groups.rows,
    )
    users, totals = Lookup.build_with_totals(
        _solve_user_biases(matrix, items.table, lam),
        "user_id",
        mean=F.sum(F.col("n") * F.col("user_bias")) / F.sum("n"),
    )
    if lam == 0:
        shift = double(totals["mean"])
        items = items.select("n", (F.col("item_bias") + shift).alias("item_bias"))
        users = users.select("n", (F.col("user_bias") - shift).alias("user_bias"))
    return BiasModel(item_summary.mu, lam, items, users)


def popularity_slope(biases: BiasModel, item_summary: RatingSummary) -> float | None:
    """Return the regression slope of the movie biases on the popularity rate.

    Returns ``None`` if there are fewer than two distinct rates. A per-movie term is collinear with
    the movie biases in the joint fit, so the slope is estimated from them afterwards.
    """
    rates = item_summary.table.select("item_id", popularity_rate(item_summary.max_year))
    points = biases.items.table.select("item_id", "item_bias").join(rates, "item_id")
    return points.agg(F.regr_slope("item_bias", "popularity_rate")).first()[0]
