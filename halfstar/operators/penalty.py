"""Tune the bias model's regularization penalty using its error on held-out ratings.

All penalties and folds are evaluated in one pass over the ratings, grouped by user. Let ``e`` be
a rating minus the global mean and the movie bias, and ``b`` the user bias. Over the test rows::

    sum (e - b)^2  =  sum e^2  +  sum over users of (count * b^2 - 2b * sum e)

The loss therefore needs only per-user sums, and user biases are never joined back to the ratings.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import double, sum_columns
from halfstar.operators import skew
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import mark_best
from halfstar.operators.split import (
    SEED,
    TUNING_FRACTION,
    as_single_fold,
    repair_folds,
    stratified_split,
)
from halfstar.session import run_concurrently, defaults
from halfstar.storage.scratch import materialize

PENALTIES = tuple(step / 4 for step in range(41))
FOLDS = 5

USER_SUM_COLUMNS = ("n_fit", "fit_sum", "n_test", "test_sum")
# Fixed-width rows do not need a byte limit on Arrow batches, and checking the limit costs far
# more than sending the row.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

Numbers = TypeVar("Numbers", np.ndarray, Column)


def _user_loss_term(
    lam: Numbers, n_fit: Numbers, fit_sum: Numbers, n_test: Numbers, test_sum: Numbers
) -> Numbers:
    bias = fit_sum / (n_fit + lam)
    return bias * (n_test * bias - 2 * test_sum)


def _user_sums(
    batch: pa.RecordBatch, user_starts: np.ndarray, fold: int, lams: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Aggregate the residuals ``e`` for one fold.

    Returns the ``USER_SUM_COLUMNS`` by penalty (row) and user (column), and the sum of squared
    test residuals for each penalty.
    """
    sum_by_user = partial(np.add.reduceat, indices=user_starts, axis=-1, dtype=float)
    is_test = np.asarray(batch["fold"]) == fold
    # Update one matrix in place; allocating a new one costs more than filling it.
    residuals = np.asarray(batch[f"movie_n_{fold}"]) + lams
    np.divide(batch[f"movie_sum_{fold}"], residuals, out=residuals)
    np.subtract(batch["deviation"], residuals, out=residuals)
    total_sum = sum_by_user(residuals)
    residuals *= is_test
    test_sum = sum_by_user(residuals)
    sums = [sum_by_user(~is_test), total_sum - test_sum, sum_by_user(is_test), test_sum]
    return sums, np.einsum("ij,ij->i", residuals, residuals)


def _partial_fold_losses(
    batch: pa.RecordBatch, fold: int, lams: np.ndarray
) -> pa.RecordBatch:
    """Partially aggregate one fold's loss over a batch sorted by user.

    The first user, the last user and hot users may have rows in other batches, so their
    ``USER_SUM_COLUMNS`` are emitted for the final aggregation, one row per penalty. The first
    user's rows also carry the rest of the batch's ``loss``.
    """
    user_ids, user_starts = np.unique(batch["user_id"], return_index=True)
    is_partial = np.asarray(batch["hot"])[user_starts]
    is_partial[[0, -1]] = True
    sums, sum_squares = _user_sums(batch, user_starts, fold, lams)
    loss = np.zeros((len(lams), is_partial.sum()))
    loss[:, 0] = sum_squares + _user_loss_term(
        lams, *(values[..., ~is_partial] for values in sums)
    ).sum(axis=1)
    partial_sums = (values[..., is_partial] for values in sums)
    columns = np.broadcast_arrays(fold, lams, user_ids[is_partial], loss, *partial_sums)
    names = ["fold", "lam", "user_id", "loss", *USER_SUM_COLUMNS]
    return pa.record_batch([column.ravel() for column in columns], names)


def _squared_errors(
    clustered_df: DataFrame, n_folds: int, penalties: Sequence[float]
) -> DataFrame:
    """Return ``fold, lam, loss``. Uses NumPy because the expressions are too wide for codegen."""
    lams = np.array(penalties)[:, None]

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partial_fold_losses(batch, fold, lams)
            for batch in batches
            for fold in range(n_folds)
        )

    sums_ddl = ", ".join(f"{name} double" for name in ("loss", *USER_SUM_COLUMNS))
    user_loss = _user_loss_term(*map(F.col, ("lam", *USER_SUM_COLUMNS)))
    losses = (
        clustered_df.mapInArrow(
            compute_partial_losses,
            f"fold bigint, lam double, user_id bigint, {sums_ddl}",
        )
        .groupBy("fold", "lam", "user_id")
        .agg(*sum_columns("loss", *USER_SUM_COLUMNS))
        .groupBy("fold", "lam")
        .agg(F.sum(F.col("loss") + user_loss).alias("loss"))
    )
    with defaults(clustered_df.sparkSession, ARROW_BATCH_CONF):
        return materialize(losses)


def _movie_sums_by_fold(ratings: DataFrame, n_folds: int) -> tuple[Lookup, dict]:
    """Compute the out-of-fold rating count and sum of deviations for each movie and fold.

    Also returns the totals: the mean rating ``mu`` and the sum of each count column.
    """
    agg_exprs = ["count(*) AS n", "sum(rating) AS total"]
    for fold in range(n_folds):
        agg_exprs.append(f"count_if(fold <> {fold}) AS movie_n_{fold}")
        agg_exprs.append(f"sum(if(fold <> {fold}, rating, 0)) AS total_{fold}")
    count_columns = [f"movie_n_{fold}" for fold in range(n_folds)]
    movie_lookup, totals = Lookup.build_with_totals(
        ratings.groupBy("item_id").agg(*map(F.expr, agg_exprs)),
        "item_id",
        mu=F.sum("total") / F.sum("n"),
        **{name: F.coalesce(F.sum(name), F.lit(0)) for name in ["n", *count_columns]},
    )
    deviation_sums = (
        (F.col(f"total_{fold}") - F.col(count_column) * double(totals["mu"])).alias(
            f"movie_sum_{fold}"
        )
        for fold, count_column in enumerate(count_columns)
    )
    return (
        movie_lookup.for_counted_rows().select(*count_columns, *deviation_sums),
        totals,
    )


def compute_fold_losses(
    ratings: DataFrame, n_folds: int, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return ``fold, lam, n_fit, n_test, rmse`` for ratings with a nullable ``fold`` column.

    After ``repair_folds``, each fold is predicted from all other rows; rows with a null fold are
    never held out. The global mean is computed over all rows.
    """
    spark, penalties = ratings.sparkSession, sorted(set(map(float, penalties)))
    jobs = [partial(repair_folds, ratings), partial(skew.hot_keys, ratings, "user_id")]
    repaired, hot_users = run_concurrently(spark, jobs)
    repaired = repaired.select("user_id", "item_id", "rating", "fold").fillna(
        -1, ["fold"]
    )
    movie_lookup, totals = _movie_sums_by_fold(repaired, n_folds)
    deviations = repaired.withColumn(
        "deviation", F.col("rating") - double(totals["mu"])
    )
    joined = join_lookups(deviations, movie_lookup).drop("item_id", "rating")
    losses = _squared_errors(
        skew.cluster_by(joined, "user_id", hot_users), n_folds, penalties
    )
    trials = [
        {"fold": fold, "lam": lam, "n_fit": n_fit, "n_test": totals["n"] - n_fit}
        for fold, n_fit in enumerate(
            totals[f"movie_n_{fold}"] for fold in range(n_folds)
        )
        for lam in penalties
    ]
    rmse = F.sqrt(F.try_divide(F.greatest("loss", F.lit(0.0)), "n_test"))
    grid = spark.createDataFrame(pa.Table.from_pylist(trials))
    return (
        grid.join(losses, ["fold", "lam"], "left").withColumn("rmse", rmse).drop("loss")
    )


def penalty_sweep(
    ratings: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    fraction: float = TUNING_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compute the loss curve over the penalties on a single stratified, repaired holdout split."""
    split_df = stratified_split(ratings, fraction, seed, purpose="tuning")
    losses = compute_fold_losses(as_single_fold(split_df), 1, penalties).drop("fold")
    return mark_best(losses, "rmse", "lam")


def kfold_penalty_sweep(
    ratings: DataFrame, penalties: Sequence[float] = PENALTIES, n_folds: int = FOLDS
) -> DataFrame:
    """Compute the loss curve by cross-validation, assigning folds by ``ts`` modulo ``n_folds``."""
    with_folds = ratings.withColumn("fold", F.pmod("ts", F.lit(n_folds)).cast("int"))
    curve = (
        compute_fold_losses(with_folds, n_folds, penalties)
        .groupBy("lam")
        .agg(
            F.count("rmse").cast("int").alias("n_folds"),
            F.avg("rmse").alias("mean_rmse"),
            F.min("rmse").alias("min_rmse"),
            F.max("rmse").alias("max_rmse"),
        )
    )
    return mark_best(curve, "mean_rmse", "lam")
