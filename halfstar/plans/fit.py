"""Fitting stage: tune the penalty and the smoothing span, then fit and save the full model."""

from pyspark.sql import DataFrame

from halfstar.operators.biases import DEFAULT_PENALTY
from halfstar.operators.model import PartialFit
from halfstar.operators.penalty import penalty_sweep
from halfstar.operators.ranking import get_best_parameter
from halfstar.operators.split import SEED
from halfstar.operators.time_curve import DEFAULT_SPAN, span_sweep
from halfstar.storage.versions import Version


def tune_and_fit(
    ratings: DataFrame, catalog: DataFrame, out: Version, seed: int = SEED
) -> None:
    """Write the loss curves ``penalty_sweep`` and ``span_sweep``, and save the tuned model.

    Load the model with ``RatingModel.load``. The default hyperparameters are used when the history
    is too small for validation.
    """
    penalty_losses = out.write("penalty_sweep", penalty_sweep(ratings, seed=seed))
    lam = get_best_parameter(penalty_losses, "lam", DEFAULT_PENALTY)
    partial_fit = PartialFit.of(ratings, catalog, lam, keep_rows=False)
    span_losses = out.write(
        "span_sweep", span_sweep(out.spark, partial_fit.weeks, seed=seed)
    )
    partial_fit.finish(get_best_parameter(span_losses, "span", DEFAULT_SPAN)).save(out)
