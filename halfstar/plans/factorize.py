"""Factorization stage: compute the leading singular vectors of the model's residuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.decomposition import singular_vectors
from halfstar.operators.matrix import SparseMatrix
from halfstar.operators.model import RatingModel
from halfstar.operators.placement import (
    SALT_COLUMN,
    SALTING_COLUMNS,
    choose_bucket_count,
)
from halfstar.storage.versions import Version


def write_residuals(model: RatingModel, out: Version) -> None:
    """Write the training ``residuals``, preserving any bucketing by user from the fit."""
    residuals = model.training_residuals()
    if SALT_COLUMN in residuals.columns:
        [n_ratings] = model.biases.items.table.agg(F.sum("n")).first()
        n_buckets = choose_bucket_count(out.spark, n_ratings or 0)
        out.write_in_place(
            "residuals", residuals, ["user_id", SALT_COLUMN], n_buckets, SALTING_COLUMNS
        )
    else:
        out.write("residuals", residuals)


def factorize(stored_residuals: Version, out: Version, k: int = 1) -> None:
    """Write ``factors``, partitioned by ``side`` (user or item), and ``singular_values``."""
    matrix = SparseMatrix.of_residuals(stored_residuals.read_in_place("residuals"))
    factors = out.write("factors", singular_vectors(matrix, k), partition_by="side")
    item_factors = factors.filter(F.col("side") == "item")
    out.write("singular_values", item_factors.select("component", "sigma").distinct())


def read_leading_factors(version: Version) -> DataFrame:
    """Return ``side, id, factor, sigma`` for the first stored component."""
    first_component = version.read("factors").filter(F.col("component") == 1)
    return first_component.select("side", "id", "factor", "sigma")
