"""Estimate the bias of unrated (cold-start) movies from their genres and release decade.

The weights come from a ridge regression of the fitted movie biases on those features (*traits*).
Movies are first aggregated by trait combination, so the normal equations sum over only a few rows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS, clamp
from halfstar.functions.stats import double
from halfstar.functions.titles import split_genres
from halfstar.operators.biases import DEFAULT_PENALTY, BiasModel
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.model import RatingModel
from halfstar.storage.scratch import RollingTable, materialize, materialize_with_metrics
from halfstar.storage.versions import Version

# Every movie has this trait, and its weight is not penalized.
INTERCEPT = "intercept"
# Systems with up to this many traits are solved on the driver; larger ones stay distributed.
MAX_FETCHED_TRAITS = 512
TOLERANCE = 1e-12


def _movie_traits() -> Column:
    genres = F.sort_array(split_genres(F.coalesce("genres", F.lit(""))))
    decade = F.concat(
        F.lit("decade "), (F.floor(F.col("release_year") / 10) * 10).cast("string")
    )
    genre_traits = F.transform(genres, lambda genre: F.concat(F.lit("genre "), genre))
    return F.concat(F.array_compact(F.array(F.lit(INTERCEPT), decade)), genre_traits)


@dataclass(frozen=True)
class TraitModel:
    """The ``weight`` of each ``trait``, including the ``intercept`` (null without training data)."""

    weights: Lookup
    intercept: float | None

    def apply(self, catalog: DataFrame) -> DataFrame:
        """Return the ``trait_bias`` of each ``item_id``, ignoring traits unseen in training."""
        traits = catalog.select("item_id", F.explode(_movie_traits()).alias("trait"))
        weighted_traits = join_lookups(traits, self.weights)
        return weighted_traits.groupBy("item_id").agg(
            F.sum("weight").alias("trait_bias")
        )

    def save(self, version: Version) -> None:
        version.write("trait_weights", self.weights.table)
        version.notes["intercept"] = self.intercept

    @classmethod
    def load(cls, version: Version) -> Self:
        weights = Lookup.measure(version.read("trait_weights"), "trait")
        return cls(weights, version.notes["intercept"])


def _solve_directly(equations: DataFrame) -> DataFrame:
    entries = equations.toArrow().to_pandas()
    matrix = entries.pivot(index="trait", columns="other", values="value").fillna(0.0)
    targets = (
        entries[entries.trait == entries.other]
        .set_index("trait")
        .target.reindex(matrix.index)
    )
    weights = zip(
        matrix.index, np.linalg.solve(matrix.to_numpy(float), targets).tolist()
    )
    return equations.sparkSession.createDataFrame(
        list(weights), "trait string, weight double"
    )


def _solve_conjugate_gradient(equations: DataFrame) -> DataFrame:
    """Solve the normal equations with the Jacobi-preconditioned conjugate gradient method.

    Each iteration computes one matrix-vector product and materializes one table. Column ``rest`` is
    the residual, ``step`` the search direction, and ``image`` the matrix times that direction.
    """
    diagonal = equations.where("trait = other")
    state = diagonal.selectExpr(
        "trait", "value", "0D weight", "target rest", "target / value step"
    )
    terms = {"rest": "rest * rest", "mixed": "rest * image", "image": "image * image"}
    inner_products = {
        name: F.expr(f"sum({term} / value)") for name, term in terms.items()
    }
    size = Lookup.measure(state, "trait")
    state_table = RollingTable()
    threshold = None
    while True:
        directions = Lookup(
            state.selectExpr("trait other", "step"), "other", size.rows, size.text_bytes
        )
        matvec = (
            join_lookups(equations, directions)
            .groupBy("trait")
            .agg(F.expr("sum(value * step) image"))
        )
        curvature = F.expr("sum(step * image)")
        state, metrics = state_table.store_with_totals(
            state.join(matvec, "trait"), bend=curvature, **inner_products
        )
        threshold = TOLERANCE**2 * metrics["rest"] if threshold is None else threshold
        if metrics["rest"] <= threshold:
            return state.select("trait", "weight")
        alpha = metrics["rest"] / metrics["bend"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image"] - 2 * metrics["mixed"])
            / metrics["rest"]
        )
        weight = F.col("weight") + alpha * F.col("step")
        residual = F.col("rest") - alpha * F.col("image")
        direction = residual / F.col("value") + beta * F.col("step")
        state = state.withColumns(
            {"weight": weight, "rest": residual, "step": direction}
        ).drop("image")


def fit_traits(
    biases: BiasModel, catalog: DataFrame, lam: float = DEFAULT_PENALTY
) -> TraitModel:
    """Fit trait weights to the biases of all rated movies, weighting each movie equally.

    Movies missing from the catalog have only the intercept.
    """
    rated_movies = biases.items.select("item_bias").table.join(
        catalog, "item_id", "left"
    )
    penalty = F.when(
        F.expr(f"trait = other AND trait != '{INTERCEPT}'"), float(lam)
    ).otherwise(0.0)
    equations, equation_metrics = materialize_with_metrics(
        rated_movies.groupBy(_movie_traits().alias("traits"))
        .agg(F.count("*").alias("n"), F.sum("item_bias").alias("total"))
        .withColumn("trait", F.explode("traits"))
        .withColumn("other", F.explode("traits"))
        .groupBy("trait", "other")
        .agg((F.sum("n") + penalty).alias("value"), F.sum("total").alias("target")),
        traits=F.count_if(F.col("trait") == F.col("other")),
    )
    solve = (
        _solve_directly
        if equation_metrics["traits"] <= MAX_FETCHED_TRAITS
        else _solve_conjugate_gradient
    )
    intercept = F.max(F.when(F.col("trait") == INTERCEPT, F.col("weight")))
    weights, weight_metrics = Lookup.build_with_totals(
        solve(equations), "trait", intercept=intercept
    )
    return TraitModel(weights, weight_metrics["intercept"])


def predict_cold_start_rows(
    model: RatingModel,
    traits: TraitModel,
    trait_biases: Lookup,
    rows: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Predict the rows that ``model.score`` cannot, labeling the unknown side in ``missing``.

    A new movie's bias falls back to its ``trait_bias`` from ``trait_biases``, or to the intercept
    if it is not in the catalog. A new user's bias is zero.
    """
    unscored = materialize(model.score(rows, catalog).where(F.isnull("prediction")))
    missing_side = F.when(F.isnotnull("item_bias"), "user").when(
        F.isnotnull("user_bias"), "item"
    )
    trait_bias = F.coalesce("trait_bias", double(traits.intercept))
    total_bias = F.coalesce("item_bias", trait_bias) + F.zeroifnull("user_bias")
    raw_prediction = (
        double(model.biases.mu)
        + total_bias
        + F.col("time_effect")
        - F.col("correction")
    )
    return join_lookups(unscored, trait_biases).select(
        *RATING_COLUMNS,
        missing_side.otherwise("both").alias("missing"),
        trait_bias.alias("trait_bias"),
        clamp(raw_prediction).alias("prediction"),
    )
