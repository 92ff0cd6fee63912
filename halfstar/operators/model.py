"""The full rating model::

    prediction = clamp(mu + item_bias + user_bias + time_effect(week) - correction(popularity_rate))

Shrinkage leaves frequently rated movies with larger biases than rarely rated ones, so the error
of the first four terms depends on popularity. The correction is a linear fit to that error.
"""

from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import nearest_week
from halfstar.functions.scale import RATING_COLUMNS, clamp
from halfstar.functions.stats import double
from halfstar.operators.biases import DEFAULT_PENALTY, BiasModel, fit_and_apply
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.placement import SALTING_COLUMNS
from halfstar.operators.popularity import popularity_rate
from halfstar.operators.profiles import summarize
from halfstar.operators.regression import LinearFit, fit_line
from halfstar.operators.smoothing import Series
from halfstar.operators.time_curve import DEFAULT_SPAN, TimeCurve, weekly_series
from halfstar.storage.versions import Version

PREDICTION_COLUMNS = (
    "week",
    "popularity_rate",
    "item_bias",
    "user_bias",
    "time_effect",
    "correction",
    "prediction",
)


def with_week(df: DataFrame) -> DataFrame:
    """Add a ``week`` column with each row's timestamp rounded to the nearest week."""
    return df.withColumn("week", nearest_week(F.col("ts")))


def compute_batch_popularity_rates(
    df: DataFrame, catalog: DataFrame, max_year: int | None
) -> DataFrame:
    """Compute each movie's popularity rate from the rows in ``df`` only."""
    counts = df.groupBy("item_id").agg(F.count("*").alias("n"))
    return counts.join(catalog, "item_id", "left").select(
        "item_id", popularity_rate(max_year)
    )


@dataclass(frozen=True)
class RatingModel:
    """A fitted rating model; ``max_year`` is the year of the latest training rating.

    ``training_rows`` holds the joined training data. It is only set when the model was fitted
    with ``keep_rows``, and is not restored by ``load``.
    """

    biases: BiasModel
    curve: TimeCurve
    correction: LinearFit
    max_year: int | None
    training_rows: DataFrame | None = field(default=None, repr=False, compare=False)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``PREDICTION_COLUMNS``, using each movie's popularity rate from training.

        Rows are predicted independently and do not need a rating. The prediction is null for an
        unknown user or movie. A null timestamp defaults to the last week of training.
        """
        item_lookup = self.biases.items.select(
            "item_bias", popularity_rate(self.max_year)
        )
        return self._predict(df, item_lookup)

    def score(
        self, df: DataFrame, catalog: DataFrame, reused: bool = False
    ) -> DataFrame:
        """Like ``predict``, but compute each movie's popularity rate from the scored rows.

        Set ``reused`` if the result will be read again, so it is materialized if it needs a shuffle.
        """
        item_biases = self.biases.items.select("item_bias").table
        items = compute_batch_popularity_rates(df, catalog, self.max_year).join(
            item_biases, "item_id", "left"
        )
        return self._predict(df, Lookup.build(items, "item_id"), reused)

    def without_correction(self) -> Self:
        """Return a copy without the popularity correction, which does not help on every dataset."""
        return replace(self, correction=LinearFit(0, 0.0, 0.0))

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the training ratings with a ``residual`` column: rating minus prediction."""
        residual = F.col("rating") - F.col("prediction")
        model = replace(self, biases=self.biases.for_training_rows())
        return model.predict(ratings).select(
            *RATING_COLUMNS, residual.alias("residual")
        )

    def training_residuals(self) -> DataFrame:
        """Compute ``residuals`` from ``training_rows``, avoiding another join.

        Rows that are bucketed by user keep their ``SALTING_COLUMNS``.
        """
        if self.training_rows is None:
            raise ValueError(
                "this model has no training rows; give them to residuals()"
            )
        predictions = self.complete(
            self.training_rows.select("*", popularity_rate(self.max_year))
        )
        residual = (F.col("rating") - F.col("prediction")).alias("residual")
        salting_columns = (
            name for name in SALTING_COLUMNS if name in predictions.columns
        )
        return predictions.select(*RATING_COLUMNS, residual, *salting_columns)

    def _predict(
        self, df: DataFrame, item_lookup: Lookup, reused: bool = False
    ) -> DataFrame:
        with_biases = join_lookups(
            df, item_lookup, self.biases.users.select("user_bias"), reused=reused
        )
        predictions = self.complete(self.biases.add_up(with_biases))
        return predictions.select(*df.columns, *PREDICTION_COLUMNS)

    def complete(self, baseline_df: DataFrame) -> DataFrame:
        """Add the remaining terms and the prediction to rows with a baseline and popularity rate."""
        week = F.coalesce(nearest_week(F.col("ts")), F.lit(self.curve.last_week))
        with_time_effect = self.curve.apply(baseline_df.withColumn("week", week))
        correction = F.coalesce(
            self.correction.at(F.col("popularity_rate")), F.lit(0.0)
        )
        prediction = clamp(F.col("baseline") + F.col("time_effect") - correction)
        return with_time_effect.withColumns(
            {"correction": correction, "prediction": prediction}
        )

    def parameters(self) -> DataFrame:
        """Return all fitted parameters as ``term``, ``id`` and ``value``; scalars have id 0."""
        scalars = {
            "mu": self.biases.mu,
            "lam": self.biases.lam,
            "span": self.curve.span,
            "max_year": self.max_year,
            "intercept": self.correction.intercept,
            "slope": self.correction.slope,
        }
        training_weeks = self.curve.table.filter("in_training")
        return (
            scalars_to_parameter_table(training_weeks.sparkSession, **scalars)
            .union(
                self.biases.stacked().select(
                    F.concat("side", F.lit("_bias")), "id", "bias"
                )
            )
            .union(training_weeks.select(F.lit("time_effect"), "week", "time_effect"))
        )

    def save(self, version: Version) -> None:
        self.biases.save(version)
        self.curve.save(version)
        version.notes.update(correction=asdict(self.correction), max_year=self.max_year)

    @classmethod
    def load(cls, version: Version) -> Self:
        correction = LinearFit(**version.notes["correction"])
        max_year = version.notes["max_year"]
        return cls(
            BiasModel.load(version), TimeCurve.load(version), correction, max_year
        )


@dataclass(frozen=True)
class PartialFit:
    """The span-independent part of a fit, which can be reused when tuning the span.

    ``rows`` holds the training ratings with their baseline, and ``weeks`` their weekly residuals.
    Without ``keep_rows``, the rows hold only what the fit needs: movie statistics without
    ``item_id``, and ``ts`` rounded to the nearest week. Ids and exact timestamps compress poorly,
    so they account for much of the data size.
    """

    biases: BiasModel
    max_year: int | None
    rows: DataFrame
    weeks: Series
    keep_rows: bool = True

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        catalog: DataFrame,
        lam: float = DEFAULT_PENALTY,
        keep_rows: bool = True,
    ) -> Self:
        ratings = ratings.select(*RATING_COLUMNS)
        items = summarize(ratings, "item_id", catalog.select("item_id", "release_year"))
        training_df = (
            ratings
            if keep_rows
            else ratings.withColumn("ts", nearest_week(F.col("ts")))
        )
        drop_columns = [] if keep_rows else ["item_id"]
        biases, baseline_df = fit_and_apply(
            training_df, items, lam, details=["release_year"], without=drop_columns
        )
        return cls(
            biases, items.max_year, baseline_df, weekly_series(baseline_df), keep_rows
        )

    def time_curve(self, span: float = DEFAULT_SPAN) -> TimeCurve:
        return TimeCurve.fit(self.rows.sparkSession, self.weeks, span)

    def popularity_errors(self, curve: TimeCurve) -> DataFrame:
        """Return ``n_items`` and the average uncorrected per-movie error by popularity rate."""
        error = clamp(F.col("baseline") + F.col("time_effect")) - F.col("rating")
        rate = popularity_rate(self.max_year)
        item_counts = self.biases.items.table.groupBy(rate).agg(
            F.count("*").alias("n_items")
        )
        return (
            curve.apply(with_week(self.rows))
            .groupBy(rate)
            .agg(F.sum(error / F.col("n")).alias("sum_of_means"))
            .join(item_counts, "popularity_rate")
            .selectExpr("popularity_rate", "n_items", "sum_of_means / n_items AS error")
        )

    def finish(self, span: float = DEFAULT_SPAN) -> RatingModel:
        curve = self.time_curve(span)
        correction = fit_line(self.popularity_errors(curve), "popularity_rate", "error")
        training_rows = self.rows if self.keep_rows else None
        return RatingModel(self.biases, curve, correction, self.max_year, training_rows)


def fit_model(
    ratings: DataFrame,
    catalog: DataFrame,
    lam: float = DEFAULT_PENALTY,
    span: float = DEFAULT_SPAN,
    keep_rows: bool = True,
) -> RatingModel:
    """Fit the full model with the given penalty and span.

    Only ``training_residuals`` needs ``keep_rows``. Disabling it gives the same fit while
    shuffling less data.
    """
    return PartialFit.of(ratings, catalog, lam, keep_rows).finish(span)


def scalars_to_parameter_table(
    spark: SparkSession, **scalars: float | None
) -> DataFrame:
    """Convert named scalars to parameter table rows: ``term``, an ``id`` of 0, and ``value``."""
    value_columns = [double(value).alias(term) for term, value in scalars.items()]
    wide_df = spark.range(0, 1, 1, 1).select("id", *value_columns)
    return wide_df.unpivot("id", list(scalars), "term", "value").select(
        "term", "id", "value"
    )
