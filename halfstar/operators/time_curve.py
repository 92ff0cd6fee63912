"""The model's time effect: a LOESS curve fitted to the weekly residuals of the bias model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_WEEK, nearest_week
from halfstar.functions.vectors import map_vector_batches
from halfstar.operators.ranking import mark_best
from halfstar.operators.smoothing import Series, smooth_at, choose_task_count
from halfstar.operators.split import SEED
from halfstar.storage.versions import Version

DEFAULT_SPAN = 0.15
# Ten evenly spaced spans from 0.15 to 0.65.
SPANS = tuple(0.15 + step / 18 for step in range(10))
NUM_RESAMPLES = 25
# The number of weeks that ten-digit epoch seconds span. Caps the size of the broadcast curve.
MAX_WEEKS = 16_536


def weekly_residuals(baseline_df: DataFrame) -> DataFrame:
    """Return each week's rating count ``n`` and mean ``residual`` from the bias model's baseline."""
    return baseline_df.groupBy(nearest_week(F.col("ts")).alias("week")).agg(
        F.count("*").alias("n"),
        F.avg(F.col("rating") - F.col("baseline")).alias("residual"),
    )


def weekly_series(baseline_df: DataFrame) -> Series:
    """Collect the weekly residuals into a ``Series``, weighting all weeks equally."""
    return Series.of_weeks(weekly_residuals(baseline_df), "residual")


@dataclass(frozen=True)
class TimeCurve:
    """A ``week, in_training, time_effect`` table of ``n_weeks`` consecutive weeks, gaps included."""

    span: float
    first_week: int
    n_weeks: int
    table: DataFrame

    @classmethod
    def fit(
        cls, spark: SparkSession, series: Series, span: float = DEFAULT_SPAN
    ) -> Self:
        first, last = (
            (int(series.x[0]), int(series.x[-1]))
            if len(series.x)
            else (SECONDS_PER_WEEK, 0)
        )
        n_weeks = (last - first) // SECONDS_PER_WEEK + 1
        if n_weeks > MAX_WEEKS:
            raise ValueError(
                f"the ratings span {n_weeks} weeks; ts must be in epoch seconds"
            )
        weeks = spark.range(
            first, last + 1, SECONDS_PER_WEEK, choose_task_count(n_weeks)
        ).toDF("week")
        week = F.col("week")
        in_training = map_vector_batches(
            F.array(week.cast("double")), lambda batch: np.isin(batch, series.x) * 1.0
        )
        table = weeks.select(
            week,
            (in_training[0] == 1).alias("in_training"),
            smooth_at(series, week, span)[0].alias("time_effect"),
        )
        return cls(span, first, n_weeks, table)

    @property
    def last_week(self) -> int | None:
        return (
            self.first_week + (self.n_weeks - 1) * SECONDS_PER_WEEK
            if self.n_weeks
            else None
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``time_effect`` for each row's ``week``, clamping weeks to the curve's range."""
        clamped_week = F.least(
            F.greatest("week", F.lit(self.first_week)), F.lit(self.last_week)
        )
        effects = self.table.select(F.col("week").alias("_week"), "time_effect")
        return df.join(
            F.broadcast(effects), clamped_week == F.col("_week"), "left"
        ).drop("_week")

    def covering(self, df: DataFrame) -> DataFrame:
        """Evaluate the curve at every training week and every other ``week`` in ``df``."""
        input_weeks = df.select("week", F.lit(False).alias("in_training"))
        weeks = (
            self.table.filter("in_training")
            .select(*input_weeks.columns)
            .union(input_weeks)
        )
        return self.apply(
            weeks.groupBy("week").agg(F.bool_or("in_training").alias("in_training"))
        )

    def save(self, version: Version) -> None:
        version.write("time_curve", self.table)
        version.notes["time_curve"] = {
            "span": self.span,
            "first_week": self.first_week,
            "n_weeks": self.n_weeks,
        }

    @classmethod
    def load(cls, version: Version) -> Self:
        return cls(**version.notes["time_curve"], table=version.read("time_curve"))


def resample_counts(n_points: int, seed: int, resample_id: int) -> np.ndarray:
    """Return how many times each of ``n_points`` points is drawn in one bootstrap resample."""
    draws = np.random.default_rng([seed, resample_id]).integers(
        max(n_points, 1), size=n_points
    )
    return np.bincount(draws, minlength=n_points)


def _out_of_bag_losses(
    series: Series, counts: np.ndarray, spans: Sequence[float]
) -> np.ndarray:
    in_bag = counts > 0
    if in_bag.all():
        return np.full(len(spans), np.nan)
    sample = Series(series.x[in_bag], series.y[in_bag], counts[in_bag].astype(float))
    fits = np.array([sample.smooth(series.x[~in_bag], span)[:, 0] for span in spans])
    return np.sqrt(np.mean((fits - series.y[~in_bag]) ** 2, axis=1))


def span_sweep(
    spark: SparkSession,
    series: Series,
    spans: Sequence[float] = SPANS,
    n_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return each span's out-of-bag RMSE, averaged over bootstrap resamples of the weeks.

    Resamples are distributed across tasks, and all spans are evaluated on the same resamples.
    """

    def compute_losses(resample_ids: np.ndarray) -> np.ndarray:
        resamples = (
            resample_counts(len(series.x), seed, int(resample_id))
            for resample_id in resample_ids[:, 0]
        )
        return np.array(
            [_out_of_bag_losses(series, counts, spans) for counts in resamples]
        )

    n_tasks = min(n_resamples, spark.sparkContext.defaultParallelism)
    trials = spark.range(0, n_resamples, 1, n_tasks).select(
        F.posexplode(
            map_vector_batches(F.array(F.col("id").cast("double")), compute_losses)
        ).alias("step", "loss")
    )
    span = F.get(F.lit(list(spans)), F.col("step"))
    loss_curve = trials.groupBy("step").agg(
        span.alias("span"), F.avg(F.when(~F.isnan("loss"), F.col("loss"))).alias("rmse")
    )
    return mark_best(loss_curve, "rmse", "step")
