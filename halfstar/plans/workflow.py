"""Orchestrate all stages, from zipped exports to the holdout score."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import clamp
from halfstar.functions.stats import double, rmse
from halfstar.operators.evaluation import uncorrected_prediction
from halfstar.operators.model import RatingModel
from halfstar.operators.split import SEED
from halfstar.plans.evaluate import evaluate
from halfstar.plans.explore import explore
from halfstar.plans.factorize import factorize
from halfstar.plans.fit import tune_and_fit
from halfstar.plans.prepare import prepare
from halfstar.plans.score import score
from halfstar.plans.stages import Stage, fingerprint, publish_once
from halfstar.session import run_concurrently
from halfstar.sources.archives import read_archives
from halfstar.storage.versions import Version


@dataclass(frozen=True)
class Workflow:
    """A resumable pipeline that writes each stage to its own directory under ``output``.

    Accessing a stage's result runs it lazily, after its upstream stages. A stage that already
    completed with the same inputs is reused, so an interrupted run resumes where it stopped.
    Changing the archives or the seed reruns all stages.
    """

    spark: SparkSession
    archives: str
    output: str
    seed: int = SEED
    archive_format: str = "parquet"

    @cached_property
    def prepared(self) -> Version:
        def prepare_stage(out: Version) -> None:
            prepare(
                read_archives(self.spark, self.archives, self.archive_format),
                out,
                self.seed,
            )

        inputs = {"files": fingerprint(self.spark, self.archives), "seed": self.seed}
        return publish_once(
            self.spark, f"{self.output}/prepare", prepare_stage, **inputs
        )

    @cached_property
    def explored(self) -> Version:
        return self._after(
            self.prepared, "explore", partial(explore, self._train, self._catalog)
        )

    @cached_property
    def fitted(self) -> Version:
        stage = partial(tune_and_fit, self._train, self._catalog, seed=self.seed)
        return self._after(self.prepared, "fit", stage)

    @cached_property
    def scored(self) -> Version:
        stage = partial(
            score, self.fitted, self.prepared.read("holdout"), self._catalog
        )
        return self._after(self.fitted, "score", stage)

    @cached_property
    def evaluated(self) -> Version:
        return self._after(
            self.scored, "evaluate", partial(evaluate, self.scored, self._catalog)
        )

    @cached_property
    def factorized(self) -> Version:
        def residuals_stage(out: Version) -> None:
            out.write("residuals", RatingModel.load(self.fitted).residuals(self._train))

        residuals = self._after(self.fitted, "residuals", residuals_stage)
        return self._after(residuals, "factorize", partial(factorize, residuals))

    def run(self) -> DataFrame:
        """Prepare, explore, fit, score and evaluate; return counts, hyperparameters and RMSEs."""
        n_train = self._train.count()
        run_concurrently(self.spark, [lambda: self.evaluated, lambda: self.explored])
        model = RatingModel.load(self.fitted)
        mu = double(model.biases.mu)
        rating = F.col("rating")
        # Every holdout user and movie appears in train, so the model's counts cover both splits.
        return self.scored.read("predictions").agg(
            (F.count("*") + n_train).alias("n_ratings"),
            F.lit(model.biases.users.rows).cast("bigint").alias("n_users"),
            F.lit(model.biases.items.rows).cast("bigint").alias("n_items"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_holdout"),
            F.count_if(F.isnull("prediction")).alias("n_unscored"),
            mu.alias("mu"),
            double(model.biases.lam).alias("lam"),
            double(model.curve.span).alias("span"),
            rmse(F.col("prediction") - rating).alias("rmse"),
            rmse(clamp(uncorrected_prediction(model)) - rating).alias(
                "rmse_uncorrected"
            ),
            rmse(mu - rating).alias("rmse_mean_only"),
        )

    @property
    def _train(self) -> DataFrame:
        return self.prepared.read("train")

    @property
    def _catalog(self) -> DataFrame:
        return self.prepared.read("catalog")

    def _after(self, upstream: Version, name: str, stage: Stage) -> Version:
        inputs = {"version": upstream.name, "made_from": upstream.notes["inputs"]}
        return publish_once(self.spark, f"{self.output}/{name}", stage, **inputs)
