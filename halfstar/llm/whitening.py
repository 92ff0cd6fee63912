"""PCA whitening of embeddings: center, project onto the principal axes, scale to unit variance.

Each task sums the moments of its partition, and the partial sums are combined with ``treeReduce``.
Only a dimensions-by-dimensions matrix reaches the driver, regardless of the number of vectors.
``feast`` computes its eigenpairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import BatchIterator, sizes_to_offsets
from halfstar.llm.feast import compute_top_eigenpairs
from halfstar.storage.scratch import materialize
from halfstar.storage.versions import Version

# The covariance matrix is broadcast and takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096
ENTRIES_PER_TASK = 1 << 19


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.array_size(vector) > 0) & all_finite, F.lit(False))


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(-1, dimensions)


@dataclass(frozen=True)
class FitDataset:
    """A materialized table of ``n`` distinct ``vector`` values, each of length ``dimensions``."""

    table: DataFrame
    n: int
    dimensions: int

    @classmethod
    def of(cls, rows: DataFrame, column: str = "embedding") -> Self:
        """Build a dataset from the distinct valid vectors of the most common length.

        Ties go to the longer length. Deduplication also runs map-side, so even a vector that makes
        up a third of the rows does not skew the shuffle.
        """
        vectors = rows.select(F.col(column).alias("vector")).filter(
            is_valid_vector(F.col("vector"))
        )
        distinct_df = materialize(vectors.distinct())
        length = F.array_size("vector")
        length_counts = distinct_df.groupBy(length.alias("dimensions")).agg(
            F.count("*").alias("n")
        )
        n, dimensions = length_counts.agg(F.max(F.struct("n", "dimensions"))).first()[
            0
        ] or (0, 0)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors of {dimensions} entries are longer than {MAX_DIMENSIONS}"
            )
        # Every task returns a full matrix, so use only as many partitions as the data needs.
        num_partitions = 1 + n * dimensions // ENTRIES_PER_TASK
        return cls(
            distinct_df.filter(length == dimensions).coalesce(num_partitions),
            n,
            dimensions,
        )

    def mean_of(self, total: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the per-vector mean of a statistic that ``total`` sums over a matrix's rows."""
        dimensions = self.dimensions
        shape = total(np.zeros((0, self.dimensions))).shape
        if not self.n:
            return np.zeros(shape)

        def sum_partition(batches: BatchIterator) -> BatchIterator:
            batch_sums = (
                total(_as_matrix(batch["vector"], dimensions)) for batch in batches
            )
            yield pa.record_batch({"sum": [sum(batch_sums, np.zeros(shape)).tobytes()]})

        sums = self.table.mapInArrow(sum_partition, "sum binary").rdd.map(
            lambda row: np.frombuffer(*row)
        )
        return sums.treeReduce(np.add, depth=3).reshape(shape) / self.n

    def covariance_of(
        self, transform: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the population covariance (divisor ``n``) of the transformed vectors.

        ``transform`` should roughly center the vectors. A column of ones is prepended to measure
        any remaining mean, which is then subtracted.
        """

        def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(block)), transform(block)])
            return augmented.T @ augmented

        moments = self.mean_of(compute_gram_matrix)
        return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of ``components`` are unit vectors, and ``variances`` holds the variance along each.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)

    def save(self, version: Version) -> None:
        """Save the model so that later vectors can be whitened in the same basis."""
        params = {
            "dimension": np.arange(len(self.mean)),
            "mean": self.mean,
            "loadings": pa.array(list(self.components), pa.list_(pa.float64())),
        }
        version.write("whitening", version.spark.createDataFrame(pa.table(params)))
        version.notes.update(
            variances=self.variances.tolist(), total_variance=self.total_variance
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        params = version.read("whitening").toArrow().sort_by("dimension")
        variances = np.array(version.notes["variances"])
        loadings = params["loadings"].combine_chunks().flatten().to_numpy()
        components = loadings.reshape(len(params), len(variances))
        return cls(
            params["mean"].to_numpy(),
            components,
            variances,
            version.notes["total_variance"],
        )


def identity_error(model: WhiteningModel, dataset: FitDataset) -> float:
    """Measure the maximum absolute deviation of the whitened covariance from the identity."""
    error = dataset.covariance_of(model.apply) - np.eye(len(model.variances))
    return float(np.abs(error).max(initial=0.0))


def fit_whitening(
    dataset: FitDataset, n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with the top ``n_components`` principal components (default: all).

    Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct vectors
    yield no components. Components with equal variances form an arbitrary orthonormal basis of
    their eigenspace.
    """
    mean = dataset.mean_of(lambda block: block.sum(axis=0))
    covariance = dataset.covariance_of(lambda block: block - mean)
    k = dataset.dimensions if n_components is None else n_components
    variances, components = compute_top_eigenpairs(
        dataset.table.sparkSession.sparkContext, covariance, k
    )
    return WhiteningModel(mean, components, variances, float(np.trace(covariance)))


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, with one coordinate per model component.

    The result is null if the vector is null, empty, does not match the model's input length, or has
    a null or non-finite element. Duplicate rows and other columns are preserved.
    """
    dimensions, n_components = model.components.shape

    @F.arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        offsets = sizes_to_offsets(
            np.asarray(vectors.is_valid()) * n_components
        ).astype(np.int32)
        values = model.apply(_as_matrix(vectors, dimensions)).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    vector = F.col(column)
    is_valid = is_valid_vector(vector) & (F.array_size(vector) == dimensions)
    return rows.withColumn("whitened", whiten_udf(F.when(is_valid, vector)))
