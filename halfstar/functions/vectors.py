"""NumPy operations on columns of short, fixed-length ``array<double>`` vectors, per Arrow batch."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COLLECTED_FACTORS = 256


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def map_vector_batches(
    vectors: Column, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to each batch, with one vector per matrix row."""

    @F.arrow_udf("array<double>")
    def map_batch(batch: pa.Array) -> pa.Array:
        result = func(_as_matrix(batch))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return map_batch(vectors)


def compute_r_factor(df: DataFrame, column: str, width: int) -> np.ndarray:
    """Compute the square ``R`` factor of ``M = QR``, where ``column`` holds the rows of ``M``.

    ``R`` expresses the columns of ``M`` in an orthonormal basis, so it preserves norms and angles
    to full precision, whereas the Gram matrix ``M'M`` loses half the significant digits. Uses
    tall-skinny QR (Demmel et al., 2012): each task reduces its rows to one factor, with an extra
    reduction step when there are many partitions.
    """

    def factorize(blocks: Iterable[pa.Array]) -> np.ndarray:
        r_factor = np.zeros((width, width))
        for block in filter(len, blocks):
            r_factor = np.linalg.qr(np.vstack([r_factor, _as_matrix(block)]), mode="r")
        return r_factor

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"row": factorize(batch.column(0) for batch in batches).tolist()}
        )

    factors = df.select(column).mapInArrow(reduce_partition, "row array<double>")
    if df.rdd.getNumPartitions() > MAX_COLLECTED_FACTORS:
        factors = factors.repartition(MAX_COLLECTED_FACTORS).mapInArrow(
            reduce_partition, factors.schema
        )
    return factorize(factors.toArrow()["row"].chunks)


def deterministic_noise(key: str, *seed: int) -> Column:
    """Return a pseudorandom value in [-1, 1] that depends only on the key and the seed."""
    return F.xxhash64(F.col(key), *map(F.lit, seed)) / float(2**63)
