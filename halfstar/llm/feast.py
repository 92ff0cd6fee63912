"""Leading eigenpairs of a covariance matrix using FEAST contour integration (Polizzi, 2009).

The integral of ``(z - V)^-1`` around a circle projects onto the eigenvectors whose eigenvalues lie
inside it. A quadrature of that integral, with one complex solve per node, filters a few trial
vectors, and the Rayleigh-Ritz step extracts the eigenpairs. By Sylvester's law of inertia, the
pivot signs of ``V - shift`` count the eigenvalues on each side of a shift. These counts are used to
partition the spectrum into intervals solved by separate tasks, and to verify that no eigenpair was
missed.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark import SparkContext

SEED = 1
QUADRATURE_NODES = 8
MAX_PASSES = 30
EIGENPAIRS_PER_INTERVAL = 8
# Relative to the trace: the variance treated as zero, the residual below which an eigenpair is
# accepted, and the smallest spectral gap that can contain an interval boundary.
ZERO_VARIANCE_THRESHOLD = 1e-10
RESIDUAL_TOLERANCE = 1e-14
MIN_GAP = 1e-12
MIN_RELATIVE_GAP = 1e-4
BISECTION_STEPS = 24


@dataclass(frozen=True)
class InertiaCounter:
    """Counts a symmetric matrix's eigenvalues in linear time per shift, using tridiagonal form."""

    diagonal: np.ndarray
    beside: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Tridiagonalize a matrix with Householder reflections, which preserve its eigenvalues."""
        diagonal = []
        off_diagonal = [0.0]
        submatrix = matrix.copy()
        while len(submatrix) > 1:
            diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            off_diagonal.append(np.linalg.norm(reflector))
            if off_diagonal[-1]:
                reflector[0] += np.copysign(off_diagonal[-1], reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update_factors = np.stack(
                    [reflector, 2 * (product - (reflector @ product) * reflector)]
                )
                submatrix -= update_factors.T @ update_factors[::-1].copy()
        return cls(np.array([*diagonal, submatrix[0, 0]]), np.array(off_diagonal))

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), dtype=int)
        for diagonal, off_diagonal in zip(self.diagonal, self.beside):
            pivots = diagonal - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < 1e-100] = -1e-100
            counts += pivots > 0
        return counts

    def within(self, centre: float, radius: float) -> int:
        return int(
            np.subtract(*self.above(np.array([centre - radius, centre + radius])))
        )


class SpectralInterval(NamedTuple):
    """An interval containing ``count`` eigenvalues.

    ``trials`` is the subspace size: one trial vector per eigenvalue that passes the filter.
    """

    centre: float
    radius: float
    count: int
    trials: int


def find_leading_intervals(inertia: InertiaCounter, k: int) -> list[SpectralInterval]:
    """Partition the top ``k`` eigenvalues of a unit-trace matrix into intervals at spectral gaps."""
    ranks = np.arange(len(inertia.diagonal))
    low = np.full(len(ranks), MIN_GAP / 10)
    high = np.full(len(ranks), 2.0)
    for _ in range(BISECTION_STEPS):
        middle = np.sqrt(low * high)
        is_above = inertia.above(middle) > ranks
        low = np.where(is_above, middle, low)
        high = np.where(is_above, high, middle)
    gaps = low - np.append(high[1:], -1.0)
    split_points = np.flatnonzero(gaps > MIN_GAP + MIN_RELATIVE_GAP * low) + 1
    k = min(k, int((low > ZERO_VARIANCE_THRESHOLD).sum()))
    start = 0
    intervals = []
    while start < k:
        end = int(
            split_points[
                split_points.searchsorted(min(start + EIGENPAIRS_PER_INTERVAL, k))
            ]
        )
        margin = (high[start] - low[end - 1]) / 8 + MIN_RELATIVE_GAP * high[start]
        upper = high[start] + min(margin, gaps[start - 1] / 2)
        lower = low[end - 1] - min(margin, gaps[end - 1] / 2)
        centre, radius = (upper + lower) / 2, (upper - lower) / 2
        counts = (inertia.within(centre, scale * radius) for scale in (1, 2))
        intervals.append(SpectralInterval(centre, radius, *counts))
        start = end
    return intervals


def apply_spectral_projector(
    matrix: np.ndarray, trial_vectors: np.ndarray, centre: float, radius: float
) -> np.ndarray:
    """Filter the trial vectors by integrating along the contour with the trapezoidal rule.

    Only the upper semicircle is evaluated, since the lower one is its complex conjugate.
    """
    filtered = np.zeros_like(trial_vectors)
    identity = np.eye(len(matrix))
    for offset in radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    ):
        filtered += (
            offset
            * np.linalg.solve((centre + offset) * identity - matrix, trial_vectors)
        ).real
    return filtered / QUADRATURE_NODES


def compute_interval_eigenpairs(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval's eigenvalues in descending order, and unit eigenvectors as columns.

    Stops once two consecutive iterations find the number of eigenpairs given by the inertia count.
    """
    centre, radius, count, subspace_size = interval
    trial_vectors = np.random.default_rng(SEED).normal(
        size=(len(matrix), subspace_size)
    )
    prev_converged = False
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(
            apply_spectral_projector(matrix, trial_vectors, centre, radius)
        ).Q
        eigenvalues, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        trial_vectors = basis @ rotation
        residuals = np.linalg.norm(
            matrix @ trial_vectors - trial_vectors * eigenvalues, axis=0
        )
        accepted = np.flatnonzero(
            (np.abs(eigenvalues - centre) < radius) & (residuals < RESIDUAL_TOLERANCE)
        )[::-1]
        if prev_converged and len(accepted) == count:
            return eigenvalues[accepted], trial_vectors[:, accepted]
        prev_converged = len(accepted) == count
    raise ArithmeticError(f"found {len(accepted)} eigenvalues in {interval}")


def compute_top_eigenpairs(
    sc: SparkContext, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` eigenvalues in descending order, and unit eigenvectors as columns.

    Zero-variance directions are omitted. Each eigenvector's largest-magnitude entry is positive.
    """
    trace = np.trace(covariance)
    if trace <= 0 or k < 1:
        return np.zeros(0), np.zeros((len(covariance), 0))
    intervals = find_leading_intervals(InertiaCounter.of(covariance / trace), k)
    matrix_bc = sc.broadcast(covariance / trace)
    num_partitions = len(intervals)
    eigenpairs_rdd = sc.parallelize(intervals, num_partitions).map(
        lambda interval: compute_interval_eigenpairs(matrix_bc.value, interval)
    )
    eigenvalues, eigenvectors = (
        np.hstack(parts)[..., :k] for parts in zip(*eigenpairs_rdd.collect())
    )
    matrix_bc.unpersist()
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
    ]
    return eigenvalues * trace, eigenvectors * np.sign(largest_entries)
