"""Randomly rotated and shifted Hilbert curves that map vectors to locality-preserving keys."""

from dataclasses import dataclass
from typing import Self

import numpy as np

NUM_AXES = 9
BITS_PER_AXIS = 7
# Maximum grid shift, as a fraction of the data range.
MAX_SHIFT = 0.3


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (column), using the method of Skilling (2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_set = -(axis >> level & 1)
            swap_mask = (axes[0] ^ axis) & lower_mask & ~is_set
            axes[0] ^= swap_mask | lower_mask & is_set
            axis ^= swap_mask
    keys = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with a projection onto standardised axes and a grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> Self:
        """Generate ``num_curves`` random curves, scaled so that ``sample`` fills each grid evenly."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        rotations = np.linalg.qr(
            rng.normal(size=(num_curves, max(num_dims, NUM_AXES), NUM_AXES))
        ).Q
        rotations = rotations[:, :num_dims]
        stddev = np.maximum((sample @ rotations).std(axis=1, keepdims=True), 1e-12)
        shifts = rng.uniform(0, MAX_SHIFT, (num_curves, 1, NUM_AXES))
        return cls(sample.mean(axis=0), rotations / stddev, shifts)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each point (row) on each curve (column)."""
        # This sigmoid approximates the normal CDF and does not require bounded inputs.
        uniform_coords = 0.5 + 0.5 * np.tanh(
            0.85 * (points - self.centre) @ self.projections
        )
        cells = (uniform_coords + self.shifts) / (1 + MAX_SHIFT) * (1 << BITS_PER_AXIS)
        return compute_hilbert_keys(
            cells.T.reshape(NUM_AXES, -1), BITS_PER_AXIS
        ).reshape(len(points), -1)
