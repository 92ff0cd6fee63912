"""Character shingling and MinHash LSH candidate generation for Jaccard similarity.

Signatures use one-permutation hashing: each shingle is hashed once, the hash selects a bin, and
each bin keeps its minimum. Empty bins are densified by copying from other bins in a fixed random
order, similar to Shrivastava (2017).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from halfstar.llm.batches import mix_hash64

SEED = 1
# Odd 32-bit multipliers: the golden ratio constant and the MurmurHash3 finalizer constants.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
MIX_MULTIPLIERS = np.uint32([0x85EBCA6B, 0xC2B2AE35])
EMPTY_HASH = np.iinfo(np.uint32).max
# The top bits of a bin's value are reserved to record which densification passes copied it.
VALUE_BITS = 24


@dataclass(frozen=True)
class MinHashSimilarity:
    """MinHash LSH settings and hashing for near-duplicate line detection.

    Two lines match if the Jaccard similarity of their ``shingle_chars``-character shingles is at
    least ``threshold``. The number of bands, each of ``band_rows`` hashes, is chosen to achieve
    ``recall`` for pairs exactly at the threshold and to find nearly all pairs above it. More rows
    per band require more bands but give fewer false positives. A line shorter than one shingle
    only matches identical lines.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    band_rows: int = 8
    recall: float = 0.99

    @property
    def bands(self) -> int:
        miss_prob = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @cached_property
    def _lenders(self) -> np.ndarray:
        """The source bin for each bin (column) in each densification pass (row)."""
        bins = np.tile(np.arange(self.bands * self.band_rows), (32 - VALUE_BITS, 1))
        return np.random.default_rng(SEED).permuted(bins, axis=1)

    def _characters(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points and the line index of the shingle starting at each.

        Positions too close to the end of a line to start a shingle get the sentinel ``len(lines)``.
        """
        padding = "\n" * (self.shingle_chars - 1)
        code_points = np.frombuffer(
            ("".join(lines) + padding).encode("utf-32-le"), np.uint32
        )
        lengths = np.fromiter(map(len, lines), np.int64)
        line_ids = np.full((len(lines), 2), len(lines), dtype=np.int32)
        line_ids[:, 0] = np.arange(len(lines))
        counts = np.column_stack(
            [lengths - len(padding), np.full_like(lengths, len(padding))]
        )
        return code_points, line_ids.ravel().repeat(counts.ravel())

    def band_keys(self, lines: list[str]) -> np.ndarray:
        """Return an LSH key per line (row) and band (column). Each line must contain a shingle."""
        code_points, line_ids = self._characters(lines)
        hashes = code_points[: len(line_ids)].copy()
        n_bins = self._lenders.shape[1]
        for offset in range(1, self.shingle_chars):
            hashes *= GOLDEN_RATIO_32
            hashes += code_points[offset : offset + len(line_ids)]
        for multiplier in MIX_MULTIPLIERS:
            hashes ^= hashes >> 15
            hashes *= multiplier
        flat_indices = ((hashes >> 16) * n_bins >> 16).view(np.int32) * (
            len(lines) + 1
        ) + line_ids
        signatures = np.full((n_bins, len(lines) + 1), EMPTY_HASH, dtype=np.uint32)
        np.minimum.at(
            signatures.ravel(),
            flat_indices.astype(np.intp),
            hashes * GOLDEN_RATIO_32 >> 32 - VALUE_BITS,
        )
        # Densify empty bins. Copied values can be copied again, so each pass doubles the number
        # of reachable bins.
        for bit, source_bins in enumerate(self._lenders, start=VALUE_BITS):
            np.minimum(
                signatures,
                signatures[source_bins] | np.uint32(1 << bit),
                out=signatures,
            )
        weights = mix_hash64(np.arange(1, n_bins + 1))[:, None] | np.uint64(1)
        return (
            (signatures * weights)
            .reshape(self.band_rows, self.bands, -1)
            .sum(axis=0)
            .T[:-1]
        )

    def shingles(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free shingle id and the line index for every shingle occurrence."""
        code_points, line_ids = self._characters(lines)
        char_ranks = np.cumsum(np.bincount(code_points) > 0)
        digits = char_ranks[code_points] - 1
        base = int(char_ranks[-1])
        shingle_ids = digits[: len(line_ids)]
        id_limit = base
        for offset in range(1, self.shingle_chars):
            if id_limit * base >= 2**63:
                shingle_ids, id_limit = pd.factorize(shingle_ids)[0], len(shingle_ids)
            shingle_ids = shingle_ids * base + digits[offset : offset + len(line_ids)]
            id_limit = id_limit * base
        is_shingle = line_ids < len(lines)
        return shingle_ids[is_shingle], line_ids[is_shingle]

    def shingle_hashes(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingles``, but return 64-bit hashes that are stable across batches."""
        code_points, line_ids = self._characters(lines)
        hashes = np.zeros(len(line_ids), dtype=np.uint64)
        for offset in range(self.shingle_chars):
            hashes = mix_hash64(hashes + code_points[offset : offset + len(line_ids)])
        is_shingle = line_ids < len(lines)
        return hashes.view(np.int64)[is_shingle], line_ids[is_shingle]
