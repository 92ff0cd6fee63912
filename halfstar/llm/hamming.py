"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into parts, each with a threshold (-1 skips the part). If ``threshold + 1`` sums
to ``max_distance + 1`` over all parts, any two matching fingerprints are within the threshold in at
least one part (Qin et al., 2018). Each fingerprint is indexed by its value in every part, and
probes with the thresholds that minimize its estimated candidate count. Grouping correlated bits
confines skew to a few parts, which the threshold allocation can then avoid.

If a fingerprint falls in hot buckets in every part, it enumerates and probes all of its possible
neighbours instead. This bounds its work regardless of bucket size, without missing any edges.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.vectors import compute_r_factor
from halfstar.llm.batches import (
    BatchIterator,
    hash_to_bucket,
    mix_hash64,
    concat_ranges,
    chunk_by_size,
    rebatch_by_key,
)
from halfstar.llm.components import COMPONENT_SCHEMA, build_star_edges

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64
MAX_PROBES = 4096
# Number of largest buckets whose exact sizes are tracked; the rest are assumed to be average.
KNOWN_BUCKETS = 1 << 16
TILE_ENTRIES = 256
CELLS_PER_STEP = 1 << 20


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, num_flipped) for num_flipped in range(radius + 1))


def part_count(n: int, max_distance: int) -> int:
    """Return the cheapest part count for ``n`` uniform fingerprints; it decreases as ``n`` grows."""

    def estimate_cost(num_parts: int) -> float:
        bits = math.ceil(BITS / num_parts)
        ball_sizes = [
            _hamming_ball_size(bits, (max_distance - part) // num_parts)
            for part in range(num_parts)
        ]
        return (
            sum(ball_sizes) * (PROBE_COST + n / 2**bits)
            if ball_sizes[0] <= MAX_PROBES
            else math.inf
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def partition_bits_by_correlation(
    correlation: np.ndarray, count: int
) -> list[list[int]]:
    """Build near-equal-sized parts by greedily adding the most correlated unassigned bit."""
    abs_correlation = np.abs(correlation)
    unassigned = list(range(BITS))
    parts = []
    for size in map(len, np.array_split(unassigned, count)):
        part = []
        while len(part) < size:
            part.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(sorted(part))
    return parts


def _compute_bit_correlation(fingerprints_df: DataFrame, n: int) -> np.ndarray:
    bit_exprs = ", ".join(f"double(getbit(fingerprint, {bit}))" for bit in range(BITS))
    r_factor = compute_r_factor(
        fingerprints_df.selectExpr(f"array({bit_exprs}) AS bits"), "bits", BITS
    )
    moments = np.rint(r_factor.T @ r_factor) / n
    covariance = moments - np.outer(moments.diagonal(), moments.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each fingerprint's cheapest valid thresholds and their cost, by dynamic programming.

    ``costs[part, units, fingerprint]`` is the cost of the threshold ``units - 1``. The units across
    all parts must sum to ``costs.shape[1] - 1``.
    """
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        splits = [
            part_costs[: total + 1] + min_costs[total::-1]
            for total in range(len(part_costs))
        ]
        min_costs = np.array([split.min(axis=0) for split in splits])
        backpointers.append(np.array([split.argmin(axis=0) for split in splits]))
    indices = np.arange(costs.shape[2])
    remaining = np.full_like(indices, len(min_costs) - 1)
    units = []
    for backpointer in reversed(backpointers):
        units.append(backpointer[remaining, indices])
        remaining -= units[-1]
    return np.array([remaining, *reversed(units)]) - 1, min_costs[-1]


def _build_bitmask(bits: list[int] | tuple[int, ...]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


@dataclass(frozen=True)
class _BitPartition:
    """One part's bitmask, Hamming balls and bucket size statistics.

    ``balls[r]`` holds the XOR masks that flip at most ``r`` of the part's bits. ``sizes`` has one
    entry per ``known`` value, followed by a default for all other values.
    """

    mask: int
    balls: list[np.ndarray]
    known: pd.Index
    sizes: np.ndarray

    def _sizes(self, values: np.ndarray) -> np.ndarray:
        return self.sizes[self.known.get_indexer(values.ravel())].reshape(values.shape)

    def _tiles(self, values: np.ndarray) -> np.ndarray:
        return np.ceil(self._sizes(values) / TILE_ENTRIES).astype(np.int64)

    def _rows(
        self,
        fingerprints: np.ndarray,
        values: np.ndarray,
        tile: np.ndarray,
        is_probe: bool,
    ) -> pa.RecordBatch:
        cell = (
            mix_hash64(mix_hash64(values).view(np.int64) ^ self.mask).view(np.int64)
            + tile
        )
        probe_flags = np.full(len(fingerprints), is_probe)
        return pa.record_batch(
            {"cell": cell, "fingerprint": fingerprints, "is_probe": probe_flags}
        )

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate the cost of each threshold (rows, from -1) for each fingerprint (columns)."""
        costs = np.full((max_distance + 2, len(fingerprints)), np.inf)
        costs[0] = 0.0
        for radius, ball in enumerate(self.balls):
            num_candidates = self._sizes(
                (fingerprints & self.mask)[:, None] ^ ball
            ).sum(axis=1)
            costs[radius + 1] = PROBE_COST * len(ball) + num_candidates
        return costs

    def entries(self, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Build index entries, salting each fingerprint into one tile of its bucket."""
        values = fingerprints & self.mask
        return self._rows(
            fingerprints,
            values,
            hash_to_bucket(mix_hash64(fingerprints), self._tiles(values)),
            False,
        )

    def probes(self, fingerprints: np.ndarray, radius: int) -> pa.RecordBatch:
        """Build probes, replicating each fingerprint to all tiles of buckets within ``radius``."""
        ball = self.balls[radius]
        values = ((fingerprints & self.mask)[:, None] ^ ball).ravel()
        tile_counts = self._tiles(values)
        replicated = fingerprints.repeat(len(ball)).repeat(tile_counts)
        return self._rows(
            replicated,
            values.repeat(tile_counts),
            concat_ranges(0 * tile_counts, tile_counts),
            True,
        )


def _build_bit_partitions(
    fingerprints_df: DataFrame, n: int, max_distance: int
) -> list[_BitPartition]:
    """Build one ``_BitPartition`` per bit group, followed by one covering all bits."""
    bit_groups = partition_bits_by_correlation(
        _compute_bit_correlation(fingerprints_df, n), part_count(n, max_distance)
    )
    values = F.array(
        *(F.col("fingerprint").bitwiseAND(_build_bitmask(bits)) for bits in bit_groups)
    )
    buckets = fingerprints_df.select(
        F.posexplode(values).alias("part", "value")
    ).groupBy("part", "value")
    hot_buckets_df = buckets.count().where(F.col("count") > PROBE_COST // 4)
    largest_buckets = hot_buckets_df.orderBy(F.desc("count"), "part", "value").take(
        KNOWN_BUCKETS
    )
    parts = []
    for index, bits in enumerate([*bit_groups, list(range(BITS))]):
        flip_masks, balls = [], []
        for radius in range(max_distance + 1):
            if _hamming_ball_size(len(bits), radius) <= MAX_PROBES:
                flip_masks += map(_build_bitmask, combinations(bits, radius))
                balls.append(np.array(flip_masks, dtype=np.int64))
        known_sizes = {
            value: size for part, value, size in largest_buckets if part == index
        }
        sizes = np.array([*known_sizes.values(), n / 2 ** len(bits)])
        parts.append(
            _BitPartition(
                _build_bitmask(bits),
                balls,
                pd.Index(list(known_sizes), dtype="int64"),
                sizes,
            )
        )
    return parts


def _emit_entries_and_probes(
    all_parts: list[_BitPartition], max_distance: int, batches: BatchIterator
) -> BatchIterator:
    *parts, full_part = all_parts
    can_enumerate = max_distance < len(full_part.balls)
    enumeration_cost = (
        PROBE_COST * len(full_part.balls[-1]) if can_enumerate else math.inf
    )
    for batch in batches:
        column = batch["fingerprint"].to_numpy()
        for chunk in chunk_by_size(
            np.full(len(column), len(parts[0].balls[-1])), CELLS_PER_STEP
        ):
            fingerprints = column[chunk]
            radii, cost = allocate_thresholds(
                np.array([part.costs(fingerprints, max_distance) for part in parts])
            )
            should_enumerate = cost > enumeration_cost
            for part, part_radii in zip(parts, np.where(should_enumerate, -1, radii)):
                yield part.entries(fingerprints)
                for radius in np.unique(part_radii[part_radii >= 0]):
                    yield part.probes(fingerprints[part_radii == radius], radius)
            if can_enumerate:
                yield full_part.entries(fingerprints)
                yield full_part.probes(fingerprints[should_enumerate], max_distance)


def _verify_candidates(max_distance: int, batches: BatchIterator) -> BatchIterator:
    """Compare each cell's probes with its index entries, and yield the matches as star edges."""
    for batch in rebatch_by_key(batches, "cell"):
        cell, fingerprints, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        probes = fingerprints[is_probe]
        entries = fingerprints[~is_probe]
        starts = np.searchsorted(cell[~is_probe], cell[is_probe])
        sizes = np.searchsorted(cell[~is_probe], cell[is_probe], side="right") - starts
        for chunk in chunk_by_size(sizes, CELLS_PER_STEP):
            left = probes[chunk].repeat(sizes[chunk])
            right = entries[concat_ranges(starts[chunk], sizes[chunk])]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distance <= max_distance) & (left > right)
            yield build_star_edges(left[is_match], right[is_match])


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, n: int, max_distance: int
) -> DataFrame:
    """Return near-duplicate edges among ``n`` distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    if not n:
        return fingerprints_df.selectExpr(
            "fingerprint AS node", "fingerprint AS component"
        )
    index_and_probe = partial(
        _emit_entries_and_probes,
        _build_bit_partitions(fingerprints_df, n, max_distance),
        max_distance,
    )
    return (
        fingerprints_df.mapInArrow(
            index_and_probe, "cell bigint, fingerprint bigint, is_probe boolean"
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_verify_candidates, max_distance), COMPONENT_SCHEMA)
    )
