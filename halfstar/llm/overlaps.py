"""Exact Jaccard similarity join on shingle sets, using prefix filtering (Xiao and others, 2008).

Shingles are ordered rarest first. The overlap of two sets is bounded by the number of shingles each
has left from their first shared one, so each position in a set has a ``reach``: the size of the
largest set that could still meet the threshold. Only a short prefix of each set can produce a
match. Lines that share only template shingles first overlap too late to be similar, and are never
compared.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from halfstar.llm.batches import (
    sizes_to_offsets,
    find_run_starts,
    concat_ranges,
    chunk_by_size,
    count_by_key,
)
from halfstar.llm.components import build_star_edges

LOW_32_MASK = (1 << 32) - 1
# Rounding tolerance for the filters, so only the exact check can reject a pair at the threshold.
EPSILON = 1e-6
PAIRS_PER_CHUNK = 1 << 18
SHINGLES_PER_CHUNK = 1 << 20
SKETCH_WORDS = 8


class PrefixEntries(NamedTuple):
    """One entry per prefix shingle, with its line's size and maximum match size (``reach``)."""

    line: np.ndarray
    rank: np.ndarray
    size: np.ndarray
    reach: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingle counts per line, and sorted ``line << 32 | rank`` entries.

    Shingles are ranked by ascending frequency. Those that occur in only one line have no entry.
    """

    sizes: np.ndarray
    entries: np.ndarray
    threshold: float

    @classmethod
    def of(
        cls,
        shingles: np.ndarray,
        line_ids: np.ndarray,
        tile_ids: np.ndarray,
        threshold: float,
    ) -> Self:
        """Build the sets from each shingle's line id and each line's tile id.

        Ids must be numbered in order. Shingles never match across tiles.
        """
        line_bits = len(tile_ids).bit_length()
        if shingles.max() >> 62 - line_bits:
            shingles = pd.factorize(shingles)[0]
        distinct_keys = count_by_key(shingles << line_bits | line_ids)[0]
        line = distinct_keys & (1 << line_bits) - 1
        counts = np.diff(
            find_run_starts(distinct_keys - line + tile_ids.take(line)),
            append=len(distinct_keys),
        )
        ranks = np.empty_like(counts)
        ranks[np.sort(counts << 32 | np.arange(len(counts))) & LOW_32_MASK] = np.arange(
            len(counts)
        )
        entries = (line << 32 | ranks.repeat(counts)).compress(
            (counts > 1).repeat(counts)
        )
        return cls(
            np.bincount(line, minlength=len(tile_ids)), np.sort(entries), threshold
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return self.entries.searchsorted(np.arange(len(self.sizes) + 1) << 32)

    def prefixes(self) -> PrefixEntries:
        ends = self._offsets[1:]
        n_shared = np.diff(self._offsets)
        min_overlap = np.ceil(self.threshold * self.sizes - EPSILON).astype(np.int64)
        lengths = (n_shared - min_overlap + 1).clip(0, n_shared)
        entry_idx = concat_ranges(ends - n_shared, lengths)
        line = np.arange(len(ends)).repeat(lengths)
        size = self.sizes.take(line)
        remaining = ends.take(line) - entry_idx
        reach = (
            np.floor(remaining * (1 + 1 / self.threshold) + EPSILON).astype(np.int64)
            - size
        )
        return PrefixEntries(
            line, self.entries.take(entry_idx) & LOW_32_MASK, size, reach
        )

    @cached_property
    def _sketches(self) -> np.ndarray:
        """XOR bitmap per line. Hamming distance is a lower bound on the symmetric difference."""
        word_idx = (self.entries >> 32) * SKETCH_WORDS + (
            self.entries >> 6
        ) % SKETCH_WORDS
        sketches = np.zeros(len(self.sizes) * SKETCH_WORDS, dtype=np.int64)
        np.bitwise_xor.at(sketches, word_idx, 1 << (self.entries & 63))
        return sketches.view(np.uint64).reshape(-1, SKETCH_WORDS)

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return intersection sizes by looking up each right line's entries in the left line."""
        starts = self._offsets.take(right)
        counts = np.diff(self._offsets).take(right)
        overlaps = np.zeros(len(left), dtype=np.int64)
        for chunk in chunk_by_size(counts, SHINGLES_PER_CHUNK):
            key_deltas = (left[chunk] - right[chunk] << 32).repeat(counts[chunk])
            lookup_keys = (
                self.entries.take(concat_ranges(starts[chunk], counts[chunk]))
                + key_deltas
            )
            found = (
                self.entries.take(self.entries.searchsorted(lookup_keys), mode="clip")
                == lookup_keys
            )
            overlaps[chunk] = np.diff(
                sizes_to_offsets(found).take(sizes_to_offsets(counts[chunk]))
            )
        return overlaps

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the line pairs whose exact Jaccard similarity meets the threshold."""
        total_size = self.sizes.take(left) + self.sizes.take(right)
        n_shared = np.diff(self._offsets)
        max_overlap = np.minimum(n_shared.take(left), n_shared.take(right))
        if len(left) > 2 * len(self.sizes):
            diff_bits = np.bitwise_count(self._sketches[left] ^ self._sketches[right])
            max_overlap = (
                n_shared.take(left)
                + n_shared.take(right)
                - diff_bits.sum(axis=1, dtype=int)
            ) // 2
        is_candidate = max_overlap / (total_size - max_overlap) >= self.threshold
        max_overlap[is_candidate] = self._overlaps(
            left[is_candidate], right[is_candidate]
        )
        return max_overlap / (total_size - max_overlap) >= self.threshold

    def components(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each line's connected component, given zero-based labels.

        Each prefix shingle probes a growing number of candidates per round. Candidates already in
        its component are skipped, so a cluster of near-duplicates costs about one check per line.
        """
        line, rank, size, reach = self.prefixes()
        # The smaller line of a similar pair has a reach of at least its own size.
        indexed = np.flatnonzero(reach >= size)
        probing = rank.argsort()
        probe_limit = 1
        while len(probing):
            keys = rank << 32 | labels.take(line)
            indexed = indexed.take(keys.take(indexed).argsort())
            probe_keys = keys.take(probing)
            bounds = (
                probe_keys & ~LOW_32_MASK,
                probe_keys,
                probe_keys + 1,
                probe_keys | LOW_32_MASK,
            )
            start, skip_from, skip_to, end = map(
                keys.take(indexed).searchsorted, bounds
            )
            n_skipped = skip_to - skip_from
            n_candidates = np.minimum(end - start - n_skipped, probe_limit)
            for chunk in chunk_by_size(n_candidates, PAIRS_PER_CHUNK):
                probe_idx = np.arange(chunk.start, chunk.stop).repeat(
                    n_candidates[chunk]
                )
                candidate_idx = concat_ranges(start[chunk], n_candidates[chunk])
                candidate_idx += (
                    candidate_idx >= skip_from.take(probe_idx)
                ) * n_skipped.take(probe_idx)
                left = probing.take(probe_idx)
                right = indexed.take(candidate_idx)
                size_ok = (size.take(left) <= reach.take(right)) & (
                    size.take(right) <= reach.take(left)
                )
                labels = self._united(
                    labels, line.take(left[size_ok]), line.take(right[size_ok])
                )
            probing = probing[end - start - n_skipped > probe_limit]
            probe_limit = 8 * probe_limit
        return labels

    def _united(
        self, labels: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        pairs = np.minimum(left, right) << 32 | np.maximum(left, right)
        pairs = count_by_key(pairs[labels.take(left) != labels.take(right)])[0]
        edges = pairs[self.alike(pairs >> 32, pairs & LOW_32_MASK)]
        star_edges = build_star_edges(labels[edges >> 32], labels[edges & LOW_32_MASK])
        min_labels = np.arange(len(labels))
        min_labels[star_edges["node"]] = star_edges["component"]
        return min_labels.take(labels)
