"""Byte-pair encoding (BPE) as a constraint on adjacent pieces, for use in a left-to-right search.

Merging a text by rank gives the unique segmentation in which every adjacent pair is *stable*:
running BPE on the pair's characters alone reproduces the same two pieces (Berglund and van der
Merwe, 2023). Stability is checked by undoing the pair's merges in reverse order and testing at each
step for a merge across the boundary that would have been applied earlier.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from halfstar.llm.batches import mix_hash64

CACHE_BITS = 20
UNMERGED_RANK = -1


def _find_last_merge(piece: str, ranks: dict[str, int]) -> list[str] | None:
    """Return the parts joined by the final merge of ``piece``, or None if BPE cannot produce it."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = enumerate(map(str.__add__, parts, parts[1:]))
        _, pos = min(
            ((ranks[pair], pos) for pos, pair in pairs if pair in ranks),
            default=(0, None),
        )
        if pos is None:
            return None
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts if all(part in ranks for part in parts) else None


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules, indexed by piece id and by pair.

    For each id, ``made`` holds the rank of the merge that creates it and ``halves`` holds the two
    ids merged. ``pairs`` is sorted and ends with a sentinel, and ``pair_ranks`` holds each pair's
    merge rank. ``reachable`` is the set of ids that merging can produce.
    """

    made: np.ndarray
    halves: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    reachable: frozenset[int]

    @classmethod
    def of(cls, pieces: dict[int, tuple[str, float]], vocab_size: int) -> Self:
        """Build the table for ``vocab_size`` ids, merging ``pieces`` in descending score order."""
        piece_to_id = {piece: piece_id for piece_id, (piece, _) in pieces.items()}
        _, score_ranks = np.unique(
            [-score for _, score in pieces.values()], return_inverse=True
        )
        ranks = dict(zip(piece_to_id, score_ranks.tolist()))
        merge_ranks = np.full(vocab_size, UNMERGED_RANK)
        children = np.zeros((2, vocab_size), dtype=np.int64)
        pair_ranks = {vocab_size << 32: vocab_size}
        reachable = set()
        for piece, piece_id in piece_to_id.items():
            if (parts := _find_last_merge(piece, ranks)) is not None:
                reachable.add(piece_id)
            if parts and len(parts) == 2:
                merge_ranks[piece_id], children[:, piece_id] = ranks[piece], [
                    piece_to_id[part] for part in parts
                ]
                pair_ranks[piece_to_id[parts[0]] << 32 | piece_to_id[parts[1]]] = ranks[
                    piece
                ]
        return cls(
            merge_ranks,
            children,
            *np.array(sorted(pair_ranks.items())).T.copy(),
            frozenset(reachable),
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        """Fixed-size cache of recent pairs, with each pair's result stored in the lowest bit."""
        return np.full(1 << CACHE_BITS, -1)

    def stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the ``left, right`` id pairs that are stable."""
        pairs = left << 32 | right
        slots = (mix_hash64(pairs) >> (64 - CACHE_BITS)).view(np.int64)
        results = self._memo.take(slots) - 2 * pairs
        misses = np.flatnonzero(results >> 1 != 0)
        results[misses] = self._undo(left[misses], right[misses])
        self._memo[slots[misses]] = 2 * pairs[misses] + results[misses]
        return results == 1

    def _undo(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_stable = np.ones(len(left), bool)
        rows = np.arange(len(left))
        next_rank = len(self.made)
        while len(rows):
            pos = self.pairs.searchsorted(boundary_pair := left << 32 | right)
            crosses_boundary = (self.pairs[pos] == boundary_pair) & (
                self.pair_ranks[pos] < next_rank
            )
            is_stable[rows[crosses_boundary]] = False
            is_pending = ~crosses_boundary & (
                np.maximum(self.made[left], self.made[right]) > UNMERGED_RANK
            )
            rows = rows[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            # When ranks tie, the leftmost merge is applied first.
            left_is_later = self.made[left] > self.made[right]
            next_rank = np.where(left_is_later, self.made[left], self.made[right] + 1)
            left = np.where(left_is_later, self.halves[1, left], left)
            right = np.where(left_is_later, right, self.halves[0, right])
        return is_stable

    @cached_property
    def _as_lists(self) -> tuple[list[int], list[list[int]], dict[int, int]]:
        pair_ranks = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
        return self.made.tolist(), self.halves.tolist(), pair_ranks

    def is_stable(self, left: int, right: int) -> bool:
        """Return whether a single pair is stable; the scalar version of ``stable``."""
        merge_ranks, (left_children, right_children), pair_ranks = self._as_lists
        next_rank = len(merge_ranks)
        while pair_ranks.get(left << 32 | right, next_rank) >= next_rank:
            if merge_ranks[left] == merge_ranks[right] == UNMERGED_RANK:
                return True
            if merge_ranks[left] > merge_ranks[right]:
                next_rank = merge_ranks[left]
                left = right_children[left]
            else:
                next_rank = merge_ranks[right] + 1
                right = left_children[right]
        return False
