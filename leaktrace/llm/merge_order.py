"""Checks for which pieces can be adjacent in byte-pair encoding (BPE) output.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). This reduces iterative merging to choosing a path through the matching pieces.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from leaktrace.llm.words import GOLDEN_GAMMA

NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 21

# The successive outermost pieces at one end of a piece during merging. Each entry holds a piece ID and the highest
# merge rank applied up to and including the merge that replaces it.
Flank = list[list[int]]


def _flanks(
    piece: str, ids: Mapping[str, int], ranks: Mapping[str, int]
) -> tuple[Flank, Flank] | None:
    """Merge a piece's characters, lowest rank then leftmost first. Return its flanks, or None if it is unreachable."""
    symbols = list(piece)
    if not all(symbol in ids for symbol in symbols):
        return None
    left = [[ids[symbols[0]], -1]]
    right = [[ids[symbols[-1]], -1]]
    while len(symbols) > 1:
        rank, index = min(
            (ranks.get(a + b, NO_MERGE_RANK), index)
            for index, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == NO_MERGE_RANK:
            return None
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        for flank, boundary_index in ((left, 0), (right, len(symbols) - 1)):
            flank[-1][1] = max(flank[-1][1], rank)
            if index == boundary_index:
                flank.append([ids[symbols[index]], -1])
    left[-1][1] = right[-1][1] = NO_MERGE_RANK
    return left, right


class MergeOrder:
    """The BPE merge rules of a vocabulary. ``reachable`` lists the IDs of the pieces they can produce."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
        flanks = {
            piece_id: flank_pair
            for piece, piece_id in ids.items()
            if (flank_pair := _flanks(piece, ids, ranks))
        }
        self.reachable = sorted(flanks)

        max_depth = max(
            len(flank) for flank_pair in flanks.values() for flank in flank_pair
        )
        self._flanks = np.full((2, self._size, max_depth, 2), NO_MERGE_RANK, np.int32)
        self._flanks[:, :, 0, 0] = np.arange(self._size)
        for piece_id, flank_pair in flanks.items():
            for side, flank in enumerate(flank_pair):
                self._flanks[side, piece_id, : len(flank)] = flank

        merges = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs, self._ranks = np.array(
            [*merges, (self._size**2, NO_MERGE_RANK)]
        ).T.copy()
        self._memory: np.ndarray | None = None

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes back to the same pair. Recent results are cached."""
        if self._memory is None:
            self._memory = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = left_ids.astype(np.int64) * self._size + right_ids
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._memory[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = self._memory[slots[misses]] = 2 * pair_keys[
                misses
            ] + self._replay(left_ids[misses], right_ids[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay the merges on both sides of each boundary and return True where no merge across it takes priority."""
        is_valid = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_step, right_step = np.zeros((2, len(left_ids)), np.int64)
        while len(pending):
            left_piece, left_rank = self._flanks[1, left_ids[pending], left_step].T
            right_piece, right_rank = self._flanks[0, right_ids[pending], right_step].T
            pair_keys = left_piece.astype(np.int64) * self._size + right_piece
            indices = np.searchsorted(self._pairs, pair_keys)
            boundary_rank = np.where(
                self._pairs[indices] == pair_keys, self._ranks[indices], NO_MERGE_RANK
            )
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            advance_left = left_rank <= right_rank
            pending = pending[is_active]
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
        return is_valid
