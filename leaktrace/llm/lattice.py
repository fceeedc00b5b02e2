"""Tokenization lattice construction and path search, using a suffix array to find all piece matches in a text.

A text is an array of positive symbols. Symbol 0 never occurs in a piece, so it acts as a separator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from leaktrace.llm.arrays import concat_ranges, run_offsets

_PIECE_BITS = 24


def _pack_columns(columns: list[np.ndarray], bits: int) -> np.ndarray:
    packed = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        packed <<= bits
        packed |= column
    return packed


def find_piece_matches(
    text: np.ndarray, pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and row index of every match of ``pieces``, whose rows are zero-padded symbols.

    Each pass sorts the suffixes by as many symbols as fit in one integer, until every piece is resolved. After each
    pass, two binary searches narrow the range of suffixes that start with each piece.
    """
    # Assign dense IDs to the symbols present in this text so that more of them fit in a sort key.
    is_present = np.bincount(text, minlength=pieces.max() + 1) > 0
    is_present[0] = True
    dense_ids = np.cumsum(is_present) - 1
    rows = np.flatnonzero(is_present[pieces].all(axis=1))
    bits = max(int(dense_ids[-1]).bit_length(), 1)
    width = (62 - len(text).bit_length()) // bits
    lengths = np.count_nonzero(pieces[rows], axis=1)
    pieces = np.pad(dense_ids[pieces[rows]], ((0, 0), (0, width)))
    padded = np.pad(dense_ids[text], (0, pieces.shape[1] + width))
    packed_windows = _pack_columns(
        [padded[shift : len(padded) - width + shift] for shift in range(width)], bits
    )

    suffixes = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    low = np.zeros(len(rows), np.int64)
    high = np.full(len(rows), len(text))
    depth = 0
    while len(active := np.flatnonzero((lengths > depth) & (low < high))):
        keys = ranks << width * bits | packed_windows[suffixes + depth]
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        runs = run_offsets(keys)
        ranks = np.repeat(runs[:-1], np.diff(runs))
        lower_keys = low[active] << width * bits | _pack_columns(
            list(pieces[active, depth : depth + width].T), bits
        )
        depth += width
        upper_keys = lower_keys + (1 << bits * np.maximum(depth - lengths[active], 0))
        low[active], high[active] = np.searchsorted(keys, lower_keys), np.searchsorted(
            keys, upper_keys
        )
    return suffixes[concat_ranges(low, high - low)], np.repeat(rows, high - low)


class Lattice:
    """A graph over the ``size + 1`` positions of a text, with one edge per piece match. Every symbol needs an edge.

    Positions that no edge crosses split the text into independent segments. Edges are sorted by end offset within
    their segment, so one vectorized step relaxes that offset in all segments.
    """

    def __init__(
        self, size: int, starts: np.ndarray, pieces: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._lengths = lengths
        ends = starts + lengths[pieces]
        n_crossing = np.cumsum(
            np.bincount(starts + 1, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )
        self._is_cut = n_crossing == 0
        offsets = concat_ranges(0, np.diff(np.flatnonzero(self._is_cut)))
        sweep_order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
        )
        self._end_in_turn = sweep_order + 1
        sort_keys = np.zeros(size + 1, np.int64)
        sort_keys[self._end_in_turn] = np.arange(size) << _PIECE_BITS
        self._edges = sort_keys[ends] | pieces
        self._edges.sort()
        self._steps = np.searchsorted(
            self._edges, run_offsets(offsets[sweep_order]) << _PIECE_BITS
        )

    def _sweep(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self._steps.tolist()):
            edges = self._edges[start:stop]
            ends = self._end_in_turn[edges >> _PIECE_BITS]
            pieces = edges & (1 << _PIECE_BITS) - 1
            yield ends - self._lengths[pieces], ends, pieces

    def _traced(self, last_piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        on_path = np.zeros(len(last_piece), bool)
        ends = np.flatnonzero(self._is_cut)[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~self._is_cut[ends]]
        ends = np.flatnonzero(on_path)
        return ends, last_piece[ends]

    def best_path(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and pieces of the highest-scoring (Viterbi) path. Ties go to the longer last piece."""
        best_score = np.zeros(len(self._is_cut))
        last_piece = np.zeros(len(self._is_cut), np.int32)
        for starts, ends, pieces in self._sweep():
            path_scores = (
                np.where(self._is_cut[starts], 0, best_score[starts]) + scores[pieces]
            )
            best_edges = np.lexsort((starts, -path_scores, ends))[
                run_offsets(ends)[:-1]
            ]
            best_score[ends[best_edges]], last_piece[ends[best_edges]] = (
                path_scores[best_edges],
                pieces[best_edges],
            )
        return self._traced(last_piece)

    def allowed_path(
        self,
        is_valid_pair: Callable[[np.ndarray, np.ndarray], np.ndarray],
        sentinel: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and pieces of the unique path whose adjacent pieces all satisfy ``is_valid_pair``.

        ``sentinel`` must be a piece ID that any piece can follow.
        """
        last_piece = np.full(len(self._is_cut), sentinel, np.int32)
        for starts, ends, pieces in self._sweep():
            valid_edges = np.flatnonzero(is_valid_pair(last_piece[starts], pieces))
            last_piece[ends[valid_edges]] = pieces[valid_edges]
        return self._traced(last_piece)
