"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from leaktrace.llm.arrays import (
    byte_windows,
    from_string_array,
    list_parent_indices,
    lengths_to_offsets,
    concat_ranges,
)

# 2**64 divided by the golden ratio: an odd multiplier that spreads small differences over the high bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(separators: str, *character_groups: str) -> np.ndarray:
    """Build a byte class lookup table for tokenisation.

    ``separators`` are dropped, and a run of characters from one of the ``character_groups`` forms a separate word.
    """
    byte_classes = np.ones(256, np.uint8)
    byte_classes[list(separators.encode("ascii"))] = 0
    for class_id, characters in enumerate(character_groups, 2):
        byte_classes[list(characters.encode("ascii"))] = class_id
    return byte_classes


WHITESPACE_BYTE_CLASSES = build_byte_classes(string.whitespace)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array, byte_classes: np.ndarray = WHITESPACE_BYTE_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, and the per-text offsets."""
    data, offsets = from_string_array(texts)
    class_ids = np.frombuffer(
        data.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[word_indices]
    return _hash_spans(
        data, starts, boundaries[word_indices + 1] - starts
    ), np.searchsorted(starts, offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in eight-byte chunks. Most words fit in the first chunk."""
    windows = byte_windows(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        windows[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(extra_chunk_counts)[:-1],
    )
    return hashes


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of ``width`` words. Shorter non-empty texts are padded to a single n-gram."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:num_windows]
    for shift in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + num_windows]
    ngram_counts = np.maximum(lengths + pad_lengths - width + 1, 0)
    return mix64(
        hashes[
            concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], ngram_counts)
        ]
    ), lengths_to_offsets(ngram_counts)


def sort_and_dedup_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    parent_indices = list_parent_indices(offsets)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (
        parent_indices[1:] != parent_indices[:-1]
    )
    return values[is_first], lengths_to_offsets(is_first)[offsets]
