"""Build document shingle sets and prune those that cannot reach the Jaccard threshold with any other set.

A shingle is a word n-gram, stored as a 64-bit hash called a *token*. Words are split on ASCII whitespace, and only
ASCII letters are lowercased. A text shorter than the shingle width has a single token covering all its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from leaktrace.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    slice_batches,
    to_list_array,
)
from leaktrace.llm.documents import (
    doc_id,
    get_shuffle_partitions,
    text_hash,
    sanitize_text,
)
from leaktrace.llm.words import sort_and_dedup_lists, hash_ngrams, hash_words
from leaktrace.operators.joins import skew_join
from leaktrace.sources.workspace import materialize

# Each token partition is sorted in memory. This much text yields about a million tokens.
_TEXT_BYTES_PER_PARTITION = 6 << 20
_HASH_RANGE = 2**64 - 1
_SHARED_TOKEN_SENTINEL = 0


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order, and the per-text offsets."""
    tokens, offsets = hash_ngrams(*hash_words(pc.ascii_lower(texts)), width)
    return sort_and_dedup_lists(tokens.view(np.int64), offsets)


def _find_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and the text that owns each, or ``_SHARED_TOKEN_SENTINEL`` if shared."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    starts = run_offsets(tokens)[:-1]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return tokens[starts], np.where(
        min_owner == max_owner, min_owner, _SHARED_TOKEN_SENTINEL
    )


def _partition_by_range(
    keys: np.ndarray, values: np.ndarray, upper_bound: int, num_partitions: int
) -> pa.Table:
    """Pack sorted unsigned ``keys`` below ``upper_bound``, and their values, into one row per range partition."""
    partition_ids = (keys // -(-upper_bound // num_partitions)).view(np.int64)
    offsets = run_offsets(partition_ids)
    columns = [
        partition_ids[offsets[:-1]],
        to_list_array(keys.view(np.int64), offsets),
        to_list_array(values, offsets),
    ]
    return pa.table(columns, ["part", "keys", "values"])


def _flatten_partition(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(partition["keys"]).to_numpy(),
        pc.list_flatten(partition["values"]).to_numpy(),
    )


def _count_exclusive_tokens(
    texts: DataFrame, width: int, sample_fraction: Fraction
) -> DataFrame:
    """Count the tokens exclusive to each text within a ``sample_fraction`` of the hash range.

    Tokens are shuffled by token hash and counts by text hash, both packed into arrays. Tokens are deduplicated
    within each batch to limit skew: even the most frequent token is shuffled at most once per batch.
    """
    (total_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_partitions = max(
        get_shuffle_partitions(texts),
        math.ceil(total_bytes * sample_fraction / _TEXT_BYTES_PER_PARTITION),
    )
    upper_bound = max(1, math.floor(sample_fraction * _HASH_RANGE))

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, offsets = hash_ngrams(
                *hash_words(pc.ascii_lower(batch["text"])), width
            )
            owners = np.repeat(batch["text_hash"].to_numpy(), np.diff(offsets))
            sampled = np.flatnonzero(tokens < upper_bound)
            yield from _partition_by_range(
                *_find_token_owners(tokens[sampled], owners[sampled]),
                upper_bound,
                num_partitions,
            ).to_batches()

    def count_exclusive(tokens: pa.Table) -> pa.Table:
        _, owners = _find_token_owners(*_flatten_partition(tokens))
        owners, counts = np.unique(
            owners[owners != _SHARED_TOKEN_SENTINEL].view(np.uint64), return_counts=True
        )
        return _partition_by_range(owners, counts, _HASH_RANGE, num_partitions)

    def sum_counts(partition: pa.Table) -> pa.Table:
        counts = pa.table(_flatten_partition(partition), ["text_hash", "private"])
        return counts.group_by("text_hash", use_threads=False).aggregate(
            [("private", "sum")]
        )

    packed_schema = "part long, keys array<long>, values array<long>"
    partial_counts = (
        texts.drop("doc_id")
        .mapInArrow(partition_tokens, packed_schema)
        .groupBy("part")
        .applyInArrow(count_exclusive, packed_schema)
    )
    return (
        partial_counts.groupBy("part")
        .applyInArrow(sum_counts, "text_hash long, private_sum long")
        .toDF("text_hash", "private")
    )


def describe_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's shingle set ``size`` and 128-bit ``fingerprint``, plus ``tokens`` for match candidates.

    A set cannot reach the Jaccard ``threshold`` with another if more than ``1 - threshold`` of its tokens are
    exclusive to its text. Sampling twice that fraction of all tokens is enough to prune most texts. Unsampled
    tokens are treated as shared, so pruning produces no false negatives.
    """
    max_distance = 1 - threshold

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, offsets = build_shingle_sets(batch["text"], width)
            sizes = np.diff(offsets)
            is_candidate = (
                batch["private"].to_numpy() * max_distance.denominator
                <= sizes * max_distance.numerator
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "size": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(tokens[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                    "tokens": to_list_array(
                        tokens[np.repeat(is_candidate, sizes)],
                        lengths_to_offsets(sizes * is_candidate),
                    ),
                }
            )

    texts = docs.select(doc_id(), sanitize_text(), text_hash())
    exclusive_counts = materialize(
        _count_exclusive_tokens(texts, width, min(2 * max_distance, Fraction(1)))
    )
    texts_with_counts = skew_join(
        texts, exclusive_counts, ["text_hash"], "left"
    ).fillna({"private": 0})
    schema = (
        "doc_id long, text_hash long, size long, fingerprint binary, tokens array<long>"
    )
    return texts_with_counts.mapInArrow(describe_batches, schema)
