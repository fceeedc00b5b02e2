"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Examples are hash-partitioned into shards. In each epoch, every shard runs FTRL over its examples starting from the
shared state, and the resulting deltas are averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010).
Only the optimizer state, whose size is fixed by the number of hash bits, is collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from leaktrace.llm.arrays import (
    list_parent_indices,
    lengths_to_offsets,
    run_offsets,
    slice_batches,
)
from leaktrace.llm.documents import doc_id, shuffles_freed_early, sanitize_text
from leaktrace.llm.labelled import sigmoid, filter_valid_examples
from leaktrace.llm.words import build_byte_classes, hash_ngrams, hash_words
from leaktrace.sources.workspace import (
    materialize,
    materialize_with_metric,
    scratch_space,
)

# Punctuation and line breaks are strong quality signals, so runs of them are treated as words.
_TOKEN_BYTE_CLASSES = build_byte_classes(string.whitespace, string.punctuation, "\n")
# The first indices are reserved for unhashed features: the intercept, the n-gram repetition rate (which no single
# n-gram captures), and one text length bucket per power of two.
_REPETITION, _LENGTHS, _RESERVED = 1, 2, 64
# Number of chunks that each shard's state delta is split into for aggregation.
_STATE_PARTITIONS = 64
# Each shard is stored as one row to avoid a shuffle per epoch, and holds up to roughly _SHARD_BYTES of text.
_SHARD_DTYPES = {
    "labels": np.int8,
    "sizes": np.int32,
    "indices": np.int32,
    "values": np.float32,
}
_SHARD_BYTES = 8 << 20


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` words into ``2**bits`` features."""

    bits: int = 18
    longest: int = 2

    @property
    def size(self) -> int:
        return _RESERVED + 2**self.bits

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR features as ``(indices, values, offsets)``. An n-gram's value is ``sqrt(count / word count)``."""
        words, word_offsets = hash_words(texts, _TOKEN_BYTE_CLASSES)
        lengths = np.diff(word_offsets)
        row_starts = np.arange(len(texts)) * self.size
        flat_indices = [
            row_starts,
            row_starts + _REPETITION,
            row_starts + _LENGTHS + np.frexp(lengths)[1],
        ]
        for width in range(1, self.longest + 1):
            hashes, offsets = hash_ngrams(words, word_offsets, width)
            flat_indices.append(
                list_parent_indices(offsets) * self.size
                + _RESERVED
                + (hashes >> 64 - self.bits).view(np.int64)
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        runs = run_offsets(flat_indices)
        rows, indices = np.divmod(flat_indices[runs[:-1]], self.size)
        values = np.where(
            indices < _RESERVED,
            1,
            np.sqrt(np.diff(runs) / np.maximum(lengths, 1)[rows]),
        )
        offsets = run_offsets(rows)
        values[indices == _REPETITION] = np.log(
            np.diff(runs[offsets]) / np.diff(offsets)
        )
        return indices.astype(np.int32), values.astype(np.float32), offsets


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties.

    The per-feature state is ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    hasher: NgramHasher
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        indices, values, offsets = self.hasher.features(texts)
        return sigmoid(np.add.reduceat(self.weights[indices] * values, offsets[:-1]))


def _build_shards(
    examples: DataFrame, hasher: NgramHasher, num_shards: int
) -> DataFrame:
    """Return one row per shard, with its examples in hash order, serialized as the ``_SHARD_DTYPES`` arrays."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        features = [
            hasher.features(batch["text"])
            for batch in slice_batches(shard.to_batches())
        ]
        indices, values, offsets = zip(*features, strict=True)
        arrays = [shard["label"].chunks, list(map(np.diff, offsets)), indices, values]
        packed = [
            np.concatenate(chunks).astype(dtype)
            for chunks, dtype in zip(arrays, _SHARD_DTYPES.values(), strict=True)
        ]
        return pa.table([[array.tobytes()] for array in packed], list(_SHARD_DTYPES))

    sharded = examples.withColumn("turn", xxhash64("text", "label")).withColumn(
        "shard", pmod("turn", lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, ", ".join(f"{name} binary" for name in _SHARD_DTYPES)
    )


def _train_epoch(
    shards: DataFrame, ftrl: Ftrl, initial_state: np.ndarray
) -> np.ndarray:
    """Train one pass on each shard from ``initial_state`` (rows ``z`` and ``n``) and return the summed deltas."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            labels, sizes, indices, values = (
                np.frombuffer(shard[name].as_py(), _SHARD_DTYPES[name])
                for name in _SHARD_DTYPES
            )
            state = initial_state.copy()
            for label, (start, end) in zip(
                labels.tolist(), pairwise(lengths_to_offsets(sizes)), strict=True
            ):
                ftrl.update(*state, indices[start:end], values[start:end], label)
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(
                    (state - initial_state).ravel(), _STATE_PARTITIONS
                )
            ]
            yield pa.record_batch({"part": range(_STATE_PARTITIONS), "change": chunks})

    def sum_deltas(deltas: pa.Table) -> pa.Table:
        # Sum floats in a fixed order so that reruns produce identical weights.
        total = sum(map(np.frombuffer, sorted(deltas["change"].to_pylist())))
        return pa.table(
            {"part": deltas["part"].slice(0, 1), "change": [total.tobytes()]}
        )

    schema = "part long, change binary"
    totals = (
        shards.mapInArrow(train_shards, schema)
        .groupBy("part")
        .applyInArrow(sum_deltas, schema)
    )
    return np.frombuffer(
        b"".join(delta for _, delta in sorted(totals.collect()))
    ).reshape(initial_state.shape)


def fit_quality(
    examples: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    ftrl: Ftrl = Ftrl(),
    epochs: int = 4,
    shard_size: int = 2000,
) -> QualityModel:
    """Train a model on deduplicated ``(text, label)`` rows. With no examples, every text scores 0.5."""
    state = np.zeros((2, hasher.size))
    with scratch_space(examples.sparkSession), shuffles_freed_early(
        examples.sparkSession
    ):
        num_shards_expr = ceil(
            greatest(
                count("*") / shard_size, F.sum(octet_length("text")) / _SHARD_BYTES
            )
        )
        examples, num_shards = materialize_with_metric(
            filter_valid_examples(examples).distinct(), num_shards_expr
        )
        if num_shards:
            shards = materialize(_build_shards(examples, hasher, num_shards))
            for _ in range(epochs):
                state = state + _train_epoch(shards, ftrl, state) / num_shards
    return QualityModel(hasher, ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1 for its full text.

    Rows are scored independently without a shuffle, so null and duplicate ids pass through. Null texts are scored
    as empty strings, using only the intercept and the zero-length weight. Empty input produces no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        score, "doc_id long, score double"
    )
