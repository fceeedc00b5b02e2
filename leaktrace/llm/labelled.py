"""Labelled examples for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from leaktrace.llm.documents import doc_id, sanitize_text

# Sampled IDs and labels are broadcast. This limit keeps the broadcast to tens of megabytes.
MAX_TRAINING_EXAMPLES = 1_000_000


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the full ``text`` and ``label`` of up to ``max_examples`` documents, sampled by ID hash.

    Labels other than 0 and 1 are ignored, and IDs with conflicting labels are excluded.
    """
    if not 0 <= max_examples <= MAX_TRAINING_EXAMPLES:
        raise ValueError(
            f"max_examples must be from 0 to {MAX_TRAINING_EXAMPLES}, got {max_examples}"
        )
    valid_labels = labels.select(doc_id(), col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    consistent_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    consistent_labels = consistent_labels.filter(col("label") == col("greatest")).drop(
        "greatest"
    )
    sample = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select(doc_id(), sanitize_text()).join(broadcast(sample), "doc_id")
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Keep rows labelled 0 or 1, replacing null texts with empty strings."""
    return examples.select(sanitize_text(), col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
