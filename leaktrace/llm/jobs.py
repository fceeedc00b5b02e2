"""Corpus jobs, each of which applies one operator with its production settings to a table in ``data_dir``.

The input tables are ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from leaktrace.llm.documents import doc_id, read_table
from leaktrace.llm.exact_dedup import find_exact_duplicates
from leaktrace.llm.extraction import extract_main_text
from leaktrace.llm.labelled import in_fold, sample_labelled_documents
from leaktrace.llm.line_dedup import dedup_lines
from leaktrace.llm.mixing import Mixture, build_mix_plan
from leaktrace.llm.near_dedup import find_jaccard_components
from leaktrace.llm.neighbours import nearest_neighbours
from leaktrace.llm.pieces import Vocabulary, encode_documents, load_vocabulary
from leaktrace.llm.quality import fit_quality, score_quality
from leaktrace.llm.sharding import assign_shards, shard_for_key
from leaktrace.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

__all__ = [
    "deduplicated_lines",
    "document_shards",
    "document_tokens",
    "embedding_neighbours",
    "exact_duplicate_groups",
    "near_duplicate_groups",
    "page_texts",
    "quality_scores",
    "source_mix",
    "toxicity_scores",
]

# Scores at or above this threshold are predicted positive.
DECISION_THRESHOLD = 0.7
# Maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 30_000
# The fold held out for evaluating each classifier, as (fold index, number of folds).
TOXICITY_HOLD_OUT = (1, 3)
QUALITY_HOLD_OUT = (2, 4)
MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_epochs=3)
MODEL_FILE = "piece_bpe_32k.model"


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` label is not held out."""
    return fit_toxicity(
        sample_labelled_documents(
            docs, labels.filter(~in_fold(*TOXICITY_HOLD_OUT)), "toxic", max_examples
        )
    )


def resolve_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the given SentencePiece model, or the default model from the ``TOKENIZER_DIR`` directory."""
    return load_vocabulary(model_file or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def _to_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose ID is divisible by ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels"), max_examples
    )
    return _to_predictions(score_toxicity(docs, model), in_fold(*TOXICITY_HOLD_OUT))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking texts with 4-word shingle Jaccard similarity >= 0.85."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, similarity=Fraction(85, 100)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HOLD_OUT)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_quality(
        sample_labelled_documents(docs, labels, "quality", max_examples)
    )
    return _to_predictions(score_quality(docs, model), is_held_out)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, unless they are both short and rare."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = MIXTURE
) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return build_mix_plan(read_table(spark, data_dir, "documents"), mixture)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Build a manifest of each document's shard and slot, plus its shard if the shard count increased by one.

    ``size`` is the record size in bytes (text plus an 8-byte ID). ``law`` is the sharding strategy, here by key.
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs, verified by round-trip decoding."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), resolve_vocabulary(model_file)
    )
