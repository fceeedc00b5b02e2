"""Build a tokenized training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///corpus hdfs:///tokens

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is
materialized as Parquet in the shared directory, so losing an executor only recomputes the current stage.

All stages process texts of any length without truncation and return an empty DataFrame for empty input. All but the
last preserve the input columns, regardless of their names, and pass nulls through.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leaktrace.llm import jobs
from leaktrace.llm.documents import read_table
from leaktrace.llm.line_dedup import drop_repeated_lines
from leaktrace.llm.mixing import mix_documents
from leaktrace.llm.near_dedup import drop_near_duplicates
from leaktrace.llm.pieces import encode_documents
from leaktrace.llm.toxicity import drop_toxic
from leaktrace.session import build_session
from leaktrace.sources.workspace import materialize_with_cleanup, scratch_space


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Each row is scored independently on its text alone. Null text is treated as empty, and empty texts are kept.
    """
    return drop_toxic(
        docs,
        jobs.train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        jobs.DECISION_THRESHOLD,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of lines and drop documents that contain only such spans.

    A span is kept in the document with the lowest id. Null and empty texts pass through, and duplicate rows are kept.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles.

    The lowest id is kept, and identical rows are deduplicated. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    Null is treated as a separate source. Texts without words use none of the word budget and are sampled as usual.
    """
    return mix_documents(docs, jobs.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify by decoding. Null and empty texts yield no tokens."""
    return encode_documents(docs, jobs.resolve_vocabulary())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        run(spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
