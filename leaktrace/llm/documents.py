"""Shared helpers for document tables, which must have an integer ``doc_id`` column and a ``text`` column.

Operators select the columns they need up front, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def text_hash() -> Column:
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_hash")


def document_key(hash_col: Column | None = None) -> Column:
    """Build a non-null join key that sorts by id, nulls last. Rows with the same id and text share a key."""
    hash_col = text_hash() if hash_col is None else hash_col
    return struct(col("doc_id").isNull().alias("unnamed"), doc_id(), hash_col).alias(
        "document"
    )


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name clashes with temporary columns. Unpack with ``select("row.*")``."""
    return struct("*").alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Clean up a step's shuffle files as soon as its output is written, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
