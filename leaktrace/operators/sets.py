"""Operators for comparing sets represented as distinct ``(key, member)`` rows.

Sets are never collected into arrays, so a single set may account for a large fraction of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from leaktrace.operators.joins import skew_join, fan_out_join

_HASH_COLUMNS = ("_first_hash", "_second_hash")
FINGERPRINT_COLUMNS = ["size", *_HASH_COLUMNS]


def fingerprint_sets(df: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Return each set's size and an order-independent 128-bit hash of its members."""
    hashes = [
        bit_xor(xxhash64(lit(seed), member_col)).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return df.groupBy(*keys).agg(count("*").alias("size"), *hashes)


def dedup_sets(
    df: DataFrame, key_col: str, member_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate identical sets, keeping the smallest key and adding the set's ``size`` and number of ``copies``."""
    unique_sets = (
        fingerprint_sets(df, [*group_cols, key_col], member_col)
        .groupBy(*group_cols, *FINGERPRINT_COLUMNS)
        .agg(F.min(key_col).alias(key_col), count("*").alias("copies"))
    )
    return skew_join(df, unique_sets.drop(*_HASH_COLUMNS), [*group_cols, key_col])


def co_occurring_pairs(
    df: DataFrame, key_col: str, member_col: str, size_col: str
) -> DataFrame:
    """Return the member pairs ``(a, b)`` in each set, where ``a < b``. Other columns come from the row of ``a``."""
    left_df = df.filter(col(size_col) > 1)
    right_df = left_df.select(key_col, size_col, col(member_col).alias("b"))
    return fan_out_join(
        left_df.withColumnRenamed(member_col, "a"), right_df, key_col, "b", size_col
    ).filter(col("a") < col("b"))
