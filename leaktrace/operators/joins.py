"""Skew-resistant joins between detail rows and per-key summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from leaktrace.sources.workspace import materialize

# Approximate number of group members per salt bucket (tile) in ``fan_out_join``.
TILE_SIZE = 64


def skew_join(
    detail_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary_df`` to ``detail_df`` so that Spark can split a hot key. Null keys match each other.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to an aggregate on the same keys meets neither
    condition, leaving the hot key in one task. A null-safe join shuffles on derived keys and meets both.
    Spark still broadcasts the summary if its measured size is small enough.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return detail_df.join(
        summary_df.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def semi_join(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``lookup_df`` on all of its columns.

    ``lookup_df`` is materialized first so that Spark knows its size before shuffling ``rows``. If it is
    small, ``rows`` is filtered during the scan; otherwise this is a regular :func:`skew_join`.
    """
    return skew_join(rows, materialize(lookup_df), lookup_df.columns, "left_semi")


def with_totals(rows: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving the whole group to one task."""
    summary_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return skew_join(rows, summary_df, keys)


def with_membership(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's keys exist in ``lookup_df``."""
    members = lookup_df.select(*keys).distinct().withColumn(output_col, lit(True))
    return skew_join(rows, members, keys, "left").withColumn(
        output_col, col(output_col).isNotNull()
    )


def fan_out_join(
    rows: DataFrame, members: DataFrame, group_col: str, member_col: str, size_col: str
) -> DataFrame:
    """Join each row to all ``members`` of its group. Both sides must hold the group size in ``size_col``.

    Spark detects skew from a join's input bytes, so it misses row explosion in the output. Large groups are
    therefore salted so that no task emits more than about ``TILE_SIZE`` rows per input row.
    """
    num_salts = ceil(col(size_col) / TILE_SIZE)
    replicated_rows = rows.withColumn("_tile", explode(sequence(lit(0), num_salts - 1)))
    salted_members = members.withColumn(
        "_tile", pmod(xxhash64(member_col), num_salts)
    ).drop(size_col)
    return replicated_rows.join(
        salted_members.hint("merge"), [group_col, "_tile"]
    ).drop("_tile")
