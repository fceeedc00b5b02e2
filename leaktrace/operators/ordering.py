"""Order-dependent operators that work on groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    least,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from leaktrace.functions import as_column
from leaktrace.operators.joins import skew_join
from leaktrace.sources.workspace import materialize


def top_label(label: Column | str, *scores: Column | str) -> Column:
    """Aggregate to the non-null label with the highest scores, breaking ties by smallest label in code point order."""
    label = as_column(label)
    return min_by(
        label, when(label.isNotNull(), struct(*(-as_column(s) for s in scores), label))
    )


def value_at_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank: Column
) -> DataFrame:
    """Return each group's ``size`` and the value at the 1-based position ``rank`` in ascending order.

    ``rank`` may reference the keys and ``size``. Groups with fewer than ``rank`` rows are dropped. Only a group's
    distinct values are sorted, so ``value_col`` should have bounded cardinality, such as the seconds of a day.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("ties"))
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("ties").over(running_window),
            "size": F.sum("ties").over(group_window),
        }
    )
    contains_rank = (col("reached") >= rank) & (col("reached") - col("ties") < rank)
    return cumulative_counts.filter(contains_rank).select(*keys, "size", value_col)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key, like ``lag`` but computed per bucket.

    ``bucket`` must split a key's rows into contiguous ranges, such as hours, and ``order_by`` must have no ties.
    Only the first and last row of each bucket are reshuffled to carry values across bucket boundaries.
    """
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    lagged_df = df.withColumn("_piece", bucket).withColumns(
        {
            output_col: lag(value_col).over(bucket_window),
            "_first": lag("_piece").over(bucket_window).isNull(),
            "_last": lead("_piece").over(bucket_window).isNull(),
        }
    )
    boundary_df = lagged_df.filter(col("_first") | col("_last"))
    carried_df = boundary_df.withColumn(
        output_col, lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        lagged_df.filter(~col("_first"))
        .unionByName(carried_df.filter("_first"))
        .select(*df.columns, output_col)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition and combine them with preceding partitions via ``merge_fn``.

    The partitions are materialized first because Spark samples their boundaries and a retry must see the same ones.
    """
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged_df.groupBy(*range_keys)
        .agg(*(agg_fn(expr).alias(name) for name, expr in exprs.items()))
        .select(
            *range_keys,
            *(
                agg_fn(name).over(preceding_window).alias(f"_before_{name}")
                for name in exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = [
        merge_fn(agg_fn(expr).over(running_window), col(f"_before_{name}")).alias(name)
        for name, expr in exprs.items()
    ]
    return skew_join(ranged_df, offsets, range_keys).select(*df.columns, *running_aggs)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **exprs: Column
) -> DataFrame:
    """Add running sums per key, or over the whole table if ``keys`` is empty. ``order_by`` must have no ties."""
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        exprs,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def with_running_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **exprs: Column
) -> DataFrame:
    """Add running minimums, with the same grouping and ordering rules as :func:`with_running_sums`."""
    return _with_running_aggregate(df, keys, order_by, exprs, F.min, least)


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its key by descending score. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    histogram = df.groupBy(*keys, score_col).agg(count("*").alias("ties"))
    cumulative_counts = with_running_sums(
        histogram, keys, [desc(score_col)], reached=col("ties")
    )
    ranks = cumulative_counts.select(
        *keys, score_col, (col("reached") - col("ties") + 1).alias(output_col)
    )
    return skew_join(df, ranks, [*keys, score_col])
