"""Operators for comparing daily counts against a historical baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lit,
    sequence,
    unix_date,
)

from leaktrace.functions import all_not_null
from leaktrace.functions.ratios import format_growth
from leaktrace.functions.times import day_to_date, format_day
from leaktrace.operators.joins import skew_join


def calendar_window(
    keys: Sequence[str], day_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window over calendar days. Use it on one row per key and day to bound the window's size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(day_to_date(day_col)))
        .rangeBetween(start_offset, end_offset)
    )


def expand_key_days(
    df: DataFrame, keys: Sequence[str], day_col: str, start_offset: int, end_offset: int
) -> DataFrame:
    """Return the distinct key-day pairs from ``start_offset`` to ``end_offset`` days after each row, inclusive."""
    dates = sequence(
        date_add(day_to_date(day_col), start_offset),
        date_add(day_to_date(day_col), end_offset),
    )
    return (
        df.select(*keys, explode(dates).alias(day_col))
        .withColumn(day_col, format_day(day_col))
        .distinct()
    )


def trailing_max(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
    start: str,
    today: str,
) -> DataFrame:
    """Return the rows for ``today`` with ``baseline``, the key's maximum from ``start`` through yesterday, or 0."""
    history_df = df.filter(
        (col(day_col) >= start) & (col(day_col) < today) & all_not_null(*keys)
    )
    baseline_df = history_df.groupBy(*keys).agg(F.max(value_col).alias("baseline"))
    return skew_join(
        df.filter(col(day_col) == today), baseline_df, keys, "left"
    ).fillna({"baseline": 0})


def rolling_max(
    df: DataFrame, keys: Sequence[str], day_col: str, value_col: str, lookback_days: int
) -> DataFrame:
    """Return the maximum per key and day with ``baseline``, the maximum over the previous ``lookback_days``, or 0."""
    daily_df = df.groupBy(*keys, day_col).agg(F.max(value_col).alias(value_col))
    previous_max = F.max(value_col).over(
        calendar_window(keys, day_col, -lookback_days, -1)
    )
    return daily_df.withColumn("baseline", coalesce(previous_max, lit(0)))


def with_growth_vs_baseline(df: DataFrame, value_col: str) -> DataFrame:
    """Add the change from ``baseline`` to ``value_col``, as a difference and as a whole percentage."""
    return df.withColumns(
        {
            "diff_order_cnt_uv": col(value_col) - col("baseline"),
            "diff_ratio": format_growth(value_col, "baseline"),
        }
    )
