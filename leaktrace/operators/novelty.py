"""Detection of keys that are present in the current period but not in the previous one.

Both operators compare days in a single aggregation instead of an anti-join. The log is scanned once, duplicates
are combined before the shuffle, and a hot address is spread across tasks by the other grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    explode,
    explode_outer,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
)

from leaktrace.functions import all_not_null
from leaktrace.functions.times import day_to_int, int_to_date

# Dates are bucketed into spans of 2**5 days, so a span and its preceding day fit in one 64-bit bitmask.
_SPAN_BITS = 5


def _is_new(keys: Sequence[str]) -> Column:
    return col("now") & ~(col("before") & all_not_null(*keys))


def period_presence(
    df: DataFrame, keys: Sequence[str], is_current: Column, is_previous: Column
) -> DataFrame:
    """Return one row per key present in either period, with the flags ``now``, ``before`` and ``is_new``.

    A key containing a null cannot be matched across periods, so it is always new in the current period.
    """
    presence_df = (
        df.filter(is_current | is_previous)
        .groupBy(*keys)
        .agg(F.max(is_current).alias("now"), F.max(is_previous).alias("before"))
    )
    return presence_df.withColumn("is_new", _is_new(keys))


def daily_presence(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Compute :func:`period_presence` for each day against the previous calendar day, with the day in ``date``.

    A key's days are aggregated into a bitmask, so it is shuffled once per span. Rows without a valid day are ignored.
    """
    epoch_day, span_start, offset = map(col, ("_number", "_first", "_offset"))
    spans = sequence(
        shiftright(epoch_day, _SPAN_BITS), shiftright(epoch_day + 1, _SPAN_BITS)
    )
    bitmask_df = (
        df.select(*keys, day_to_int(day_col).alias("_day"))
        .withColumn("_number", unix_date(int_to_date("_day")))
        .withColumn("_span", explode_outer(spans))
        .withColumn("_first", shiftleft("_span", _SPAN_BITS))
        .groupBy(*keys, span_start)
        .agg(
            bit_or(
                call_function(
                    "shiftleft", lit(1).cast("long"), epoch_day - span_start + 1
                )
            ).alias("_days")
        )
    )
    presence_df = bitmask_df.withColumn(
        "_offset", explode(sequence(lit(0), lit(2**_SPAN_BITS - 1)))
    ).select(
        *keys,
        date_from_unix_date(span_start + offset).alias("date"),
        (getbit("_days", offset + 1) == 1).alias("now"),
        (getbit("_days", offset) == 1).alias("before"),
    )
    return presence_df.filter(col("now") | col("before")).withColumn(
        "is_new", _is_new(keys)
    )
