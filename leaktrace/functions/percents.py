"""Parsing and conversion of the feeds' arbitrary-precision percentage strings, such as ``23.5%``.

A percentage is stored as a struct of ``size`` (the number of integer digits), ``whole`` (the integer digits without
leading zeros) and ``fraction`` (the fractional digits without trailing zeros). Struct order matches numeric order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    rpad,
    rtrim,
    struct,
    when,
)

from leaktrace.functions import as_column

# Fixed-point precision for adding and dividing percentages. Leaves headroom below Spark's 38-digit decimal limit.
WORKING_PRECISION = 30

_PERCENT_REGEX = r"\A *+(?=[0-9])0*+([0-9]*+)(?:\.([0-9]++))? *+(?:%|\z)"


def _percent_struct(whole: Column, fraction: Column) -> Column:
    return struct(
        length(whole).alias("size"), whole.alias("whole"), fraction.alias("fraction")
    )


def parse_percent(text: Column | str) -> Column:
    """Parse the text before any ``%`` into a percentage struct; null unless it is digits with an optional fraction."""
    whole, fraction = (regexp_extract(text, _PERCENT_REGEX, group) for group in (1, 2))
    return when(
        as_column(text).rlike(_PERCENT_REGEX),
        _percent_struct(whole, rtrim(fraction, lit("0"))),
    )


def percent_threshold(threshold: Decimal | int) -> Column:
    """Convert a threshold to a percentage struct. Negative values are clamped to 0, which every percentage meets."""
    whole, _, fraction = f"{max(Decimal(0), Decimal(str(threshold))):f}".partition(".")
    return _percent_struct(lit(whole.lstrip("0")), lit(fraction.rstrip("0")))


def percent_to_double(pct: Column | str) -> Column:
    """Convert a percentage struct to the nearest double."""
    pct = as_column(pct)
    return concat(lit("0"), pct["whole"], lit("."), pct["fraction"]).cast("double")


def percent_to_fixed_point(pct: Column | str, scale: Column | int) -> Column:
    """Convert a percentage struct to a fixed-point integer, truncated to ``scale`` decimal places; null on overflow."""
    pct = as_column(pct)
    digits = rpad(
        concat(pct["whole"], pct["fraction"]),
        greatest(pct["size"] + scale, lit(0)),
        "0",
    )
    return concat(lit("0"), digits).try_cast(f"decimal({WORKING_PRECISION},0)")
