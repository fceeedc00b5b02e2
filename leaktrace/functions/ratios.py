"""Ratios with exact decimal rounding.

Alerts compare rounded values with thresholds, and the posterior is rounded at every step, so a floating-point error
at a rounding tie would change the result. These functions therefore never use doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    nullifzero,
    try_divide,
    when,
)

from leaktrace.functions import as_column

# Report placeholders for undefined ratios: growth from a zero baseline, and missing seller counts.
UNBOUNDED_GROWTH = "+∞"
MISSING_OWNERS = "MISS_OWNER_INFO"


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide integers or decimals, rounding half away from zero; null if the denominator is 0.

    Integer division truncates the quotient one digit past ``scale``, and that digit alone determines the rounding.
    """
    working_scale = scale + 1
    scaled = as_column(numerator) * 10**working_scale
    truncated = call_function("div", scaled, nullifzero(denominator))
    return F.round(truncated * lit(Decimal(1).scaleb(-working_scale)), scale).cast(
        f"decimal(20,{scale})"
    )


def rounded_product(left: Column | str, right: Column | str, scale: int) -> Column:
    """Multiply two ratios of up to five decimal places, narrowing their types first to avoid double rounding."""
    return F.round(
        as_column(left).cast("decimal(18,5)") * as_column(right).cast("decimal(18,5)"),
        scale,
    )


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio of counts as a percentage such as ``57%`` or ``-7%``; null if the denominator is 0.

    Counts parsed from strings can be any 64-bit integer, so they are divided as decimals to avoid overflow.
    """
    quotient = try_divide(
        *(as_column(count).cast("decimal(19,0)") for count in (numerator, denominator))
    )
    return concat(
        (F.round(quotient, 2) * 100).cast("decimal(22,0)").cast("string"), lit("%")
    )


def format_growth(count: Column | str, baseline: Column | str) -> Column:
    """Format a count's growth over its baseline as an integer percentage; ``UNBOUNDED_GROWTH`` if the baseline is 0."""
    count = as_column(count)
    baseline = as_column(baseline)
    return when(baseline == 0, UNBOUNDED_GROWTH).otherwise(
        format_percent(count - baseline, baseline)
    )


def format_new_owner_percent(new_owners: Column | str, owners: Column | str) -> Column:
    """Format the integer percentage of new sellers; ``MISSING_OWNERS`` if ``new_owners`` is null or ``owners`` is 0."""
    new_owners = as_column(new_owners)
    owners = as_column(owners)
    is_missing = new_owners.isNull() | (owners == 0)
    return when(is_missing, MISSING_OWNERS).otherwise(
        format_percent(new_owners, owners)
    )
