"""Statistics over small array columns, such as daily values in a short window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright


def sorted_median(array_col: str) -> Column:
    """Return the median of a sorted array column as a double, averaging the middle two values for even lengths."""
    size = F.size(array_col)
    lower, upper = (
        get(array_col, shiftright(n, 1)).cast("double") for n in (size - 1, size)
    )
    return (lower + upper) / 2
