"""Column expression helpers. All use built-in Spark functions, so they benefit from code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Return true where all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def count_distinct_where(value_col: str, condition_col: str) -> Column:
    """Count the distinct values of ``value_col`` in rows where ``condition_col`` is true.

    Using ``FILTER`` lets it share a deduplication step with an unfiltered distinct count of the same column.
    """
    return F.expr(f"count(DISTINCT `{value_col}`) FILTER (WHERE `{condition_col}`)")


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so downstream filters reuse its result instead of re-evaluating it."""
    return explode(array(expr))
