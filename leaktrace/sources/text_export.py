r"""Serialize records as tab-separated UTF-8 text, one per line, without a header or quoting.

Spaces and quotes are not escaped. A backslash, tab, line break or byte order mark inside a value is
escaped as ``\\``, ``\t``, ``\n``, ``\r`` or ``\ufeff``, and null is encoded as ``\N``, so files can be split
at any line boundary and round-trip losslessly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    split,
    transform,
    when,
)

NULL_FIELD = "\\N"
_BACKSLASH = "\\"
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\ufeff": "\\ufeff"}


def _escape(value: Column) -> Column:
    for char, escaped in {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}.items():
        value = replace(value, lit(char), lit(escaped))
    return coalesce(value, lit(NULL_FIELD))


def _unescape_special_chars(piece: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        piece = replace(piece, lit(escaped), lit(char))
    return piece


def _unescape(field: Column) -> Column:
    segments = split(field, r"\\\\")
    unescaped = array_join(transform(segments, _unescape_special_chars), _BACKSLASH)
    return when(~field.contains(_BACKSLASH), field).when(field != NULL_FIELD, unescaped)


def to_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to one line in the ``value`` column used by Spark's text data source."""
    fields = [_escape(col(name).cast("string")) for name in df.columns]
    return df.select(concat_ws("\t", *fields).alias("value"))


def from_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse lines produced by :func:`to_lines` into string columns."""
    records = lines.select(split("value", "\t").alias("fields"))
    return records.select(
        *(_unescape(get("fields", i)).alias(name) for i, name in enumerate(columns))
    )
