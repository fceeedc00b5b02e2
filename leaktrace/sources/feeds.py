"""Readers for the input feeds.

``data_dir`` is either a directory containing each feed as ``<name>.parquet`` (a single file, a directory of files
or a day-partitioned directory), or ``catalog:<database>`` for feeds stored as catalog tables.
"""

from __future__ import annotations

import re
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leaktrace.days import parse_day, shift_day
from leaktrace.functions.times import latest_day
from leaktrace.sources.files import SharedPath
from leaktrace.sources.schemas import FEEDS

CATALOG_PREFIX = "catalog:"


def _catalog_table(data_dir: str, name: str) -> str | None:
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        if data_dir.startswith(CATALOG_PREFIX)
        else None
    )


def feed_path(data_dir: str, name: str) -> str:
    """Return a feed's path. Jobs that produce a feed write here, so their output directory is a valid ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _require_columns(name: str, actual_columns: list[str], location: str) -> None:
    if missing := [
        column
        for column in FEEDS[name].names
        if column not in map(str.lower, actual_columns)
    ]:
        raise ValueError(
            f"feed {name} lacks the columns {', '.join(missing)} in {location}"
        )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema, which also keeps day partition values as strings.

    Raises ``ValueError`` if the feed or a declared column is missing. Spark would read a missing column as nulls,
    and a job would overwrite valid results with empty ones. For a directory, only the first and last files are checked.
    """
    schema = FEEDS[name]
    table = _catalog_table(str(data_dir), name)
    try:
        feed = (
            spark.table(table)
            if table
            else spark.read.schema(schema).parquet(feed_path(data_dir, name))
        )
    except AnalysisException as error:
        raise ValueError(f"feed {name} cannot be read from {data_dir}") from error
    if table:
        _require_columns(name, feed.columns, table)
        return feed.select(*schema.names).to(schema)
    path = SharedPath(spark, feed_path(data_dir, name))
    for file in {
        str(file)
        for reverse in (False, True)
        for file in islice(path.data_files(reverse), 1)
    }:
        # Skip validation of unreadable files: any job that opens one will fail anyway.
        if (file_columns := SharedPath(spark, file).parquet_columns()) is not None:
            _require_columns(name, file_columns + re.findall(r"/(\w+)=", file), file)
    return feed


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Validate a feed up front, then stream it, reading each file once, ``files_per_batch`` at a time."""
    read_feed(spark, data_dir, name)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if table := _catalog_table(str(data_dir), name):
        return reader.table(table)
    path = feed_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file stream source only accepts directories and globs, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(FEEDS[name]).parquet(path)


def collect_distinct_days(df: DataFrame, day_column: str = "ds") -> list[str]:
    """Return the sorted distinct days in ``df``. The collect is bounded by the number of calendar days."""
    return sorted(
        day for (day,) in df.select(day_column).distinct().collect() if day is not None
    )


def max_day_subquery(df: DataFrame, day_column: str = "ds") -> Column:
    """Return the latest day in ``df`` as a scalar subquery."""
    return df.agg(latest_day(day_column)).scalar()


def days_between(
    day_column: str, start_day: str | None, end_day: str | None, lookback_days: int = 0
) -> Column:
    """Build a partition-pruning filter from ``lookback_days`` before ``start_day`` to ``end_day``, inclusive.

    A bound of ``None`` leaves that end of the range open.
    """
    predicate = lit(True)
    if start_day is not None:
        predicate &= col(day_column) >= shift_day(start_day, -lookback_days)
    if end_day is not None:
        parse_day(end_day)
        predicate &= col(day_column) <= end_day
    return predicate
