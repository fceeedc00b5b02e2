"""Compaction and deduplication of the small files that appends leave in day partitions."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql.functions import ceil, count, pmod, xxhash64

from leaktrace.operators.joins import skew_join
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.files import SharedPath
from leaktrace.sources.workspace import materialize, scratch_space

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def _compaction_marker(table: DayTable) -> SharedPath:
    return SharedPath(table.spark, f"{table.path}/_days_being_compacted")


def _staging_table(table: DayTable, staging_id: str) -> DayTable:
    return replace(table, path=f"{table.path}/_compaction-{staging_id}", name=None)


def is_compacted(table: DayTable, day: str) -> bool:
    """Return whether a partition's file list is unchanged since its last compaction."""
    return table.record(day).read_note() == json.dumps(table.files(day))


def compact_partitions(
    table: DayTable, days: Iterable[str], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Deduplicate each partition in ``days`` and rewrite it as at most ``ceil(row_count / rows_per_file)`` files.

    Rows are staged under the table directory before the partitions are overwritten, so an interrupted run loses
    no data: the next compaction completes it. No other job may write to these partitions concurrently.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, got {rows_per_file}")
    interrupted_run = json.loads(_compaction_marker(table).read_note() or "{}")
    if not (days := sorted({*days, *interrupted_run.get("days", [])})):
        return
    df = table.read(days)
    if interrupted_run:
        # The interrupted run's partitions may contain none, some or all of its staged rows, plus later arrivals.
        df = df.unionByName(_staging_table(table, interrupted_run["copy"]).read())
    staging_id = uuid.uuid4().hex
    staging = _staging_table(table, staging_id)
    df.distinct().write.save(
        staging.path, table.file_format, partitionBy=table.day_column
    )
    _compaction_marker(table).write_note(json.dumps({"days": days, "copy": staging_id}))

    with scratch_space(table.spark):
        file_counts = (
            staging.read()
            .groupBy(table.day_column)
            .agg(ceil(count("*") / rows_per_file).alias("_files"))
        )
        bucket = pmod(xxhash64(*table.schema.names), "_files")
        table.replace_days(
            skew_join(staging.read(), materialize(file_counts), [table.day_column]),
            days,
            bucket,
        )
    for day in days:
        table.record(day).write_note(json.dumps(table.files(day)))
    _compaction_marker(table).write_note("")
    SharedPath(table.spark, staging.path).remove()
    logger.info("compacted the days %s of %s", ", ".join(days), table.path)
    if interrupted_run:
        logger.warning(
            "%s was left by a stopped run and is no longer needed",
            _staging_table(table, interrupted_run["copy"]).path,
        )
