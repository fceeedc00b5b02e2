"""Run checkpointed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leaktrace.sources.compaction import compact_partitions, is_compacted
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.progress import require_same_settings
from leaktrace.sources.workspace import scratch_space

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and compaction settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per feed in a micro-batch.
        every: processing-time trigger interval, such as ``"5 minutes"``. If unset, the job processes all
            available data and returns.
        compact_after: compaction interval in micro-batches, and the minimum file count for compacting a partition.
    """

    files_per_batch: int = 10_000
    every: str | None = None
    compact_after: int = 32


AVAILABLE_NOW = Pace()


def _find_partitions_to_compact(table: DayTable, min_files: int) -> list[str]:
    return [
        day
        for day in table.days()
        if len(table.files(day)) >= min_files and not is_compacted(table, day)
    ]


def run_stream(
    stream: DataFrame,
    out_dir: str,
    job_name: str,
    process_batch: Callable[[DataFrame], object],
    pace: Pace,
    state_tables: Sequence[DayTable] = (),
    **settings: object,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``job_name``.

    ``state_tables`` lists the job's own tables that every batch appends to; they are compacted periodically.
    Stored results are valid only for the ``settings`` that produced them, so a restart with different ones is rejected.
    """
    require_same_settings(
        stream.sparkSession, f"{out_dir}/_checkpoints/{job_name}", settings
    )

    def compact_and_process(batch: DataFrame, batch_id: int) -> None:
        for table in state_tables:
            # Even with an empty partition list, this completes any interrupted compaction.
            compact_partitions(
                table,
                (
                    []
                    if batch_id % pace.compact_after
                    else _find_partitions_to_compact(table, pace.compact_after)
                ),
            )
        with scratch_space(stream.sparkSession):
            process_batch(batch)
        logger.info("%s has stored micro-batch %d", job_name, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(compact_and_process)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
