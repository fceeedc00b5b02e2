"""Simulate shuffle output loss from executor failures in a local Spark session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Number of new stages between injected failures, since Spark aborts a stage that fails repeatedly.
_STAGE_INTERVAL = 6


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Periodically unregister all shuffle output while the enclosed jobs run, then assert that a stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs() -> set[int]:
        seen_stage_ids, next_failure_stage_id = set(), 0
        while not stop_event.wait(0.005):
            active_stage_ids = status_tracker.getActiveStageIds()
            seen_stage_ids.update(active_stage_ids)
            if active_stage_ids and active_stage_ids[-1] >= next_failure_stage_id:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                next_failure_stage_id = active_stage_ids[-1] + _STAGE_INTERVAL
        return seen_stage_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    stages = filter(None, map(status_tracker.getStageInfo, future.result()))
    assert any(stage.currentAttemptId for stage in stages), "no stage was run again"
