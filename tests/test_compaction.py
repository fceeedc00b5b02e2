"""Test that compaction deduplicates closed daily partitions, merges small files and recovers from interruptions."""

from __future__ import annotations

from pathlib import Path

import pytest

from leaktrace import jobs
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import feed_path, read_feed
from leaktrace.sources.schemas import ORDER_EVENTS
from leaktrace.streaming.runner import Pace
from tests.compare import assert_rows_equal, collect_rows
from tests.feeds import make_series_row, append_feed_file, make_order_event

OLD = "20141026"
CLOSED = "20141027"
OPEN = "20141028"


@pytest.fixture
def log(spark, feeds, out_dir) -> DayTable:
    """Create an event log with three daily partitions of three events each, all written twice."""
    table = DayTable(spark, feed_path(out_dir, "order_events"), ORDER_EVENTS)
    data_dir = feeds(
        order_events=[
            make_order_event("x", n, ds=day)
            for day in (OLD, CLOSED, OPEN)
            for n in range(3)
        ]
    )
    for _ in range(2):
        table.append(read_feed(spark, data_dir, "order_events"))
    return table


def test_rewrites_only_closed_partitions_with_new_rows(spark, feeds, log, out_dir):
    open_partition_files = log.files(OPEN)
    expected = [
        (OLD, True, 6, 3, 2, 1, 3),
        (CLOSED, True, 6, 3, 2, 1, 3),
        (OPEN, False, 6, 6, 2, 2, 3),
    ]
    assert_rows_equal(jobs.event_log_compaction(spark, out_dir), expected)
    old_partition_files = log.files(OLD)
    log.append(
        read_feed(
            spark,
            feeds(order_events=[make_order_event("y", 1, ds=CLOSED)]),
            "order_events",
        )
    )
    assert (CLOSED, True, 4, 4, 2, 1, 4) in collect_rows(
        jobs.event_log_compaction(spark, out_dir)
    )
    assert (log.files(OLD), log.files(OPEN)) == (
        old_partition_files,
        open_partition_files,
    )


def test_restores_partition_after_interrupted_overwrite(
    spark, log, out_dir, stopped_at
):
    expected = collect_rows(log.read([OLD, CLOSED]).distinct().union(log.read([OPEN])))
    with stopped_at(DayTable, "replace_days"):
        jobs.event_log_compaction(spark, out_dir)
    # An overwrite that fails between deleting the old files and moving in the new ones leaves the partition empty.
    for file in log.files(CLOSED):
        Path(log.path, f"ds={CLOSED}", file).unlink()
    jobs.event_log_compaction(spark, out_dir)
    assert_rows_equal(read_feed(spark, out_dir, "order_events"), expected)


def test_stream_compacts_state_table(spark, feeds, out_dir):
    data_dir = feeds(source_day_series=[make_series_row("x", "1")])
    for count in "31":
        append_feed_file(data_dir, "source_day_series", [make_series_row("x", count)])
    breaches_df = jobs.stream_baseline_breach(
        spark, data_dir, out_dir, pace=Pace(files_per_batch=1, compact_after=2)
    )
    assert_rows_equal(breaches_df, [("x", "20141027", 3, 0, "+∞")])
    assert (
        len(list(Path(out_dir, "source_daily_counts").glob("event_date=*/part-*"))) == 2
    )
