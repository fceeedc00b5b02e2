"""Test that the source monitor returns the same rows whether or not skewed IP addresses are split across tasks."""

from __future__ import annotations

import pytest

from leaktrace import jobs
from leaktrace.plans.flow import monitor
from leaktrace.plans.flow.pulls import read_pulls
from leaktrace.plans.flow.sql import SOURCE_MONITOR
from leaktrace.settings import WEB_CHANNEL
from leaktrace.sources.feeds import feed_path, read_feed
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.feeds import make_order_event
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "crowded_pulls", [0, 3, 100], ids=["all crowded", "some crowded", "none crowded"]
)
def test_handles_nulls_duplicates_and_ties(spark, feeds, monkeypatch, crowded_pulls):
    monkeypatch.setattr(monitor, "CROWDED_PULLS", crowded_pulls)
    monkeypatch.setattr(monitor, "PULLS_PER_TASK", 4)
    duplicate_event = make_order_event("x", 1, 1, url="/b", city="b")
    pulls = [
        duplicate_event,
        duplicate_event,
        make_order_event("x", 2, 1, url="/c", user_id=9),
        make_order_event("x", 1, 2, city="a"),
        make_order_event("x", None, 3, user_id=9),
        make_order_event("x", 3, None, url="/a", user_id=9),
        make_order_event("no orders", 1, None, url="", city=""),
        make_order_event("", None, None),
        make_order_event(None, 1),
    ]
    expected = [
        ("x", "20141027", "a", 3, 3, 1, "/b"),
        ("no orders", "20141027", "", 0, 1, 0, ""),
        ("", "20141027", None, 0, 0, 0, None),
    ]
    assert_rows_equal(
        jobs.source_monitor_build(spark, feeds(order_events=pulls)), expected
    )


def test_missing_partitions_return_no_rows(spark, hostile, tmp_path):
    read_feed(spark, hostile, "order_events").write.partitionBy("ds").parquet(
        feed_path(tmp_path, "order_events")
    )
    assert_rows_equal(
        jobs.source_monitor_build(spark, str(tmp_path), first_day="20150101"), []
    )


def test_skewed_addresses_are_split_without_forced_broadcast(
    spark, hostile, monkeypatch, many_tasks
):
    monkeypatch.setattr(monitor, "CROWDED_PULLS", 10)
    monkeypatch.setattr(monitor, "PULLS_PER_TASK", 100)
    monitor_df = monitor.source_day_monitor(read_pulls(spark, hostile, WEB_CHANNEL))
    plan = get_query_plan(monitor_df)
    assert "piece" in plan and "Broadcast" not in plan and "SinglePartition" not in plan
    assert_matches_sql(monitor_df, SOURCE_MONITOR, hostile)
