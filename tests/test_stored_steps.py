"""Tests that jobs write complete output, overwrite only their own partitions, and reject input that would cause data loss."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leaktrace import jobs
from leaktrace.days import RunDays
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.schemas import FEEDS
from leaktrace.streaming.landing import quarantined_events_table
from tests.compare import assert_rows_equal
from tests.feeds import (
    make_case_call,
    make_series_row,
    make_monitor_row,
    make_device_location,
    make_order_event,
    make_app_day_report,
)

EARLIER, LATER = "20141026", "20141027"


def to_feed_tuples(feed: str, rows: list[dict]) -> list[tuple]:
    return [tuple(row.get(name) for name in FEEDS[feed].names) for row in rows]


def make_high_activity_feeds(name: str) -> dict[str, list[dict]]:
    """Build feeds in which an app and a source IP, both called ``name``, reach an alert threshold on both days."""
    return {
        "app_day_reports": [
            make_app_day_report(name, "20141024", "50%", EARLIER),
            make_app_day_report(name, "20141025", "50%", LATER),
        ],
        "order_events": [
            make_order_event(name, 1, order_id, day, user_id=2)
            for day in (EARLIER, LATER)
            for order_id in range(100)
        ],
        "case_calls": [make_case_call(1, name, 1)],
    }


@pytest.mark.parametrize(
    ("job", "table", "column", "takes_range"),
    [
        (jobs.app_alert_backfill, "app_case_alert", "appkey", True),
        (jobs.source_monitor_build, "source_day_monitor.parquet", "src_ip", True),
        (jobs.order_flow_from_events, "order_flow_from_events", "src_ip", False),
        (jobs.app_day_report_build, "app_day_reports.parquet", "appkey", False),
    ],
)
def test_rerun_overwrites_only_its_own_partitions(
    spark, feeds, out_dir, job, table, column, takes_range
):
    old_dir = feeds(**make_high_activity_feeds("old"))
    new_dir = feeds(**make_high_activity_feeds("new"))
    for data_dir, day in ((old_dir, EARLIER), (old_dir, LATER), (new_dir, LATER)):
        date_kwargs = (
            {"first_day": day, "last_day": day}
            if takes_range
            else {"days": RunDays.of(day)}
        )
        job(spark, data_dir, out_dir, **date_kwargs)
    stored_df = spark.read.parquet(f"{out_dir}/{table}").selectExpr(
        "string(ds)", column
    )
    assert_rows_equal(stored_df, [(EARLIER, "old"), (LATER, "new")])


def test_validation_writes_valid_and_quarantined_rows_intact(spark, feeds, out_dir):
    metrics = {
        "appkey_total_order_day": 1,
        "total_order_day": 4,
        "avg_call_time": "12:00:00",
    }
    valid_row = make_app_day_report("a", EARLIER, "25.05%", **metrics)
    invalid_row = make_app_day_report(
        "b", EARLIER, "25.05" + "0" * 30 + "1%", **metrics
    )
    jobs.app_report_validation(
        spark, feeds(app_day_reports=[valid_row, invalid_row]), out_dir
    )
    assert_rows_equal(
        read_feed(spark, f"{out_dir}/validated", "app_day_reports"),
        to_feed_tuples("app_day_reports", [valid_row]),
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/app_report_quarantine").drop("ds")
    assert_rows_equal(
        quarantine_df,
        [
            (*row[:-1], "ratio_mismatch")
            for row in to_feed_tuples("app_day_reports", [invalid_row])
        ],
    )


def test_landing_writes_valid_and_quarantined_events_intact(spark, feeds, out_dir):
    valid_event = make_order_event("x", 1, url="/orders?" + "é" * 3000, city=" 甲 ")
    invalid_event = make_order_event("", 2, url="/")
    jobs.stream_event_landing(
        spark, feeds(order_events=[valid_event, valid_event, invalid_event]), out_dir
    )
    assert_rows_equal(
        read_feed(spark, f"{out_dir}/landed", "order_events"),
        to_feed_tuples("order_events", [valid_event]),
    )
    assert_rows_equal(
        quarantined_events_table(spark, out_dir).read().drop("status"),
        to_feed_tuples("order_events", [invalid_event]),
    )


def test_daily_and_backfilled_partitions_are_immediately_visible_in_catalog(
    spark, feeds
):
    def write_flow_feeds(order_count: int, *days: str) -> str:
        monitor_rows = [make_monitor_row("x", order_count, ds=day) for day in days]
        return feeds(
            source_day_monitor=monitor_rows,
            source_day_series=[make_series_row("x", "1", day) for day in days],
        )

    spark.sql("CREATE DATABASE risk")
    query = "SELECT ds, order_id_cnt_uv FROM risk.order_flow_report"
    jobs.order_flow_report(spark, write_flow_feeds(5000, LATER), database="risk")
    assert_rows_equal(spark.sql(query), [(LATER, 5000)])
    jobs.order_flow_backfill(
        spark, write_flow_feeds(6000, EARLIER, LATER), database="risk"
    )
    assert_rows_equal(spark.sql(query), [(EARLIER, 6000), (LATER, 6000)])
    assert all(
        column.description
        for column in spark.catalog.listColumns("risk.order_flow_report")
    )
    assert [table.name for table in spark.catalog.listTables("risk")] == [
        "order_flow_report"
    ]


@pytest.mark.parametrize(
    ("job", "feed", "column"),
    [
        (jobs.app_case_alert, "app_day_reports", "title"),
        (jobs.source_seller_registry_merge, "order_events", "owner_id"),
        (jobs.stream_device_city_pairs, "device_locations", "cuid"),
    ],
)
def test_missing_column_in_latest_file_fails_before_writing(
    spark, feeds, out_dir, job, feed, column
):
    data_dir = feeds()
    incomplete_table = pa.table(
        {name: [None] for name in FEEDS[feed].names if name != column}
    )
    pq.write_table(
        incomplete_table, Path(data_dir, f"{feed}.parquet", "part-latest.parquet")
    )
    with pytest.raises(ValueError, match=f"{feed} lacks the columns {column}"):
        job(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


@pytest.mark.parametrize(
    "job", [jobs.device_current_city_upsert, jobs.stream_device_city_pairs]
)
def test_stored_state_rejects_changed_settings(spark, feeds, out_dir, job):
    data_dir = feeds(device_locations=[make_device_location("a", "甲市")])
    job(spark, data_dir, out_dir)
    with pytest.raises(ValueError, match="settings"):
        job(spark, data_dir, out_dir, product="nav")
