"""Streams reach the same tables whatever the order and batches of their rows, and across a failure."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leaktrace import jobs
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.merged_table import MergedState
from leaktrace.streaming.runner import Pace
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeds import (
    make_timestamp,
    make_case_call,
    make_series_row,
    append_feed_file,
    make_device_location,
    make_order_event,
)
from tests.hostile import generate_fuzz_rows
from tests.statements import SQL_BY_JOB

STREAMED_FEEDS = {
    jobs.stream_event_landing: ["order_events"],
    jobs.stream_device_city_pairs: ["device_locations"],
    jobs.stream_source_level_alerts: ["order_events"],
    jobs.stream_new_seller_alerts: ["order_events"],
    jobs.stream_baseline_breach: ["source_day_series"],
    jobs.stream_source_sessions: ["order_events"],
    jobs.stream_app_share_windows: ["case_calls"],
    jobs.stream_seller_top_suspect: ["case_calls"],
    jobs.stream_case_pull_match: ["case_calls", "order_events"],
}


@pytest.mark.parametrize("job", STREAMED_FEEDS, ids=lambda job: job.__name__)
def test_shuffled_deliveries_and_a_replayed_batch(spark, job, feeds, hostile, out_dir):
    rows = generate_fuzz_rows(1)
    history = [row for row in rows["case_calls"] if row["ds"] <= "20141025"]
    data_dir = feeds(
        case_calls=history if job is jobs.stream_seller_top_suspect else []
    )

    def deliver_part(start: int, end: int | None) -> None:
        for feed in STREAMED_FEEDS[job]:
            append_feed_file(data_dir, feed, rows[feed][start:end])

    deliver_part(400, None)
    job(spark, data_dir, out_dir)
    deliver_part(12, 400)
    job(spark, data_dir, out_dir)
    # Without its commit record, the batch looks as if the job had died right after its last write.
    for record in Path(out_dir).glob("_checkpoints/*/commits/*1*"):
        record.unlink()
    deliver_part(0, 12)
    assert_matches_sql(
        job(spark, data_dir, out_dir, pace=Pace(files_per_batch=1)),
        SQL_BY_JOB[job],
        hostile,
    )


def test_late_count_withdraws_a_breach_also_if_the_rewrite_was_cut_off(
    spark, feeds, out_dir, stopped_at
):
    data_dir = feeds(
        source_day_series=[
            make_series_row("x", "10"),
            make_series_row("untouched", "4"),
        ]
    )
    assert jobs.stream_baseline_breach(spark, data_dir, out_dir).count() == 2

    append_feed_file(
        data_dir, "source_day_series", [make_series_row("x", "10", "20141020")]
    )
    with stopped_at(DayTable, "replace_days"):
        jobs.stream_baseline_breach(spark, data_dir, out_dir)
    # A rewrite that dies between removing the old files and moving in the new ones leaves the day empty.
    for file in Path(out_dir, "baseline_breaches").rglob("part-*"):
        file.unlink()
    breaches = jobs.stream_baseline_breach(spark, data_dir, out_dir)
    assert_rows_equal(
        breaches,
        [("x", "20141020", 10, 0, "+∞"), ("untouched", "20141027", 4, 0, "+∞")],
    )


def test_late_pull_withdraws_a_new_seller_alert(spark, feeds, out_dir):
    data_dir = feeds(
        order_events=[
            make_order_event("x", owner, ds="20141101") for owner in range(50)
        ]
    )
    assert_rows_equal(
        jobs.stream_new_seller_alerts(spark, data_dir, out_dir),
        [("x", "20141101", 50, 50, "100%")],
    )
    append_feed_file(
        data_dir, "order_events", [make_order_event("x", 7, ds="20141031")]
    )
    assert_rows_equal(jobs.stream_new_seller_alerts(spark, data_dir, out_dir), [])


def test_late_pull_unites_two_sessions_across_midnight(spark, feeds, out_dir):
    start = make_timestamp("20141026", "23:30:00")
    end = make_timestamp("20141027", "00:30:00")
    apart = make_timestamp("20141027", "01:00:01")
    data_dir = feeds(
        order_events=[
            make_order_event("x", 1, event_time=moment)
            for moment in (start, end, apart)
        ]
    )
    assert jobs.stream_source_sessions(spark, data_dir, out_dir).count() == 3
    append_feed_file(
        data_dir,
        "order_events",
        [
            make_order_event(
                "x", 2, ds="20141031", event_time=make_timestamp("20141027", "00:00:00")
            )
        ],
    )
    sessions = collect_rows(jobs.stream_source_sessions(spark, data_dir, out_dir))
    assert_rows_equal(
        sessions, [("x", start, end, 3, 1, 2), ("x", apart, apart, 1, 1, 1)]
    )


def test_one_pull_extends_a_four_week_session_by_one_id_of_each_kind(
    spark, feeds, out_dir
):
    moments = [
        make_timestamp("20141001") + timedelta(minutes=30 * step)
        for step in range(28 * 48 + 1)
    ]
    *history, latest = (
        make_order_event("gateway", step % 5, step, event_time=moment)
        for step, moment in enumerate(moments)
    )
    data_dir = feeds(order_events=history)
    jobs.stream_source_sessions(spark, data_dir, out_dir)
    stored = set(Path(out_dir).rglob("part-*"))
    append_feed_file(data_dir, "order_events", [latest, history[0]])
    sessions = jobs.stream_source_sessions(spark, data_dir, out_dir)
    assert_rows_equal(
        sessions, [("gateway", moments[0], moments[-1], len(moments), len(moments), 5)]
    )
    now = set(Path(out_dir).rglob("part-*"))
    assert (
        stored < now
        and sum(pq.read_metadata(file).num_rows for file in now - stored) == 3
    )


def test_sessions_count_odd_pulls_once_across_a_stop_before_the_merge(
    spark, feeds, out_dir, stopped_at
):
    noon, between, one, evening = (
        make_timestamp("20141027", f"{clock}:00")
        for clock in ("12:00", "12:30", "13:00", "20:00")
    )
    first = make_order_event("x", 1, 7)
    ignored = [make_order_event(None, 1), make_order_event("x", 9, 9, event_time=None)]
    odd = [
        make_order_event("", None, None),
        {**first, "event_time": evening},
        make_order_event("x", 1, None, event_time=one),
    ]
    data_dir = feeds(order_events=[first, first, *odd, *ignored])
    jobs.stream_source_sessions(spark, data_dir, out_dir)
    append_feed_file(
        data_dir,
        "order_events",
        [first, make_order_event("x", None, 8, event_time=between)],
    )
    with stopped_at(MergedState, "merge"):
        jobs.stream_source_sessions(spark, data_dir, out_dir)
    append_feed_file(data_dir, "order_events", ignored)
    sessions = jobs.stream_source_sessions(spark, data_dir, out_dir)
    assert_rows_equal(
        sessions,
        [
            ("", noon, noon, 1, 0, 0),
            ("x", noon, one, 3, 2, 1),
            ("x", evening, evening, 1, 1, 1),
        ],
    )


def test_windows_count_a_member_once_whichever_of_its_steps_arrive_first(
    spark, feeds, out_dir
):
    batches = {"first": [], "second": []}
    for order, arrivals in enumerate(
        product([(), ("first",), ("second",), ("first", "second")], repeat=5)
    ):
        for step, names in enumerate(arrivals):
            for name in names:
                batches[name].append(
                    make_case_call(
                        order,
                        "a",
                        order,
                        gmt_create=make_timestamp("20141020")
                        + timedelta(hours=6 * step),
                    )
                )
    data_dir = feeds(case_calls=batches["first"])
    jobs.stream_app_share_windows(spark, data_dir, out_dir)
    append_feed_file(data_dir, "case_calls", batches["second"])
    alerts = jobs.stream_app_share_windows(spark, data_dir, out_dir)
    assert_matches_sql(alerts, SQL_BY_JOB[jobs.stream_app_share_windows], data_dir)


def test_windows_ignore_copies_and_incomplete_calls(spark, feeds, out_dir):
    ignored = [
        make_case_call(1, None, 7),
        make_case_call(1, "a", None),
        make_case_call(1, "a", 8, gmt_create=None),
    ]
    calls = [
        make_case_call(1, "a", 1),
        make_case_call(1, "a", 1),
        make_case_call(2, "a", 1),
        make_case_call(None, "", 2),
        make_case_call(3, "900000001", 3),
    ]
    data_dir = feeds(case_calls=calls + ignored)
    jobs.stream_app_share_windows(spark, data_dir, out_dir)
    append_feed_file(data_dir, "case_calls", ignored)
    starts = [
        make_timestamp("20141020") - timedelta(hours=6 * step) for step in range(4)
    ]
    expected = [
        (start, appkey, 1, 3, sellers)
        for start in starts
        for appkey, sellers in (("a", 2), ("", 0))
    ]
    assert_rows_equal(jobs.stream_app_share_windows(spark, data_dir, out_dir), expected)


def test_a_running_stream_picks_up_later_files(spark, feeds, out_dir):
    data_dir = feeds(device_locations=[make_device_location("a", "甲市")])

    def wait_for_batch(number: int) -> None:
        deadline = time.monotonic() + 120
        while not any(Path(out_dir).glob(f"_checkpoints/*/commits/{number}")):
            assert time.monotonic() < deadline
            time.sleep(0.05)

    with ThreadPoolExecutor(1) as thread:
        running = thread.submit(
            jobs.stream_device_city_pairs,
            spark,
            data_dir,
            out_dir,
            pace=Pace(every="1 second"),
        )
        try:
            wait_for_batch(0)
            append_feed_file(
                data_dir,
                "device_locations",
                [make_device_location("a", "甲市"), make_device_location("b", "乙市")],
            )
            wait_for_batch(1)
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert_rows_equal(
        running.result(), [("20141226", "a", "甲"), ("20141226", "b", "乙")]
    )
