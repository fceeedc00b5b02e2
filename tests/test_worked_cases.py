"""Tests of the diagnostic, monitoring and follow-up jobs for the daily tables against hand-computed results."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

from leaktrace import jobs
from tests.compare import assert_rows_equal
from tests.feeds import (
    make_timestamp,
    make_case_call,
    make_series_row,
    make_monitor_row,
    make_order_event,
    make_app_day_report,
)


def test_flags_handle_arbitrary_precision_shares(spark, feeds):
    shares = {
        "vast": ("1" + "0" * 60 + "%", "15" + "0" * 59 + "%"),
        "large": ("100000000000000%", "1%"),
        "below": ("19." + "9" * 50, "20"),
        "steep": ("15%", "1" + "0" * 40),
    }
    rows = [
        make_app_day_report(app, day, daily_shares[i])
        for app, daily_shares in shares.items()
        for i, day in enumerate(["20141025", "20141026"])
    ]
    data_dir = feeds(app_day_reports=rows)
    assert_rows_equal(
        jobs.app_level_flags(spark, data_dir), [("vast", "app"), ("large", "app")]
    )
    max_growth = Decimal("9" * 18 + ".99")
    assert_rows_equal(
        jobs.app_growth_flags(spark, data_dir),
        [("vast", "app", Decimal("0.5")), ("steep", "app", max_growth)],
    )
    assert (
        jobs.app_report_validation(spark, data_dir)
        .filter("reason = 'bad_ratio'")
        .isEmpty()
    )


def test_leak_onset_detects_tiny_step_change(spark, feeds):
    increased_shares = {"a": "5.0000000001%", "b": "5." + "0" * 24 + "1%"}
    rows = [
        make_app_day_report(
            app, f"2014102{i}", increased_shares[app] if i > 2 else "5%", "20141031"
        )
        for app in increased_shares
        for i in range(7)
    ]
    onsets_df = jobs.app_leak_onset(spark, feeds(app_day_reports=rows))
    scaled_df = onsets_df.selectExpr(
        "appkey", "onset_date", "gain * if(appkey = 'a', 1e20, 1e50)"
    )
    assert_rows_equal(scaled_df, [("a", "20141023", 12 / 7), ("b", "20141023", 12 / 7)])


def test_alerts_clear_only_when_current_snapshot_exists(spark, feeds):
    previous_snapshot = [
        make_app_day_report(app, "20141024", "50%", "20141026")
        for app in ("stays", "goes")
    ]
    expected_unknown = [("stays", "app", "unknown"), ("goes", "app", "unknown")]
    assert_rows_equal(
        jobs.app_alert_changes(spark, feeds(app_day_reports=previous_snapshot)),
        expected_unknown,
    )
    current_snapshot = [
        make_app_day_report(app, "20141025", "50%") for app in ("stays", "comes")
    ]
    expected_changes = [
        ("stays", "app", "continued"),
        ("goes", "app", "cleared"),
        ("comes", "app", "raised"),
    ]
    assert_rows_equal(
        jobs.app_alert_changes(
            spark, feeds(app_day_reports=previous_snapshot + current_snapshot)
        ),
        expected_changes,
    )


def test_volume_check_reports_missing_trailing_days_and_empty_feeds(spark, feeds):
    events = [make_order_event("x", 1, ds="20141027") for _ in range(4)] + [
        make_order_event("x", 1, ds="20141029")
    ]
    volumes_df = jobs.feed_volume_check(spark, feeds(order_events=events))
    assert_rows_equal(
        volumes_df.filter("feed IN ('order_events', 'device_locations')").drop("feed"),
        [
            ("20141027", 4, None, "usual"),
            ("20141028", 0, 4.0, "missing"),
            ("20141029", 1, 4.0, "low"),
            ("20141030", 0, 2.5, "missing"),
            ("20141031", 0, 2.5, "missing"),
            ("20141231", 0, None, "missing"),
        ],
    )


def test_posterior_input_counts_and_shares(spark, feeds):
    history = [
        make_case_call(1, "a", 1),
        make_case_call(1, "a", 1),
        make_case_call(1, "a", 2),
        make_case_call(1, "b", 2),
    ]
    data_dir = feeds(
        case_calls=history
        + [
            make_case_call(1, app, order_id, "20141026")
            for app, order_id in zip("abb", (3, 3, 4))
        ]
    )
    assert_rows_equal(
        jobs.seller_app_orders(spark, data_dir),
        [(1, "nick", "a", 2), (1, "nick", "b", 1)],
    )
    assert_rows_equal(jobs.seller_call_totals(spark, data_dir), [(1, "nick", 3)])
    shares_df = jobs.seller_case_shares(spark, data_dir).select("appkey", "case_share")
    assert_rows_equal(shares_df, [("a", Decimal("0.33333")), ("b", Decimal("0.66667"))])


def test_source_trailing_peak_and_new_seller_metrics(spark, feeds):
    data_dir = feeds(
        source_day_series=[
            make_series_row("x", "99", "20141019"),
            make_series_row("x", "7", "20141020"),
            make_series_row("x", "9"),
        ],
        order_events=[
            make_order_event("x", 1, ds="20141026"),
            make_order_event("x", 2, ds="20141025"),
            *(make_order_event("x", owner_id) for owner_id in (1, 2, 3, 3)),
        ],
        source_day_monitor=[make_monitor_row("x", owners=3)],
    )
    assert_rows_equal(jobs.source_trailing_peak(spark, data_dir), [("x", 9, 7)])
    assert_rows_equal(jobs.source_new_owner_counts(spark, data_dir), [("x", 2)])
    assert_rows_equal(
        jobs.source_new_owner_ratios(spark, data_dir), [("x", 3, 2, "67%")]
    )


def test_flags_account_that_spreads_reads_across_source_ips(spark, feeds):
    multi_ip_events = [
        make_order_event(src_ip, order_id, order_id, user_id=7)
        for src_ip, order_id in (("x", 1), ("x", 2), ("y", 2), ("y", 3))
    ]
    single_ip_events = [
        make_order_event("z", 1, order_id, user_id=user_id)
        for order_id in (1, 2, 3)
        for user_id in (1, 8)
    ]
    alerts_df = jobs.account_flow_alert(
        spark, feeds(order_events=multi_ip_events + single_ip_events), min_orders=3
    )
    assert_rows_equal(alerts_df.drop("ds"), [(7, 3, 3, 2, True), (8, 3, 1, 1, False)])


def test_seller_screening_matches_hand_computed_values(spark, feeds):
    # Half of the 16 orders are cases: 7 of 7 for seller 1, 1 of 2 for seller 2, and 0 of 7 for seller 3.
    events = [
        make_order_event("x", 1 + (order_id >= 7) + (order_id >= 9), order_id)
        for order_id in range(16)
    ]
    data_dir = feeds(
        order_events=events,
        case_calls=[make_case_call(None, "a", order_id) for order_id in range(8)],
    )
    assert_rows_equal(
        jobs.seller_leak_screening(spark, data_dir),
        [
            (1, 7, 7, 3.5, 1 / 128, 3 / 128, True),
            (2, 2, 1, 1.0, 0.75, 1.0, False),
            (3, 7, 0, 3.5, 1.0, 1.0, False),
        ],
    )


def test_nowcast_matches_hand_computed_values(spark, feeds):
    # The two older days total 2 cases at lag 0 and 2 at lag 1. The oldest day has 2 by lag 1 and 1 more at lag 2.
    days = ["20141025", "20141026", "20141027"]
    calls = [
        make_case_call(1, "a", int(ds), ds, gmt_create=make_timestamp(created_day))
        for created_day in days
        for ds in days
        if ds >= created_day
    ]
    assert_rows_equal(
        jobs.case_count_nowcast(spark, feeds(case_calls=calls)).drop("appkey"),
        [
            ("20141025", 2, 3, 1.0, 3.0),
            ("20141026", 1, 2, 2 / 3, 3.0),
            ("20141027", 0, 1, 1 / 3, 3.0),
        ],
    )


def test_evidence_export_writes_one_line_per_order_and_overwrites_on_rerun(
    spark, feeds, out_dir
):
    jobs.case_evidence_export(
        spark, feeds(case_calls=[make_case_call(1, "a", 9)]), out_dir
    )
    # Synthetic URL with characters that could break a JSON Lines record.
    url = '﻿ "\n\r \0\U00020000'
    events = [
        make_order_event("", 1, 5, "20141020", url=url),
        make_order_event("x", 1, 5, event_time=None),
        make_order_event("x", 1, 6),
    ]
    steps_df = jobs.case_evidence_export(
        spark,
        feeds(case_calls=[make_case_call(1, "a", 5)] * 2, order_events=events),
        out_dir,
    )
    expected = [
        (1, "read", "", url, None),
        (2, "call", "a", None, 1800),
        (3, "read", "x", None, None),
    ]
    assert_rows_equal(
        steps_df.select("step_no", "kind", "reader", "url", "gap_seconds"), expected
    )
    (line,) = (
        line
        for file in Path(out_dir).rglob("part-*")
        for line in file.read_bytes().splitlines()
    )
    assert [step["reader"] for step in json.loads(line)["trail"]] == ["", "a", "x"]
