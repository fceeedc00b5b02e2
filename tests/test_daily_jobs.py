"""Test the daily jobs on small feeds against hand-calculated results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

from leaktrace import jobs
from leaktrace.days import RunDays
from leaktrace.plans.blame.daily import posterior_table, prior_table
from leaktrace.settings import AppThresholds, Channel, FlowThresholds
from tests.compare import assert_rows_equal, collect_rows
from tests.feeds import (
    make_timestamp,
    make_case_call,
    make_series_row,
    make_monitor_row,
    make_device_location,
    make_order_event,
    make_app_day_report,
)


def test_export_writes_plain_text_and_overwrites_on_rerun(spark, feeds, out_dir):
    def export_and_read_lines(*locations: dict) -> list[str]:
        jobs.device_city_export(spark, feeds(device_locations=list(locations)), out_dir)
        files = Path(out_dir, "device_city_export", "event_day=20141226").glob("part-*")
        return sorted(
            line for file in files for line in file.read_text("utf-8").splitlines()
        )

    excluded_rows = [make_device_location("a", city) for city in ("x", "", None)] + [
        make_device_location(cuid, "甲市") for cuid in ("", None)
    ]
    excluded_rows += [
        make_device_location("b", "甲市", "20141225"),
        make_device_location("b", "甲市", event_product="LBS"),
    ]
    valid_rows = [
        make_device_location("a", "甲市"),
        make_device_location("a", "甲县"),
        make_device_location(" ", '"乙 市'),
    ]
    assert export_and_read_lines(*valid_rows, *excluded_rows) == [' \t"乙 ', "a\t甲"]
    assert export_and_read_lines(make_device_location("c", "丙市")) == ["c\t丙"]


def test_alert_thresholds(spark, feeds):
    def make_report_pair(
        app: str, previous_ratio: str, current_ratio: str
    ) -> list[dict]:
        return [
            make_app_day_report(app, "20141025", previous_ratio),
            make_app_day_report(app, "20141026", current_ratio),
        ]

    reports = [
        *make_report_pair("growth of 0.195", "15%", "17.925%"),
        *make_report_pair("growth of 0.194", "15%", "17.91%"),
        *make_report_pair("from below the floor", "14.99%", "40%"),
        *make_report_pair("high share", "20%", "N/A"),
        *make_report_pair("900000001", "90%", "90%"),
        make_app_day_report("many sellers", "20141025", "N/A", total_seller_day=100),
        make_app_day_report("just below", "20141025", "19.999%", total_seller_day=99),
        make_app_day_report("no title", "20141025", "90%", title=None),
        make_app_day_report("just below", "20141025", "90%", ds="20141026"),
    ]
    alert_df = jobs.app_case_alert(spark, feeds(app_day_reports=reports))
    assert Counter(row.appkey for row in alert_df.collect()) == {
        "growth of 0.195": 2,
        "high share": 2,
        "many sellers": 1,
    }


def test_alert_returns_full_history_with_ratios_sorted_lexicographically(spark, feeds):
    history = [
        ("20150101", "9%"),
        ("20150101", "15%"),
        ("20150101", "15%"),
        ("20141231", "5%"),
        (None, "1%"),
    ]
    data_dir = feeds(
        app_day_reports=[
            make_app_day_report("a", *row, ds="20150102") for row in reversed(history)
        ]
    )
    alert_df = jobs.app_case_alert(
        spark,
        data_dir,
        days=RunDays.of("20150102"),
        levels=AppThresholds(share=Decimal(5)),
    )
    assert collect_rows(alert_df, "event_date", "caseo_ratio") == history


def test_prior_has_one_row_per_count_and_nickname_total(spark, feeds, out_dir):
    calls = [make_case_call(1, "a", order, seller_nick="old") for order in (1, 2, 2)]
    calls += [make_case_call(1, "a", order, seller_nick="new") for order in (3, 4, 5)]
    calls += [
        make_case_call(None, "a", 6),
        make_case_call(None, "a", 7, seller_nick="other"),
    ]
    calls += [
        make_case_call(2, "a", None),
        make_case_call(1, "too late", 9, "20141026"),
    ]
    jobs.seller_app_prior(spark, feeds(case_calls=calls), out_dir)
    actual = collect_rows(
        prior_table(spark, out_dir).read(), "seller_id", "seller_nick", "app_prior_prob"
    )
    renamed_seller_rows = [
        (1, "old", "1.00000"),
        (1, "old", "0.66667"),
        (1, "new", "1.50000"),
        (1, "new", "1.00000"),
    ]
    assert_rows_equal(
        actual,
        [
            *renamed_seller_rows,
            (None, "nick", None),
            (None, "other", None),
            (2, "nick", None),
        ],
    )


def test_posterior_favours_new_app_and_is_null_when_all_weights_are_zero(
    spark, feeds, out_dir
):
    calls = [
        make_case_call(1, "a", 1),
        make_case_call(1, "a", 2),
        make_case_call(1, "b", 2),
        *(make_case_call(1, app, 3, "20141026") for app in "abc"),
    ]
    calls += [
        make_case_call(
            1,
            "created too early",
            4,
            "20141026",
            gmt_create=make_timestamp("20141025", "23:59:59"),
        )
    ]
    calls += [
        *(make_case_call(2, "usual", order) for order in range(3000)),
        make_case_call(2, "rare", 1),
        make_case_call(2, "rare", 2, "20141027"),
    ]
    jobs.seller_app_posterior(spark, feeds(case_calls=calls), out_dir)
    expected = [
        ("20141026", 1, "a", "0.222", "0.666", "0.333"),
        ("20141026", 1, "b", "0.111", "0.666", "0.167"),
        ("20141026", 1, "c", "0.333", "0.666", "0.500"),
        ("20141027", 2, "rare", "0.000", "0.000", None),
    ]
    assert_rows_equal(
        posterior_table(spark, out_dir).read_day("20141027").drop("seller_nick"),
        expected,
    )
    assert sorted(path.name for path in Path(out_dir).iterdir()) == [
        "seller_app_posterior",
        "seller_app_prior",
    ]


def test_flow_report(spark, feeds):
    monitor_rows = [
        make_monitor_row("busy", orders=5000),
        make_monitor_row("wide", orders=30, owners=800),
        make_monitor_row("new", 20, 8),
    ]
    monitor_rows += [
        make_monitor_row("quiet", 4999, 799, 99),
        make_monitor_row("not counted", 9000),
        make_monitor_row(None, 9000),
    ]
    series = [
        make_series_row("busy", "93"),
        make_series_row("wide", "n/a"),
        *(make_series_row(ip, "7") for ip in ("new", "quiet", None)),
    ]
    series += [
        make_series_row("busy", "900", "20141019"),
        make_series_row("busy", "100", "20141020"),
    ]
    series += [
        make_series_row("busy", "99", "20141026"),
        make_series_row("wide", "5", "20141026"),
    ]
    events = [make_order_event("new", owner) for owner in (1, 2, 3, 4)] + [
        make_order_event("new", 1, ds="20141026"),
        make_order_event("wide", None),
    ]
    events += [
        make_order_event("new", 2, ds="20141025"),
        make_order_event("busy", 1),
        make_order_event("busy", 1, ds="20141026"),
    ]
    events = [{**row, "src_channel": "WEB_B"} for row in events] + [
        make_order_event("quiet", owner) for owner in range(9)
    ]

    data_dir = feeds(
        source_day_monitor=monitor_rows, source_day_series=series, order_events=events
    )
    thresholds = FlowThresholds(new_owners=3)
    channel = Channel(src_channel="WEB_B")
    report_df = jobs.order_flow_report(
        spark, data_dir, levels=thresholds, channel=channel
    )
    assert collect_rows(
        report_df,
        "src_ip",
        "new_owner_cnt",
        "new_owner_ratio",
        "diff_order_cnt_uv",
        "diff_ratio",
    ) == [
        ("busy", None, "MISS_OWNER_INFO", -7, "-7%"),
        ("wide", 0, "0%", None, None),
        ("new", 3, "38%", 7, "+∞"),
    ]


def test_alert_reads_generated_report_snapshot(spark, feeds, out_dir):
    calls = [make_case_call(1, "common", order, "20141025") for order in range(6)] + [
        make_case_call(1, "rare", 1, "20141025")
    ]
    jobs.app_day_report_build(spark, feeds(case_calls=calls), out_dir)
    assert collect_rows(
        jobs.app_case_alert(spark, out_dir), "appkey", "caseo_ratio"
    ) == [("common", "100.00%")]


def test_backfill_clears_reprocessed_partitions_and_preserves_others(
    spark, feeds, out_dir
):
    days = ["20141026", "20141027", "20141028"]
    series = [make_series_row("x", "1", day) for day in days]
    for order_count, first_day in ((5000, None), (1, "20141027")):
        data_dir = feeds(
            source_day_monitor=[
                make_monitor_row("x", order_count, ds=day) for day in days
            ],
            source_day_series=series,
        )
        jobs.order_flow_backfill(spark, data_dir, out_dir, first_day=first_day)
    assert collect_rows(
        spark.read.parquet(f"{out_dir}/order_flow_report"), "event_date"
    ) == [(20141026,)]
