"""Tests of the attribution, order flow, feed quality and location analyses against hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from leaktrace import jobs
from tests.compare import assert_rows_equal, collect_rows
from tests.feeds import (
    make_timestamp,
    make_case_call,
    make_series_row,
    make_monitor_row,
    make_device_location,
    make_order_event,
    make_app_day_report,
    write_feeds,
)

PAST = "20141020"
BASE = "20141025"
YESTERDAY = "20141026"
TODAY = "20141027"
NEAR, NEXT = "10.1.2.3", "10.1.7.7"

EXPECTED_ATTRIBUTION = {
    jobs.seller_app_weights: [
        (YESTERDAY, 1, "nick", "a", 0.33333, 0.75, 0.25),
        (YESTERDAY, 1, "nick", "b", 0.66667, 0.25, 0.167),
        (YESTERDAY, 2, "nick", "a", 0.5, 1.0, 0.5),
        (YESTERDAY, 2, "nick", "c", 0.5, 1.0, 0.5),
        (YESTERDAY, 3, "nick", "b", 1.0, 1.0, 1.0),
    ],
    jobs.posterior_by_seller_id: [
        (YESTERDAY, 1, "a", 0.33333, 0.75, False, 0.25, 0.6, 1),
        (YESTERDAY, 1, "b", 0.66667, 0.25, False, 0.167, 0.4, 2),
        (YESTERDAY, 2, "a", 0.5, 1.0, False, 0.5, 0.5, 1),
        (YESTERDAY, 2, "c", 0.5, 1.0, True, 0.5, 0.5, 1),
        (YESTERDAY, 3, "b", 1.0, 1.0, True, 1.0, 1.0, 1),
    ],
    jobs.posterior_walk_forward: [
        (PAST, 1, "a", 0.75, 1.0, 0.75, 0.75),
        (PAST, 1, "b", 0.25, 1.0, 0.25, 0.25),
        (PAST, 2, "a", 1.0, 1.0, 1.0, 1.0),
        (YESTERDAY, 1, "a", 0.33333, 0.75, 0.25, 0.6),
        (YESTERDAY, 1, "b", 0.66667, 0.25, 0.167, 0.4),
        (YESTERDAY, 2, "a", 0.5, 1.0, 0.5, 0.5),
        (YESTERDAY, 2, "c", 0.5, 1.0, 0.5, 0.5),
        (YESTERDAY, 3, "b", 1.0, 1.0, 1.0, 1.0),
    ],
    jobs.app_suspicion_ranking: [
        ("b", 2, 2, 1, 1, 1.4, 1),
        ("a", 2, 2, 2, 0, 1.1, 2),
        ("c", 1, 1, 1, 1, 0.5, 3),
    ],
    jobs.alerted_app_sellers: [
        ("b", 1, 1, YESTERDAY, YESTERDAY, 0.4, 0),
        ("b", 3, 1, YESTERDAY, YESTERDAY, 1.0, 1),
    ],
    jobs.new_app_spread: [
        ("a", 2, 0, 0, 0, False),
        ("b", 1, 0, 1, 0, False),
        ("c", 0, 1, 0, 1, True),
    ],
    jobs.app_pair_overlap: [
        ("a", "b", 6, 4, 1, 1 / 9, 0.25),
        ("a", "c", 6, 1, 1, 1 / 6, 1.0),
    ],
    jobs.posterior_backtest: [
        ("posterior", 2, 1, 0.5),
        ("case_share", 2, 0, 0.0),
        ("prior", 2, 1, 0.5),
    ],
}

EXPECTED_FLOW = {
    jobs.new_source_seller_pairs: [(NEAR, 3, 2), (NEXT, 3, 1), ("unknown", 1, 1)],
    jobs.source_seller_turnover: [
        (NEAR, YESTERDAY, 2, 2, 0, 0),
        (NEAR, TODAY, 2, 1, 1, 1),
        (NEXT, TODAY, 1, 1, 0, 0),
        ("unknown", TODAY, 1, 1, 0, 0),
    ],
    jobs.seller_new_source_alert: [(1, 2, 1, 2, 1, 1, True), (3, 2, 2, 2, 2, 1, False)],
    jobs.subnet_flow_rollup: [
        *(
            (YESTERDAY, subnet, 1, 2, 2, 0)
            for subnet in ("10.1.2.0/24", "10.1.0.0/16", "all")
        ),
        (TODAY, "10.1.2.0/24", 1, 3, 2, 1),
        (TODAY, "10.1.7.0/24", 1, 1, 1, 1),
        (TODAY, "10.1.0.0/16", 2, 3, 2, 1),
        (TODAY, "other", 1, 1, 1, 1),
        (TODAY, "all", 3, 4, 2, 2),
    ],
    jobs.source_account_rings: [(NEAR, NEAR, 2, 1), (NEXT, NEAR, 2, 1)],
    jobs.source_case_rate: [
        ("IP", NEAR, 4, 1, 0.25, 0.625),
        ("IP", NEXT, 1, 1, 1.0, 2.5),
        ("IP", "unknown", 1, 1, 1.0, 2.5),
    ],
    jobs.case_order_last_pull: [
        (5, TODAY, 2, make_timestamp(TODAY, "15:00:00"), NEXT, 9),
        (7, YESTERDAY, 0, None, None, None),
    ],
    jobs.reported_source_exposure: [
        (3, 1, 1, 1, 1, make_timestamp(TODAY), make_timestamp(TODAY))
    ],
    jobs.flow_rule_backtest: [
        ("orders", 1, 0, 1, 1, 1.0, 0.5),
        ("owners", 0, 0, 2, 1, None, 0.0),
        ("mismatch", 0, 1, 2, 0, 0.0, 0.0),
        ("new_owners", 0, 0, 2, 1, None, 0.0),
        ("any", 1, 1, 1, 0, 0.5, 0.5),
    ],
}


def collect_rows_with_floats(df: DataFrame) -> list[tuple]:
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in collect_rows(df)
    ]


@pytest.fixture(scope="module")
def three_sellers(tmp_path_factory) -> str:
    """Write feeds where seller 1's prior outweighs the case share, seller 2 has a tie with a new app, and seller 3 has no history."""
    history = [
        (1, "a", 1),
        (1, "a", 1),
        (1, "a", 2),
        (1, "a", 3),
        (1, "b", 4),
        (2, "a", 5),
    ]
    current = [
        (1, "a", 10),
        (1, "b", 10),
        (1, "b", 11),
        (2, "a", 12),
        (2, "c", 12),
        (3, "b", 13),
    ]
    verdicts_by_seller = {1: "a", 2: "c", 3: None}
    return write_feeds(
        tmp_path_factory.mktemp("blame"),
        case_calls=[make_case_call(*keys, PAST) for keys in history]
        + [make_case_call(*keys, YESTERDAY) for keys in current],
        case_verdicts=[
            dict(verdict_id=seller_id, seller_id=seller_id, appkey=app, closed_ds=TODAY)
            for seller_id, app in verdicts_by_seller.items()
        ],
        app_day_reports=[
            make_app_day_report("b", BASE, "50%"),
            make_app_day_report("a", BASE, "5%"),
        ],
    )


@pytest.fixture(scope="module")
def three_addresses(tmp_path_factory) -> str:
    """Write feeds where account 9 reads seller 3's order 5 from two IPs in the same /16, one of which is on the daily report."""
    reviews = enumerate([(NEAR, True), (NEAR, False), (NEXT, True), ("unknown", False)])
    return write_feeds(
        tmp_path_factory.mktemp("flow"),
        order_events=[
            make_order_event(NEAR, 1, 1, YESTERDAY),
            make_order_event(NEAR, 2, 2, YESTERDAY),
            make_order_event(NEAR, 1, 1),
            make_order_event(NEAR, 3, 5, user_id=9),
            make_order_event(NEAR, 3, 6),
            make_order_event(
                NEXT, 3, 5, user_id=9, event_time=make_timestamp(TODAY, "15:00:00")
            ),
            make_order_event("unknown", 1, 7, user_id=8),
        ],
        case_calls=[
            make_case_call(3, "a", 5, TODAY),
            make_case_call(1, "a", 7, YESTERDAY),
        ],
        source_day_monitor=[
            make_monitor_row(NEAR, orders=5000),
            make_monitor_row(NEXT),
            make_monitor_row("unknown", mismatch=100),
        ],
        source_day_series=[make_series_row(NEAR, "5000"), make_series_row(NEXT, "1")],
        source_verdicts=[
            dict(review_id=review_id, src_ip=src_ip, ds=TODAY, abusive=is_abusive)
            for review_id, (src_ip, is_abusive) in reviews
        ],
    )


@pytest.mark.parametrize("job", EXPECTED_ATTRIBUTION, ids=lambda job: job.__name__)
def test_attribution_jobs_return_expected_rows(spark, three_sellers, job):
    assert_rows_equal(
        collect_rows_with_floats(job(spark, three_sellers)), EXPECTED_ATTRIBUTION[job]
    )


@pytest.mark.parametrize("job", EXPECTED_FLOW, ids=lambda job: job.__name__)
def test_order_flow_jobs_return_expected_rows(spark, three_addresses, job):
    assert_rows_equal(job(spark, three_addresses), EXPECTED_FLOW[job])


def test_growth_is_rounded_before_threshold_comparison(spark, feeds):
    shares = {
        "half": ("20%", "23.9%"),
        "less": ("16%", "19.1%"),
        "comes": ("1%", "15%"),
        "goes": ("15%", "N/A"),
    }
    rows = [
        make_app_day_report(app, day, daily_shares[i])
        for app, daily_shares in shares.items()
        for i, day in enumerate([BASE, YESTERDAY])
    ]
    data_dir = feeds(
        app_day_reports=[
            *rows,
            make_app_day_report("wide", BASE, None, total_seller_day=100),
        ]
    )
    expected_reasons = [
        ("half", "share", 20.0),
        ("half", "growth", 0.2),
        ("wide", "sellers", 100.0),
    ]
    assert_rows_equal(
        jobs.app_alert_reasons(spark, data_dir).drop("title"), expected_reasons
    )
    expected_growth = [
        ("half", 20.0, 23.9, 0.2, False, True),
        ("less", 16.0, 19.1, 0.19, False, False),
        ("comes", None, 15.0, None, True, True),
        ("goes", 15.0, None, 0.0, False, False),
    ]
    assert_rows_equal(
        collect_rows_with_floats(
            jobs.app_share_growth_full(spark, data_dir).drop("title")
        ),
        expected_growth,
    )


def test_episode_spans_month_boundary_and_ends_on_day_without_alert(spark, feeds):
    counts_by_day = {
        "20140930": (5000, 1, 0),
        "20141001": (1, 800, 0),
        "20141002": (4999, 799, 99),
        "20141003": (None, 1, 100),
    }
    data_dir = feeds(
        source_day_monitor=[
            make_monitor_row(NEAR, *counts, day)
            for day, counts in counts_by_day.items()
        ]
    )
    expected_episodes = [
        (NEAR, "20140930", "20141001", 2, 1, 5000, False),
        (NEAR, "20141003", "20141003", 1, 2, None, True),
    ]
    assert_rows_equal(jobs.source_alert_episodes(spark, data_dir), expected_episodes)


def test_earlier_spike_does_not_mask_outlier(spark, feeds):
    history = ["10", "12", "14", "n/a", "16", "18", "20", "900"]
    series = {NEAR: [*history, " 37 "], NEXT: [*history, "36"]}
    rows = [
        make_series_row(src_ip, raw_count, f"2014101{i}")
        for src_ip, raw_counts in series.items()
        for i, raw_count in enumerate(raw_counts)
    ]
    outliers_df = jobs.source_robust_outliers(spark, feeds(source_day_series=rows))
    assert_rows_equal(outliers_df, [(NEAR, "20141018", 37, 7, 16.0, 4.0)])


def test_flow_reconciliation_reports_each_discrepancy_type(spark, feeds):
    monitor_rows = [
        make_monitor_row(src_ip, 12)
        for src_ip in ("same", "left", "twice", "twice", "blank", "other")
    ]
    series = {"same": "0012", "right": "3", "twice": "12", "blank": "-", "other": "13"}
    data_dir = feeds(
        source_day_monitor=monitor_rows,
        source_day_series=[make_series_row(*entry) for entry in series.items()],
    )
    expected_discrepancies = [
        ("left", "monitor_only", 1, 0, 12, None),
        ("right", "series_only", 0, 1, None, 3),
        ("twice", "repeated", 2, 1, 12, 12),
        ("blank", "no_count", 1, 1, 12, None),
        ("other", "differs", 1, 1, 12, 13),
    ]
    assert_rows_equal(
        jobs.flow_feed_reconciliation(spark, data_dir).drop("ds"),
        expected_discrepancies,
    )


def test_reused_nickname_starts_new_version_but_counts_as_one_variant(spark, feeds):
    nicks = [
        (PAST, "old"),
        (BASE, "old"),
        (YESTERDAY, "old"),
        (YESTERDAY, "new"),
        (TODAY, "old"),
        (TODAY, None),
    ]
    calls = [
        make_case_call(1, "a", order_id, day, seller_nick=nick)
        for order_id, (day, nick) in enumerate(nicks)
    ]
    data_dir = feeds(case_calls=[*calls, make_case_call(2, "a", 0, BASE, title="App")])
    expected_versions = [
        (1, PAST, YESTERDAY, "old"),
        (1, YESTERDAY, TODAY, "new"),
        (1, TODAY, None, "old"),
    ]
    assert_rows_equal(
        jobs.seller_nick_history(spark, data_dir),
        [*expected_versions, (2, BASE, None, "nick")],
    )
    expected_conflicts = [
        ("seller_nicks", "1", 3, 6, PAST, TODAY),
        ("app_titles", "a", 2, 7, PAST, TODAY),
        ("order_sellers", "0", 2, 2, PAST, BASE),
    ]
    assert_rows_equal(jobs.case_key_conflicts(spark, data_dir), expected_conflicts)


def test_cumulative_arrival_share_includes_negative_lag(spark, feeds):
    events = [
        make_order_event(NEAR, 1, ds=day, event_time=make_timestamp(YESTERDAY))
        for day in (BASE, YESTERDAY, YESTERDAY, "20141101")
    ]
    profile_df = jobs.late_arrival_profile(
        spark, feeds(order_events=[*events, make_order_event(NEAR, 1, event_time=None)])
    )
    assert_rows_equal(
        profile_df,
        [
            ("order_events", YESTERDAY, *lag_stats)
            for lag_stats in [(-1, 1, 0.25), (0, 2, 0.75), (6, 1, 1.0)]
        ],
    )


def test_snapshot_diff_uses_previous_available_snapshot(spark, feeds):
    snapshots = {
        BASE: {"same": 5, "goes": 5, "filled": None},
        TODAY: {"same": 5, "comes": 6, "filled": 7},
    }
    rows = [
        make_app_day_report(app, PAST, "1%", day, appkey_total_order_day=order_count)
        for day, counts_by_app in snapshots.items()
        for app, order_count in counts_by_app.items()
    ]
    expected_changes = [
        (TODAY, "goes", "removed", 5, None, 1, None),
        (TODAY, "comes", "added", None, 6, None, 1),
        (TODAY, "filled", "changed", None, 7, 1, 1),
    ]
    assert_rows_equal(
        jobs.app_report_snapshot_diff(spark, feeds(app_day_reports=rows)).drop(
            "event_date", "title"
        ),
        expected_changes,
    )


def test_location_jobs_handle_round_trip_and_relocation(spark, feeds):
    first_day, second_day = "20141225", "20141226"
    trip_location = make_device_location(
        "travels", "B市", second_day, event_time=make_timestamp(second_day, "08:00:00")
    )
    observations = [
        ("travels", "A市", first_day),
        ("travels", "A市", second_day),
        ("moves", "A市", first_day),
        ("moves", "B市", second_day),
    ]
    invalid_locations = [
        make_device_location("", "A市"),
        make_device_location("lost", "市"),
    ]
    data_dir = feeds(
        device_locations=[
            trip_location,
            *(make_device_location(*keys) for keys in observations),
            *invalid_locations,
        ]
    )
    expected_distribution = [
        (first_day, "A", 2, 1.0, 2),
        (second_day, "A", 1, 0.33333, 0),
        (second_day, "B", 2, 0.66667, 2),
    ]
    assert_rows_equal(
        collect_rows_with_floats(jobs.city_device_distribution(spark, data_dir)),
        expected_distribution,
    )
    expected_home_cities = [("travels", "A", 2, 2, 0.66667), ("moves", "B", 1, 2, 0.5)]
    assert_rows_equal(
        collect_rows_with_floats(jobs.device_home_city(spark, data_dir)),
        expected_home_cities,
    )
    assert_rows_equal(
        jobs.city_move_flows(spark, data_dir),
        [(second_day, "A", "B", 2, 2), (second_day, "B", "A", 1, 1)],
    )
