"""Test that estimates stay within their error bounds, even when cardinality exceeds sketch capacity."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from leaktrace import jobs
from leaktrace.days import RunDays
from leaktrace.plans.blame.sql import RUNNING_PRIOR, SORTED_CALL_DELAYS
from leaktrace.plans.flow.sql import EXACT_READ_COUNTS, EXACT_WEEKLY_REACH
from tests.compare import assert_rows_equal, query, collect_rows
from tests.feeds import make_case_call, make_order_event, write_feeds


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write high-cardinality feeds with more IDs per key and readers per day than any sketch retains."""
    rng = random.Random(3)
    calls = [
        make_case_call(
            1, "a", rng.randrange(80_000), ds=rng.choice(["20141019", "20141020"])
        )
        for _ in range(60_000)
    ]
    for row in calls:
        row["call_time"] = row["call_time"].replace(
            minute=rng.randrange(60), second=rng.randrange(60)
        )
    readers = (
        ["gateway"] * 20_000
        + ["on the level"] * 200
        + ["below"] * 99
        + [str(i) for i in range(19_701)]
    )
    rng.shuffle(readers)
    events = [
        make_order_event(reader, order // 2, order)
        for order, reader in enumerate(readers)
    ]
    events += [
        make_order_event("gateway", order // 2, order, "20141028")
        for order in range(30_000, 45_000)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("crowded"), case_calls=calls, order_events=events
    )


@pytest.fixture(params=["sample", "hostile", "empty", "crowded"])
def any_feeds(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(estimate: int, exact_count: int) -> None:
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 1) and (
        estimate == 0
    ) == (exact_count == 0)


def test_prior_estimate_is_within_error_bounds(spark, any_feeds):
    exact = {
        (seller, app): order_count
        for seller, app, order_count, *_ in query(any_feeds, RUNNING_PRIOR)
    }
    estimated = collect_rows(jobs.seller_app_prior_estimate(spark, any_feeds))
    assert_rows_equal([row[:2] for row in estimated], exact)
    seller_totals = Counter()
    for seller, app, order_count, _ in estimated:
        assert_close(order_count, exact[seller, app])
        seller_totals[seller] += order_count
    assert all(
        prior == order_count / seller_totals[seller]
        for seller, _, order_count, prior in estimated
    )


def test_weekly_reach_is_within_error_bounds(spark, any_feeds):
    exact = {row[:3]: row[3:] for row in query(any_feeds, EXACT_WEEKLY_REACH)}
    estimated = collect_rows(jobs.source_weekly_reach_estimate(spark, any_feeds))
    assert_rows_equal([row[:3] for row in estimated], exact)
    for row in estimated:
        for estimate, exact_count in zip(row[3:], exact[row[:3]], strict=True):
            assert_close(estimate, exact_count)


def test_heavy_hitters_are_detected_within_error_bounds(spark, any_feeds):
    exact = {row[:3]: row[3:] for row in query(any_feeds, EXACT_READ_COUNTS)}
    heavy_hitters = {
        row[:3]: row[3:]
        for row in collect_rows(jobs.heavy_order_readers(spark, any_feeds))
    }
    assert heavy_hitters.keys() >= {
        reader
        for reader, (read_count, total) in exact.items()
        if 200 * read_count >= total
    }
    for reader, (estimate, total) in heavy_hitters.items():
        read_count, exact_total = exact[reader]
        assert (
            total == exact_total
            and 400 * read_count >= total
            and 400 * abs(estimate - read_count) <= total
        )


def test_delay_quantiles_are_within_rank_error_bounds(spark, any_feeds):
    delays = dict(query(any_feeds, SORTED_CALL_DELAYS))
    profiles = collect_rows(jobs.call_delay_quantiles(spark, any_feeds))
    assert_rows_equal(
        [row[:2] for row in profiles],
        [(app, len(values)) for app, values in delays.items()],
    )
    for app, call_count, *quantiles in profiles:
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays[app], delay) + 1
            max_rank = bisect_right(delays[app], delay)
            tolerance = call_count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * call_count
                <= max_rank + tolerance
            )


def test_incremental_runs_use_stored_sketches_without_historical_rows(
    spark, feeds, out_dir
):
    initial_dir = feeds(
        case_calls=[make_case_call(1, "a", 1), make_case_call(1, "a", 2)],
        order_events=[make_order_event("x", 1, 1, "20141021")],
    )
    jobs.seller_app_prior_estimate(
        spark, initial_dir, out_dir, days=RunDays.of("20141026")
    )
    jobs.source_weekly_reach_estimate(spark, initial_dir, out_dir)

    incremental_dir = feeds(
        case_calls=[
            make_case_call(1, "a", 2, "20141025"),
            make_case_call(1, "a", 3, "20141025"),
        ],
        order_events=[make_order_event("x", 1, 2)],
    )
    assert_rows_equal(
        jobs.seller_app_prior_estimate(spark, incremental_dir, out_dir),
        [(1, "a", 3, 1.0)],
    )
    reach_df = jobs.source_weekly_reach_estimate(
        spark, incremental_dir, out_dir, first_day="20141027"
    )
    assert_rows_equal(reach_df, [("x", "20141027", 2, 1, 2)])
