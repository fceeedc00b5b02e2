"""Test iterative jobs against in-memory reference implementations on sample, fuzzed and empty feeds."""

from __future__ import annotations

from collections import Counter

from leaktrace import jobs
from leaktrace.plans.blame.sql import CURRENT_FILTER, HISTORY_FILTER
from leaktrace.plans.sql import CALLS_CTE, PULLS_CTE
from tests import brute_force
from tests.compare import assert_rows_equal, query, collect_rows
from tests.feeds import make_case_call, make_order_event

FOREIGN_LINKS = f"""
WITH {PULLS_CTE} SELECT DISTINCT src_ip, owner_id FROM pulls WHERE is_foreign AND src_ip NOT IN ('', 'unknown')
"""
EXTERNAL_READS = "FROM case_calls WHERE appkey <> '900000001' AND order_id IS NOT NULL"


def test_risk_propagation_matches_reference(spark, any_feeds):
    abusive_sources = {
        source
        for (source,) in query(
            any_feeds, "SELECT src_ip FROM source_verdicts WHERE abusive"
        )
    }
    expected = brute_force.propagate_risk(
        query(any_feeds, FOREIGN_LINKS), abusive_sources
    )
    assert_rows_equal(jobs.abuse_risk_propagation(spark, any_feeds), expected)


def test_dense_core_matches_reference(spark, any_feeds):
    edges = set(query(any_feeds, FOREIGN_LINKS))
    total_degrees, core_degrees = (
        Counter(source for source, _ in edge_set)
        for edge_set in (edges, brute_force.bipartite_core(edges, 10, 3))
    )
    assert_rows_equal(
        jobs.source_seller_dense_core(spark, any_feeds),
        [(s, n, total_degrees[s]) for s, n in core_degrees.items()],
    )


def test_leak_shares_match_reference(spark, any_feeds):
    reads = query(any_feeds, f"SELECT appkey, order_id {EXTERNAL_READS}")
    assert_rows_equal(
        jobs.leak_share_em(spark, any_feeds), brute_force.estimate_leak_shares(reads)
    )


def test_app_set_cover_matches_reference(spark, any_feeds):
    reads = query(
        any_feeds,
        f"SELECT seller_id, appkey, order_id {EXTERNAL_READS} AND seller_id IS NOT NULL",
    )
    assert_rows_equal(
        jobs.case_cover_apps(spark, any_feeds), brute_force.greedy_cover(reads)
    )


def test_daily_posteriors_match_reference(spark, any_feeds):
    counts_sql = "seller_id, appkey, count(DISTINCT order_id) FROM calls"
    history = query(
        any_feeds,
        f"WITH {CALLS_CTE} SELECT {counts_sql} WHERE {HISTORY_FILTER} GROUP BY ALL",
    )
    cases = query(
        any_feeds,
        f"WITH {CALLS_CTE} SELECT event_date, {counts_sql} WHERE {CURRENT_FILTER} GROUP BY ALL",
    )
    assert_rows_equal(
        jobs.posterior_daily_chain(spark, any_feeds),
        brute_force.compute_daily_posteriors(history, cases),
    )


def test_separates_synthetic_campaigns_despite_shared_readers(spark, feeds):
    calls, pulls, expected = [], [], set()
    for campaign in range(3):
        sellers = range(10 * campaign, 10 * campaign + 6)
        apps, address = [f"first{campaign}", f"second{campaign}"], f"::{campaign}"
        expected.add(frozenset([*map(str, sellers), *apps, address]))
        for seller in sellers:
            orders = range(10 * seller, 10 * seller + 4 + seller % 3)
            calls += [
                make_case_call(seller, app, order)
                for app in [*apps, "900000001"]
                for order in orders
            ]
            calls += [
                make_case_call(seller, "popular", orders[0]),
                make_case_call(seller, None, orders[0]),
                make_case_call(None, "x", orders[0]),
            ]
            pulls += [
                make_order_event(source, seller, order, user_id=-1)
                for source in (address, "unknown")
                for order in orders
            ]
            pulls += [
                make_order_event("own office", seller, orders[0]),
                make_order_event("no case", seller, -5, user_id=-1),
            ]

    members_df = jobs.case_campaign_communities(
        spark, feeds(case_calls=calls * 2, order_events=pulls)
    )
    actual = brute_force.group_into_sets(
        collect_rows(members_df.filter("member != 'popular'"), "campaign", "member")
    )
    assert set(map(frozenset, actual.values())) == expected


def test_campaign_members_are_unique_and_counts_are_consistent(spark, any_feeds):
    members = jobs.case_campaign_communities(spark, any_feeds).collect()
    assert len({(m.kind, m.member) for m in members}) == len(members)
    apps = query(
        any_feeds, f"SELECT DISTINCT appkey {EXTERNAL_READS} AND seller_id IS NOT NULL"
    )
    assert_rows_equal([(m.member,) for m in members if m.kind == "app"], apps)
    member_counts = Counter((m.campaign, m.kind) for m in members)
    for m in members:
        expected_counts = [
            member_counts[m.campaign, kind] for kind in ("seller", "app", "address")
        ]
        assert [
            m.campaign_sellers,
            m.campaign_apps,
            m.campaign_addresses,
        ] == expected_counts
        assert 0 <= m.campaign_reads <= m.case_reads
