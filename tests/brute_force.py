"""Brute-force reference implementations of the iterative jobs, for small in-memory inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def group_into_sets(pairs: Iterable[tuple]) -> dict:
    """Group ``(key, value)`` pairs into a set of values per key."""
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = []
    for edge in map(frozenset, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return set(components)


def bipartite_core(
    edges: set[tuple], min_left_degree: int, min_right_degree: int
) -> set[tuple]:
    while True:
        left_deg, right_deg = Counter(a for a, _ in edges), Counter(b for _, b in edges)
        remaining = {
            (a, b)
            for a, b in edges
            if left_deg[a] >= min_left_degree and right_deg[b] >= min_right_degree
        }
        if remaining == edges:
            return edges
        edges = remaining


def jaccard_similar_pairs(pairs: Iterable[tuple], threshold) -> list[tuple]:
    sets = group_into_sets(pairs)
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if overlap >= threshold * union
    ]


def greedy_cover(reads: Iterable[tuple]) -> list[tuple]:
    """Run greedy set cover per seller over (seller, app, order) rows.

    Return (seller, pick number, app, newly covered orders, covered orders, total orders) rows.
    """
    picks = []
    for seller, pairs in group_into_sets(
        (seller, (app, order)) for seller, app, order in reads
    ).items():
        orders_by_app, all_orders, covered, rank = (
            group_into_sets(pairs),
            {order for _, order in pairs},
            set(),
            0,
        )
        while covered != all_orders:
            neg_gain, app = min(
                (-len(orders - covered), app) for app, orders in orders_by_app.items()
            )
            covered |= orders_by_app[app]
            rank += 1
            picks.append((seller, rank, app, -neg_gain, len(covered), len(all_orders)))
    return picks


def propagate_risk(edges: list[tuple], confirmed: set) -> list[tuple]:
    sellers = group_into_sets(edges)
    sources = group_into_sets((seller, source) for source, seller in edges)
    base = score = {source: float(source in confirmed) for source in sellers}
    for _ in range(10):
        risk = {
            seller: sum(score[s] / len(sellers[s]) for s in neighbours)
            for seller, neighbours in sources.items()
        }
        score = {
            s: 0.15 * base[s]
            + 0.85 * sum(risk[o] / len(sources[o]) for o in sellers[s])
            for s in sellers
        }
    return [(source, source in confirmed, value) for source, value in score.items()]


def estimate_leak_shares(reads: list[tuple]) -> list[tuple]:
    """Estimate each app's leak share from (app, order) rows with 20 EM iterations.

    Return (app, order count, count of orders read only by this app, share) rows.
    """
    orders = group_into_sets(reads)
    apps = group_into_sets((order, app) for app, order in reads)
    share = dict.fromkeys(orders, 1.0)
    for _ in range(20):
        total = {
            order: sum(share[app] for app in readers) for order, readers in apps.items()
        }
        share = {
            app: sum(share[app] / total[order] for order in ids) / len(apps)
            for app, ids in orders.items()
        }
    return [
        (app, len(ids), sum(len(apps[o]) == 1 for o in ids), share[app])
        for app, ids in orders.items()
    ]


def _normalize(values: dict) -> dict:
    return {key: value / sum(values.values()) for key, value in values.items()}


def compute_daily_posteriors(history: list[tuple], cases: list[tuple]) -> list[tuple]:
    """Apply daily Bayesian updates, given (seller, app, orders) history and (day, seller, app, orders) cases.

    Return (day, seller, app, share, prior, posterior) rows.
    """
    history_by_seller = group_into_sets(
        (seller, (app, orders)) for seller, app, orders in history
    )
    beliefs = defaultdict(
        dict,
        {seller: _normalize(dict(apps)) for seller, apps in history_by_seller.items()},
    )
    rows = []
    for (day, seller), apps in sorted(
        group_into_sets(((d, s), (app, n)) for d, s, app, n in cases).items()
    ):
        shares = _normalize(dict(apps))
        priors = {app: beliefs[seller].get(app, 1.0) for app in shares}
        beliefs[seller].update(
            _normalize({app: shares[app] * priors[app] for app in shares})
        )
        rows += [
            (day, seller, app, shares[app], priors[app], beliefs[seller][app])
            for app in shares
        ]
    return rows
