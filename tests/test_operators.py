"""Test the operators against reference implementations, including when large groups are split across tasks."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, floor, lag, lit, rank

from leaktrace.operators.communities import detect_bipartite_communities
from leaktrace.operators.cover import greedy_set_cover
from leaktrace.operators.graphs import bipartite_core, with_connected_component
from leaktrace.operators.joins import TILE_SIZE, skew_join, with_totals
from leaktrace.operators.ordering import (
    top_label,
    value_at_rank,
    with_previous,
    with_rank,
    with_running_sums,
)
from leaktrace.operators.sets import co_occurring_pairs, dedup_sets
from leaktrace.operators.similarity import (
    find_prefix_matches,
    find_similar_sets,
    find_candidate_pairs,
)
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def scores(frame, dice, many_tasks):
    rows = [
        (dice.choice(["hot", "hot", "a", "b", None]), position, dice.randrange(9))
        for position in range(300)
    ]
    return frame(rows, "key string, place int, value int")


def test_skew_join_matches_null_keys(frame):
    detail_df = frame([(1,), (None,), (0,)], "key int")
    summary_df = frame([(None, "none"), (1, "one")], "key int, n string")
    assert_rows_equal(
        skew_join(detail_df, summary_df, ["key"], "left"),
        [(1, "one"), (None, "none"), (0, None)],
    )


def test_top_label_breaks_ties_by_code_point_and_skips_nulls(frame):
    labels_df = frame(
        [("\U00020000", 2), ("～", 2), ("a", 1), (None, 9)], "label string, score int"
    )
    assert labels_df.agg(top_label("label", "score")).first()[0] == "～"


def test_with_previous_matches_lag_across_buckets(scores):
    expected_df = scores.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("place"))
    )
    actual_df = with_previous(
        scores, ["key"], ["place"], floor(col("place") / 7), "value", "before"
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_window_function(scores, keys):
    order_by = [desc("value"), asc("place")]
    expected_df = scores.withColumn(
        "so_far", F.sum("value").over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_rows_equal(
        with_running_sums(scores, keys, order_by, so_far=col("value")),
        collect_rows(expected_df),
    )


def test_rank_matches_window_function(scores):
    expected_df = scores.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_rows_equal(
        with_rank(scores, ["key"], "value", "rank"), collect_rows(expected_df)
    )


def test_value_at_rank_counts_ties_and_excludes_small_groups(frame):
    df = frame(
        [("a", 5), ("a", 1), ("a", 1), ("a", 7), ("b", 1), ("b", 2)],
        "key string, value int",
    )
    assert_rows_equal(value_at_rank(df, ["key"], "value", lit(3)), [("a", 4, 5)])


def test_dedup_sets_keeps_smallest_key(frame):
    df = frame(
        [(3, "a"), (3, "b"), (2, "b"), (2, "a"), (1, "a")], "key int, member string"
    )
    assert_rows_equal(
        dedup_sets(df, "key", "member"),
        [(2, "a", 2, 2), (2, "b", 2, 2), (1, "a", 1, 1)],
    )


def test_co_occurring_pairs_emits_each_pair_once_across_tiles(frame):
    members = range(3 * TILE_SIZE + 1)
    df = with_totals(
        frame([(1, m) for m in members] + [(2, 0)], "key int, m int"),
        ["key"],
        size=count("*"),
    )
    assert sorted(
        collect_rows(co_occurring_pairs(df, "key", "m", "size"), "a", "b")
    ) == list(combinations(members, 2))


@pytest.mark.parametrize("level", [Fraction(3, 5), Fraction(1, 4)], ids=str)
def test_find_similar_sets_matches_brute_force_jaccard(frame, dice, level):
    templates = [
        dice.sample(range(400), size)
        for size in (1, 3, 5, 8, 10, 10, 16, 40, 3 * TILE_SIZE)
    ]
    sets = [
        [m for m in dice.choice(templates) if dice.random() < 0.8]
        + [dice.randrange(6), -1]
        for _ in range(90)
    ]
    sets += [sets[0]] * (TILE_SIZE + 5) + sets[1:20]
    rows = sorted(
        {(key, member) for key, members in enumerate(sets) for member in members}
    )
    actual_df = find_similar_sets(
        frame(rows, "key int, member int"), "key", "member", level
    )
    assert_rows_equal(actual_df, brute_force.jaccard_similar_pairs(rows, level))


def test_common_subset_below_threshold_yields_no_candidate_pairs(frame):
    sets = [
        [*range(-7, 0), *(3 * key + offset for offset in range(3))]
        for key in range(300)
    ]
    rows = [(key, member, 10) for key, members in enumerate(sets) for member in members]
    assert (
        find_candidate_pairs(
            frame(rows, "key int, member int, size int"), Fraction(3, 5)
        ).count()
        == 0
    )


def test_banding_prunes_candidates_from_small_universe_with_high_recall(frame, dice):
    sets = [dice.sample(range(200), 13) for _ in range(2000)]
    # Add a near-duplicate of each of the first 100 sets, with Jaccard similarity 10/16.
    sets += [
        members[:10] + dice.sample(sorted(set(range(200)) - set(members)), 3)
        for members in sets[:100]
    ]
    df = frame(
        [(key, m, 13) for key, members in enumerate(sets) for m in members],
        "key int, member int, size int",
    )
    threshold = Fraction(3, 5)
    exact_count, banded_count = (
        find_prefix_matches(df, threshold, miss_rate).filter("a.key <> b.key").count()
        for miss_rate in (0, 0.002)
    )
    assert 10 * banded_count < exact_count
    actual = set(
        collect_rows(find_similar_sets(df, "key", "member", threshold, miss_rate=0.002))
    )
    assert len(actual) >= 95 and actual <= {
        (key, 2000 + key, 10, 10 / 16) for key in range(100)
    }


def test_connected_components_handle_long_chains_and_stars(frame, dice):
    chain = dice.sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    nodes_df = frame(
        [(node,) for node in {node for edge in edges for node in edge}], "node int"
    )
    labelled_df = with_connected_component(
        nodes_df, "node", frame(edges, "a int, b int"), "label"
    )
    components = brute_force.group_into_sets(collect_rows(labelled_df, "label", "node"))
    assert set(map(frozenset, components.values())) == brute_force.connected_components(
        edges
    )


def test_bipartite_core_iteratively_prunes_dangling_path(frame):
    cycle_edges = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    path_edges = [
        edge for node in range(1, 6) for edge in ((node, node - 1), (node, node))
    ]
    assert_rows_equal(
        bipartite_core(
            frame(cycle_edges + path_edges, "a int, b int"), {"a": 2, "b": 2}
        ),
        cycle_edges,
    )


def test_detects_sparse_communities_without_splitting_them(frame, dice):
    blocks = [range(start, start + 100) for start in (0, 100, 200)]
    weights = {(dice.randrange(0, 300, 4), b): 1 for b in range(0, 300, 3)}
    weights |= {
        (a, b): dice.randint(2, 6)
        for block in blocks
        for b in block
        for a in dice.sample(block[::4], 4)
    }
    edges_df = frame(
        [(a, b, weight) for (a, b), weight in weights.items()],
        "a int, b int, weight long",
    )
    communities = brute_force.group_into_sets(
        collect_rows(detect_bipartite_communities(edges_df, 0.01), "b_community", "b")
    )
    assert set(map(frozenset, communities.values())) == set(map(frozenset, blocks))


def test_greedy_set_cover_matches_reference_for_oversized_group(frame, dice):
    reads = {
        (1, f"app{int(dice.expovariate(0.2))}", dice.randrange(150)) for _ in range(300)
    }
    reads |= {(2**62 + 1, "a", 1), (2**62 + 1, "b", 1), (3, "b", 1), (3, "c", 2)}
    df = frame(sorted(reads), "seller long, app string, item long")
    expected = [
        (seller, app, gain)
        for seller, _, app, gain, _, _ in brute_force.greedy_cover(reads)
    ]
    assert_rows_equal(
        greedy_set_cover(df, "seller", "app", "item", task_rows=60), expected
    )
