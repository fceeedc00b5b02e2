"""Community detection in weighted bipartite graphs.

The objective is bipartite modularity (Barber, 2007): the fraction of edge weight inside communities minus the
fraction expected by chance. This discounts the weight of hub nodes, so they do not cause unrelated communities
to merge.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, zeroifnull

from leaktrace.operators.graphs import replace_with_leaders
from leaktrace.operators.joins import skew_join
from leaktrace.operators.ordering import top_label
from leaktrace.sources.workspace import materialize, materialize_with_metric

logger = logging.getLogger(__name__)


def _assign_best_communities(
    edges: DataFrame,
    side: str,
    fixed_nodes: DataFrame,
    fixed_side: str,
    total_weight: int,
) -> DataFrame:
    """Assign each node on ``side`` to the community of ``fixed_nodes`` with the highest modularity ``gain``."""
    strength_col = f"{side}_strength"
    volumes = fixed_nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    candidates = (
        skew_join(edges, fixed_nodes.select(fixed_side, "community"), [fixed_side])
        .groupBy(side, strength_col, "community")
        .agg(F.sum("weight").alias("inside"))
    )
    gain = col("inside") / total_weight - (col(strength_col) / total_weight) * (
        col("volume") / total_weight
    )
    return (
        skew_join(candidates, volumes, ["community"])
        .groupBy(side, col(strength_col).alias("strength"))
        .agg(top_label("community", gain).alias("community"), F.max(gain).alias("gain"))
    )


def _find_community_merges(labelled_edges: DataFrame, total_weight: int) -> DataFrame:
    """Return each community (``node``) whose best merge target (``leader``) is larger and is not itself moving."""
    community_edges = materialize(
        labelled_edges.groupBy("a_community", "b_community").agg(
            F.sum("weight").alias("weight")
        )
    )
    endpoints = community_edges.selectExpr(
        "a_community AS node", "b_community AS leader", "weight AS as_a", "0L AS as_b"
    ).union(community_edges.selectExpr("b_community", "a_community", "0L", "weight"))
    volumes = endpoints.groupBy("node").agg(
        F.sum("as_a") / total_weight, F.sum("as_b") / total_weight
    )
    pairs = (
        endpoints.filter("node != leader")
        .groupBy("node", "leader")
        .agg(expr("sum(as_a + as_b) AS weight"))
    )
    for endpoint in ("node", "leader"):
        pairs = skew_join(
            pairs, volumes.toDF(endpoint, f"{endpoint}_a", f"{endpoint}_b"), [endpoint]
        )
    gain = col("weight") / total_weight - expr("node_a * leader_b + leader_a * node_b")
    volume_diff = expr("(leader_a + leader_b) - (node_a + node_b)")
    is_larger = (volume_diff > 0) | ((volume_diff == 0) & expr("leader < node"))
    candidate_merges = (
        pairs.filter(gain > 0)
        .groupBy("node")
        .agg(
            top_label(struct("leader", is_larger.alias("is_larger")), gain).alias(
                "best"
            )
        )
        .filter("best.is_larger")
        .select("node", "best.leader")
    )
    return skew_join(
        candidate_merges,
        candidate_merges.select(col("node").alias("leader")),
        ["leader"],
        "left_anti",
    )


def detect_bipartite_communities(edges: DataFrame, tolerance: float) -> DataFrame:
    """Add ``a_community`` and ``b_community`` to distinct ``(a, b, weight)`` edges, which should be materialized.

    Each ``a`` node starts in its own community. Each iteration assigns every ``b`` and then every ``a`` to its best
    community, then merges whole communities, which single-node moves cannot achieve (Liu and Murata, 2010).
    The search stops when an iteration improves modularity by no more than ``tolerance``.
    """
    strength_edges = edges
    for side in "ab":
        strength_edges = skew_join(
            strength_edges,
            edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_strength")),
            [side],
        )
    strength_edges, total_weight = materialize_with_metric(
        strength_edges, greatest(F.sum("weight"), lit(1))
    )

    a_nodes = strength_edges.selectExpr(
        "a", "a_strength AS strength", "xxhash64(a) AS community"
    ).distinct()
    best_edges, best_modularity = None, float("-inf")
    while True:
        b_nodes = materialize(
            _assign_best_communities(strength_edges, "b", a_nodes, "a", total_weight)
        )
        reassigned_nodes = _assign_best_communities(
            strength_edges, "a", b_nodes, "b", total_weight
        )
        a_nodes, modularity = materialize_with_metric(
            reassigned_nodes, zeroifnull(F.sum("gain"))
        )
        logger.info("modularity is %.4f", modularity)
        labelled_edges = skew_join(
            edges, a_nodes.selectExpr("a", "community AS a_community"), ["a"]
        )
        labelled_edges = skew_join(
            labelled_edges, b_nodes.selectExpr("b", "community AS b_community"), ["b"]
        )
        if modularity - best_modularity <= tolerance:
            return labelled_edges if modularity > best_modularity else best_edges
        best_edges = labelled_edges
        best_modularity = modularity
        a_nodes = materialize(
            replace_with_leaders(
                a_nodes,
                "community",
                _find_community_merges(labelled_edges, total_weight),
            )
        )
