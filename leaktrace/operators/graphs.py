"""Graph algorithms over edge DataFrames.

Every step is a join and a partial aggregation, so the edges of a high-degree node are spread across tasks.
Steps are materialized in the shared directory, which truncates lineage and lets a job survive executor loss.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from leaktrace.operators.joins import skew_join
from leaktrace.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

logger = logging.getLogger(__name__)

# Steps within one query plan reuse the edge shuffles, but a long plan is slow to optimize and to recompute.
STEPS_PER_PLAN = 5


def aggregate_messages(
    edges: DataFrame, node_values: DataFrame, src_col: str, dst_col: str, **aggs: Column
) -> DataFrame:
    """Send each source node's values along its edges and aggregate the messages per destination node."""
    messages = skew_join(edges, node_values, [src_col])
    return messages.groupBy(dst_col).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times. ``step`` must reference its input only once."""
    for iteration in range(num_iterations):
        state = step(
            materialize(state)
            if iteration and iteration % STEPS_PER_PLAN == 0
            else state
        )
    return state


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the node with the smallest seeded hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), side).alias("place"), col(side).alias("node"))
            for side in "ab"
        )
    )
    endpoints = edges.select(
        min_endpoint.alias("first"), explode(array("a", "b")).alias("node")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def replace_with_leaders(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` using the ``(node, leader)`` mapping. Unmapped nodes are unchanged."""
    joined_df = skew_join(df, leaders.toDF(node_col, "_leader"), [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's connected component label, given ``edges`` with endpoints ``a`` and ``b``.

    Nodes are merged into their leaders until no edges remain (randomised contraction; Bögeholz, Brand and
    Todor, 2020). Each iteration removes a constant fraction of the nodes, so even long paths converge quickly.
    """
    is_not_self_loop = col("a") != col("b")
    merges = []
    edges, edge_count = materialize_with_count(
        edges.filter(is_not_self_loop).select("a", "b")
    )
    while edge_count:
        logger.info("contracting %d edges", edge_count)
        leaders = _elect_leaders(edges, seed=len(merges))
        merges.append(materialize(replace_with_leaders(leaders, "leader", leaders)))
        contracted_edges = replace_with_leaders(
            replace_with_leaders(edges, "a", merges[-1]), "b", merges[-1]
        )
        edges, edge_count = materialize_with_count(
            contracted_edges.filter(is_not_self_loop).distinct()
        )

    labelled_df = df.withColumn(output_col, col(node_col))
    if not merges:
        return labelled_df
    final_leaders = merges.pop()
    for previous_leaders in reversed(merges):
        final_leaders = replace_with_leaders(previous_leaders, "leader", final_leaders)
    return replace_with_leaders(labelled_df, output_col, final_leaders)


def bipartite_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the largest subset of distinct ``edges`` in which every node meets its side's minimum degree.

    ``min_degrees`` is keyed by the two endpoint columns, and ``edges`` should be materialized. Nodes below the
    minimum are pruned until none remain, with no iteration limit. Each iteration only decrements the degrees of
    the pruned nodes' neighbours.
    """
    is_below_min = {
        side: col("count") < min_degree for side, min_degree in min_degrees.items()
    }
    degrees, prune_counts = {}, {}
    for side in min_degrees:
        degrees[side], prune_counts[side] = materialize_with_metric(
            edges.groupBy(side).count(), count_if(is_below_min[side])
        )
    side, other = min_degrees
    while any(prune_counts.values()):
        if prune_counts[side]:
            logger.info("peeling %d values of %s", prune_counts[side], side)
            pruned_edges = skew_join(
                edges, degrees[side].filter(is_below_min[side]), [side], "left_semi"
            )
            degree_updates = degrees[other].unionByName(
                pruned_edges.select(other, lit(-1).alias("count"))
            )
            # Previously pruned nodes have only negative counts here, so the filter still excludes them.
            new_degrees = (
                degree_updates.groupBy(other)
                .agg(F.sum("count").alias("count"))
                .filter(col("count") > 0)
            )
            degrees[other], prune_counts[other] = materialize_with_metric(
                new_degrees, count_if(is_below_min[other])
            )
            degrees[side], prune_counts[side] = (
                degrees[side].filter(~is_below_min[side]),
                0,
            )
        side, other = other, side
    for side, nodes in degrees.items():
        edges = skew_join(edges, nodes, [side], "left_semi")
    return edges
