"""Grouping fraud cases into leak campaigns using community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    struct,
    substr,
    substring_index,
    when,
)

from leaktrace.functions import all_not_null
from leaktrace.operators.communities import detect_bipartite_communities
from leaktrace.operators.joins import skew_join, with_totals
from leaktrace.operators.ordering import top_label
from leaktrace.plans.networks.sources import read_traceable_pulls
from leaktrace.settings import INTERNAL_APP, WEB_CHANNEL, Channel
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize

MEMBER_COUNT_COLUMNS = {
    "seller": "campaign_sellers",
    "app": "campaign_apps",
    "address": "campaign_addresses",
}


def build_case_edges(
    case_calls: DataFrame, pulls: DataFrame, internal_app: str
) -> DataFrame:
    """Build an edge per reader ``a`` and seller ``b``, whose ``weight`` is the number of distinct case orders read.

    Readers are apps, and IPs from which an account other than the seller's pulled orders. Node IDs are prefixed
    with their type, as in ``app:42``.
    """
    cases = case_calls.filter(all_not_null("order_id"))
    foreign_pulls = pulls.filter(col("is_foreign") & all_not_null("order_id"))
    app_reads = cases.filter(
        all_not_null("seller_id") & (col("appkey") != internal_app)
    )
    ip_reads = skew_join(
        foreign_pulls, cases.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    reads = app_reads.selectExpr(
        "seller_id", "'app:' || appkey AS reader", "order_id"
    ).union(ip_reads.selectExpr("owner_id", "'address:' || src_ip", "order_id"))
    edges = reads.groupBy("seller_id", "reader").agg(
        count_distinct("order_id").alias("weight")
    )
    return edges.selectExpr("reader AS a", "'seller:' || seller_id AS b", "weight")


def assign_campaigns(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return one row for each seller or reader in ``edges``, with its assigned campaign."""
    endpoints = array(
        *(
            struct(col(side).alias("node"), col(f"{side}_community").alias("community"))
            for side in "ab"
        )
    )
    internal_weight = when(
        col("a_community") == col("b_community"), col("weight")
    ).otherwise(0)
    members = materialize(
        detect_bipartite_communities(edges, tolerance)
        .select(inline(endpoints), "weight", internal_weight.alias("inside"))
        .groupBy("node", "community")
        .agg(
            F.sum("weight").alias("case_reads"), F.sum("inside").alias("campaign_reads")
        )
        .withColumn("kind", substring_index("node", ":", 1))
    )
    kind = col("kind")
    member_counts = {
        name: count_if(kind == member_kind)
        for member_kind, name in MEMBER_COUNT_COLUMNS.items()
    }
    campaign_name = top_label("node", (kind != "seller").cast("int"), "campaign_reads")
    member = substr("node", length(kind) + 2).alias("member")
    campaign_members = with_totals(
        members, ["community"], campaign=campaign_name, **member_counts
    )
    return campaign_members.select(
        "campaign", "kind", member, "case_reads", "campaign_reads", *member_counts
    )


def case_campaign_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.01,
    internal_app: str = INTERNAL_APP,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Group sellers, apps and IPs that are densely connected through case orders into leak campaigns.

    Each node belongs to one campaign, which is named after its most active reader. ``case_reads`` is a member's
    total edge weight and ``campaign_reads`` is the part within its campaign, which distinguishes core members
    from peripheral ones. Iteration stops when a pass improves modularity by no more than ``tolerance``.
    """
    pulls = read_traceable_pulls(spark, data_dir, channel)
    edges = build_case_edges(
        read_feed(spark, data_dir, "case_calls"), pulls, internal_app
    )
    return assign_campaigns(materialize(edges), tolerance)
