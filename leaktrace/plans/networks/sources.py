"""Finding related source IPs that share accounts or target the same sellers."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from leaktrace.operators.graphs import (
    bipartite_core,
    iterate,
    aggregate_messages,
    with_connected_component,
)
from leaktrace.operators.joins import with_membership, with_totals
from leaktrace.operators.similarity import find_similar_sets
from leaktrace.plans.flow.pulls import SOURCE_SELLER_KEYS, read_pulls
from leaktrace.settings import PLACEHOLDER_ADDRESSES, WEB_CHANNEL, Channel
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize


def read_traceable_pulls(
    spark: SparkSession, data_dir: str, channel: Channel
) -> DataFrame:
    """Read pulls, excluding placeholder IPs because they would link unrelated readers."""
    return read_pulls(spark, data_dir, channel).filter(
        ~col("src_ip").isin(*PLACEHOLDER_ADDRESSES)
    )


def read_foreign_links(
    spark: SparkSession, data_dir: str, channel: Channel, target_col: str
) -> DataFrame:
    """Return the distinct pairs of ``src_ip`` and ``target_col`` in pulls of other sellers' orders."""
    return (
        read_traceable_pulls(spark, data_dir, channel)
        .filter("is_foreign")
        .select("src_ip", target_col)
        .distinct()
    )


def find_account_rings(links: DataFrame) -> DataFrame:
    """Assign each IP in the distinct ``(src_ip, user_id)`` links to a ring (connected component).

    Each account is replaced by edges from its minimum IP to its other IPs, and is counted at that minimum IP.
    """
    anchor_counts = materialize(
        with_totals(links, ["user_id"], anchor=F.min("src_ip"))
        .groupBy("src_ip", "anchor")
        .count()
    )
    account_count = when(col("anchor") == col("src_ip"), col("count")).otherwise(0)
    sources = anchor_counts.groupBy("src_ip").agg(
        F.sum(account_count).alias("accounts")
    )
    edges = anchor_counts.selectExpr("src_ip AS a", "anchor AS b")
    members = materialize(
        with_connected_component(sources, "src_ip", edges, "component")
    )
    ring_aggs = {
        "ring": F.min("src_ip"),
        "ring_sources": count("*"),
        "ring_accounts": F.sum("accounts"),
    }
    return with_totals(members, ["component"], **ring_aggs).select("src_ip", *ring_aggs)


def source_account_rings(
    spark: SparkSession, data_dir: str, *, channel: Channel = WEB_CHANNEL
) -> DataFrame:
    """Group IPs that share accounts when pulling other sellers' orders, so that a ring is handled as one case.

    Grouping is transitive, with no limit on path length. Each ring is identified by its minimum IP.
    """
    return find_account_rings(read_foreign_links(spark, data_dir, channel, "user_id"))


def abuse_risk_propagation(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 10,
    restart_prob: float = 0.15,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Propagate risk from confirmed scrapers to IPs that target the same sellers.

    Runs a random walk with restart over the IP-seller graph. The walk starts at the confirmed IPs (``is_seed``)
    and returns to them with probability ``restart_prob``. The scores sum to the number of seeds.
    """
    confirmed = read_feed(spark, data_dir, "source_verdicts").filter("abusive")
    links = read_foreign_links(spark, data_dir, channel, "owner_id")
    links = materialize(with_membership(links, confirmed, ["src_ip"], "seeded"))
    is_seed = F.max("seeded")
    seller_count = count("*")
    seed_score = is_seed.cast("double")

    def propagate(sources: DataFrame) -> DataFrame:
        messages = aggregate_messages(
            links,
            sources,
            "src_ip",
            "owner_id",
            share=avg(col("score") / col("sellers")),
        )
        score = restart_prob * seed_score + (1 - restart_prob) * F.sum("share")
        return aggregate_messages(
            links,
            messages,
            "owner_id",
            "src_ip",
            is_seed=is_seed,
            score=score,
            sellers=seller_count,
        )

    initial = links.groupBy("src_ip").agg(
        is_seed.alias("is_seed"),
        seed_score.alias("score"),
        seller_count.alias("sellers"),
    )
    return iterate(initial, propagate, steps).drop("sellers")


def source_seller_dense_core(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sellers: int = 10,
    min_sources: int = 3,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Find the bipartite core of IPs that pull many sellers' orders and sellers targeted by many such IPs.

    Returns each IP in the core with its seller count within the core and overall.
    """
    links = materialize(read_foreign_links(spark, data_dir, channel, "owner_id"))
    core = bipartite_core(links, {"src_ip": min_sellers, "owner_id": min_sources})
    core_degrees = core.groupBy("src_ip").agg(count("*").alias("core_sellers"))
    return core_degrees.join(
        links.groupBy("src_ip").agg(count("*").alias("all_sellers")), "src_ip"
    )


def lookalike_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sellers: int = 10,
    min_similarity: Decimal = Decimal("0.6"),
    miss_rate: float = 0.002,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Find pairs of IPs with nearly the same set of sellers, a sign of one operator rotating IPs.

    Uses Jaccard similarity. Among IPs whose sellers are all widely shared, a pair exactly at ``min_similarity``
    is missed with probability ``miss_rate``. A rate of 0 gives exact results but can take quadratic time.
    """
    pulls = read_traceable_pulls(spark, data_dir, channel).filter(
        col("owner_id").isNotNull()
    )
    links = materialize(pulls.select(*SOURCE_SELLER_KEYS).distinct())
    pairs = find_similar_sets(
        links,
        "src_ip",
        "owner_id",
        Fraction(str(min_similarity)),
        min_sellers,
        miss_rate,
    )
    return pairs.toDF("src_a", "src_b", "shared_sellers", "similarity")
