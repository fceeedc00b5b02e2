"""Leak attribution for case orders that were read by multiple apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, least, lit, struct, try_divide, when

from leaktrace.functions import all_not_null
from leaktrace.operators.cover import greedy_set_cover
from leaktrace.operators.graphs import iterate, aggregate_messages
from leaktrace.operators.joins import skew_join, with_totals
from leaktrace.operators.ordering import with_running_sums
from leaktrace.operators.sets import co_occurring_pairs, dedup_sets
from leaktrace.settings import INTERNAL_APP
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize, materialize_with_metric


def _read_external_app_calls(
    spark: SparkSession, data_dir: str, internal_app: str, *extra_keys: str
) -> DataFrame:
    """Read deduplicated case calls, excluding the marketplace's internal app."""
    columns = [*extra_keys, "appkey", "order_id"]
    calls = read_feed(spark, data_dir, "case_calls")
    return (
        calls.filter(all_not_null(*columns) & (col("appkey") != internal_app))
        .select(*columns)
        .distinct()
    )


def _read_distinct_app_sets(
    spark: SparkSession, data_dir: str, internal_app: str
) -> DataFrame:
    """Read the calls of one representative order per distinct app set; ``copies`` counts the orders with that set."""
    return materialize(
        dedup_sets(
            _read_external_app_calls(spark, data_dir, internal_app),
            "order_id",
            "appkey",
        )
    )


def app_pair_overlap(
    spark: SparkSession, data_dir: str, *, internal_app: str = INTERNAL_APP
) -> DataFrame:
    """Measure the overlap between pairs of apps that read the same case orders, which makes attribution ambiguous.

    Orders are first deduplicated by app set, so each pair is generated once per set rather than once per
    order, and no generated pair is discarded.
    """
    sets_with_totals = with_totals(
        _read_distinct_app_sets(spark, data_dir, internal_app),
        ["appkey"],
        orders=F.sum("copies"),
    )
    app_sets = sets_with_totals.select(
        "order_id", "size", "copies", struct("appkey", "orders").alias("app")
    )
    pairs = (
        co_occurring_pairs(app_sets, "order_id", "app", "size")
        .groupBy("a.appkey", "b.appkey", "a.orders", "b.orders")
        .agg(F.sum("copies"))
        .toDF("app_a", "app_b", "orders_a", "orders_b", "shared_orders")
    )
    shared = col("shared_orders")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    jaccard = shared / (orders_a + orders_b - shared)
    containment = shared / least(orders_a, orders_b)
    return pairs.withColumns({"jaccard": jaccard, "containment": containment})


def leak_share_em(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 20,
    internal_app: str = INTERNAL_APP,
) -> DataFrame:
    """Estimate the fraction of all case orders leaked by each app using expectation maximisation (EM).

    Starting from uniform shares, each iteration splits every order among its apps in proportion to their current
    shares. This shifts attribution away from apps that are never the only reader of an order.
    """
    if steps < 1:
        raise ValueError(f"at least one step is needed, got {steps}")
    app_sets = _read_distinct_app_sets(spark, data_dir, internal_app)
    is_singleton = col("size") == 1
    counts = app_sets.groupBy("appkey").agg(
        F.sum("copies").alias("orders"),
        F.sum(when(is_singleton, col("copies")).otherwise(0)).alias("sole_orders"),
        F.sum(col("copies") / col("size")).alias("blame"),
    )
    app_stats, total_orders = materialize_with_metric(counts, F.sum("blame"))
    # Give every app a singleton set, even with zero orders. It acts as a self-loop that carries the app's current score.
    singleton_sets = app_stats.selectExpr(
        "'app ' || appkey AS app_set", "appkey", "sole_orders AS copies", "true AS own"
    )
    shared_sets = app_sets.filter(~is_singleton).selectExpr(
        "string(order_id)", "appkey", "copies", "false"
    )
    edges = materialize(singleton_sets.union(shared_sets))

    def run_em_step(scores: DataFrame) -> DataFrame:
        totals = aggregate_messages(
            edges, scores, "appkey", "app_set", total=F.sum("blame")
        )
        current_score = F.max(when(col("own"), col("total")))
        return aggregate_messages(
            edges,
            totals,
            "app_set",
            "appkey",
            blame=current_score * F.sum(try_divide("copies", "total")),
        )

    scores = iterate(app_stats.select("appkey", "blame"), run_em_step, steps - 1)
    shares = scores.select(
        "appkey", (col("blame") / lit(total_orders).cast("double")).alias("leak_share")
    )
    return app_stats.drop("blame").join(shares, "appkey")


def case_cover_apps(
    spark: SparkSession, data_dir: str, *, internal_app: str = INTERNAL_APP
) -> DataFrame:
    """Select a small set of apps that covers each seller's case orders, ranked by investigation priority.

    Uses greedy set cover: each step selects the app that read the most orders not yet covered.
    """
    calls = _read_external_app_calls(spark, data_dir, internal_app, "seller_id")
    selected_apps = materialize(
        greedy_set_cover(calls, "seller_id", "appkey", "order_id").withColumnRenamed(
            "gain", "new_orders"
        )
    )
    ranked_apps = with_running_sums(
        selected_apps,
        ["seller_id"],
        [desc("new_orders"), asc("appkey")],
        pick_no=lit(1),
        covered=col("new_orders"),
    )
    totals = selected_apps.groupBy("seller_id").agg(
        F.sum("new_orders").alias("seller_orders")
    )
    return skew_join(ranked_apps, totals, ["seller_id"]).selectExpr(
        "seller_id",
        "int(pick_no) AS pick_no",
        "appkey",
        "new_orders",
        "covered AS covered_orders",
        "seller_orders",
    )
