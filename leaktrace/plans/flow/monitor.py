"""Daily flow counts aggregated from raw events by IP, subnet and account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    when,
    zeroifnull,
)

from leaktrace.functions.text import is_ipv4, subnet
from leaktrace.operators.joins import skew_join, semi_join
from leaktrace.operators.ordering import top_label
from leaktrace.plans.flow.pulls import (
    SOURCE_DAY_KEYS,
    count_pulled_orders,
    read_pulls,
    filter_web_pulls,
)
from leaktrace.settings import FLOW_THRESHOLDS, WEB_CHANNEL, Channel
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import (
    days_between,
    collect_distinct_days,
    feed_path,
    read_feed,
)
from leaktrace.sources.schemas import SOURCE_DAY_MONITOR
from leaktrace.sources.workspace import materialize_with_metric, resolve_output_dir

# Target number of pulls per task, so the task count scales with the input while task size stays constant.
PULLS_PER_TASK = 30_000
# IPs with more daily pulls than this would cause skew, so they use a salted aggregation with the same result.
CROWDED_PULLS = PULLS_PER_TASK // 10

_GROUPING_KEYS = [*SOURCE_DAY_KEYS, "url", "owner_id"]


def _aggregate_pulls(pulls: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by IP, day and ``keys`` into one row per URL, one per seller, and a total across all URLs."""
    # Expand each pull into four rows: its order by URL, its order across all URLs, its seller and its city.
    stack_expr = """stack(4, url,  order_id, null,     null,
                       null, order_id, null,     null,
                       null, null,     owner_id, null,
                       null, null,     null,     city)"""
    stacked = pulls.select(
        *SOURCE_DAY_KEYS,
        *keys,
        "is_foreign",
        expr(stack_expr).alias("url", "order_id", "owner_id", "city"),
    )
    return count_pulled_orders(stacked, [*_GROUPING_KEYS, *keys], city=F.min("city"))


def _aggregate_skewed_pulls(pulls: DataFrame, num_partitions: int) -> DataFrame:
    """Run a salted :func:`_aggregate_pulls` for hot keys. Each order gets one salt, so partial counts are additive."""
    salt = pmod(
        F.hash(*SOURCE_DAY_KEYS, coalesce("order_id", "owner_id")), num_partitions
    )
    partials = _aggregate_pulls(
        pulls.withColumn("piece", salt).repartitionById(num_partitions, "piece"),
        "piece",
    )
    sums = (F.sum(column).alias(column) for column in ("orders", "foreign_orders"))
    return (
        partials.repartition(num_partitions, *_GROUPING_KEYS)
        .groupBy(*_GROUPING_KEYS)
        .agg(*sums, F.min("city").alias("city"))
    )


def _build_monitor_rows(counts: DataFrame) -> DataFrame:
    """Roll up counts by IP and day. No per-URL count exceeds the total, so the maximum is the daily total."""
    return counts.groupBy(*SOURCE_DAY_KEYS).agg(
        F.min("city").alias("city"),
        F.max("orders").alias("order_id_cnt_uv"),
        count("owner_id").alias("owner_id_cnt"),
        F.max("foreign_orders").alias("diff_owner_cnt"),
        top_label("url", "orders").alias("max_order_url"),
    )


def source_day_monitor(pulls: DataFrame) -> DataFrame:
    """Return a city, the distinct order, seller and foreign order counts, and the top URL per IP and day.

    Partial aggregation barely reduces low-volume IPs, so their rows are shuffled once and aggregated per partition.
    Hot keys are instead salted by order to spread them across tasks. An initial pass identifies the hot keys.
    """
    observation = Observation()
    key_counts = (
        pulls.groupBy(*SOURCE_DAY_KEYS)
        .count()
        .observe(observation, zeroifnull(F.sum("count")).alias("pulls"))
    )
    hot_keys, skewed_count = materialize_with_metric(
        key_counts.filter(col("count") > CROWDED_PULLS), zeroifnull(F.sum("count"))
    )
    unskewed_pulls = (
        skew_join(pulls, hot_keys, SOURCE_DAY_KEYS, "left_anti")
        if skewed_count
        else pulls
    )
    num_partitions = (observation.get["pulls"] - skewed_count) // PULLS_PER_TASK + 1
    monitor = _build_monitor_rows(
        _aggregate_pulls(unskewed_pulls.repartition(num_partitions, *SOURCE_DAY_KEYS))
    )
    if skewed_count:
        skewed_pulls = skew_join(pulls, hot_keys, SOURCE_DAY_KEYS, "left_semi")
        monitor = monitor.unionByName(
            _build_monitor_rows(
                _aggregate_skewed_pulls(
                    skewed_pulls, skewed_count // PULLS_PER_TASK + 1
                )
            )
        )
    return monitor


def source_monitor_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Build the per-IP monitor from raw events, for all days or from ``first_day`` to ``last_day``.

    The result is written to the monitor feed in ``out_dir``, overwriting only the rebuilt partitions.
    """
    events = read_feed(spark, data_dir, "order_events").filter(
        days_between("ds", first_day, last_day)
    )
    monitor = source_day_monitor(filter_web_pulls(events, channel))
    table = DayTable(
        spark,
        feed_path(resolve_output_dir(spark, out_dir), "source_day_monitor"),
        SOURCE_DAY_MONITOR,
    )
    days_built = collect_distinct_days(events)
    table.replace_days(monitor, days_built)
    return table.read(days_built).select(*monitor.columns)


def subnet_flow_rollup(
    spark: SparkSession, data_dir: str, *, channel: Channel = WEB_CHANNEL
) -> DataFrame:
    """Roll up daily flow by /24, by /16 and overall to detect scrapers distributed across neighbouring IPs.

    Non-IPv4 addresses are grouped under ``other``. Distinct counts are computed separately at each rollup level.
    """
    networks = array(subnet("src_ip", 3), subnet("src_ip", 2), lit("all"))
    subnets = when(is_ipv4("src_ip"), networks).otherwise(lit(["other", "all"]))
    group_keys = ["ds", "subnet"]
    pulls = read_pulls(spark, data_dir, channel)
    subnet_pulls = pulls.withColumn("subnet", explode(subnets))
    subnet_ips = (
        pulls.select(*SOURCE_DAY_KEYS).distinct().withColumn("subnet", explode(subnets))
    )
    ip_counts = subnet_ips.groupBy(*group_keys).agg(count("*").alias("sources"))
    owner_counts = subnet_pulls.groupBy(*group_keys).agg(
        count_distinct("owner_id").alias("owners")
    )
    joined = ip_counts.join(
        count_pulled_orders(subnet_pulls, group_keys), group_keys
    ).join(owner_counts, group_keys)
    return joined.select(*group_keys, "sources", "orders", "owners", "foreign_orders")


def account_flow_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = FLOW_THRESHOLDS.mismatch,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Find accounts that pull at least ``min_orders`` of other sellers' orders in a day, across all IPs.

    ``spread_thin`` flags accounts that stay below ``min_orders`` on every individual IP, which is how a scraper
    evades the per-IP report.
    """
    group_keys = ["user_id", "ds"]
    foreign_pulls = read_pulls(spark, data_dir, channel).filter(
        col("is_foreign") & col("order_id").isNotNull()
    )
    candidates = (
        foreign_pulls.groupBy(*group_keys).count().filter(col("count") >= min_orders)
    )
    candidate_pulls = semi_join(foreign_pulls, candidates.select(*group_keys))
    source_stats = (
        candidate_pulls.groupBy(*group_keys, "src_ip")
        .agg(count_distinct("order_id").alias("orders"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("sources"),
            (F.max("orders") < min_orders).alias("spread_thin"),
        )
    )
    totals = candidate_pulls.groupBy(*group_keys).agg(
        count_distinct("order_id").alias("foreign_orders"),
        count_distinct("owner_id").alias("sellers"),
    )
    return totals.filter(col("foreign_orders") >= min_orders).join(
        source_stats, group_keys
    )
