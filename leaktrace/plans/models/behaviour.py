"""Behavioural features of source IPs, independent of specific IP addresses and ID values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    hour,
    lag,
    least,
    lit,
    log1p,
    substring_index,
    when,
)

from leaktrace.functions import count_distinct_where
from leaktrace.functions.times import day_to_date
from leaktrace.operators.baselines import calendar_window
from leaktrace.operators.learning import with_cluster
from leaktrace.plans.flow.pulls import SOURCE_DAY_KEYS, SOURCE_SELLER_KEYS, read_pulls
from leaktrace.settings import NIGHT_END_HOUR, WEB_CHANNEL, Channel
from leaktrace.sources.workspace import materialize

# Daily features depend on the current day and this many preceding days.
LOOKBACK_DAYS = 7

CLUSTER_FEATURES = ("log_orders", "log_owners", "foreign_share", "night_share")


def _with_night_flag(pulls: DataFrame) -> DataFrame:
    return pulls.withColumn("at_night", hour("event_time") < NIGHT_END_HOUR)


def _pull_counts(pulls: DataFrame) -> DataFrame:
    hour_bit = call_function("shiftleft", lit(1), hour("event_time"))
    return (
        _with_night_flag(pulls)
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(
            lit(True).alias("pulled"),
            count_distinct("order_id").alias("orders"),
            count_distinct_where("order_id", "is_foreign").alias("foreign_orders"),
            count_distinct_where("order_id", "at_night").alias("night_orders"),
            count_distinct("user_id").alias("accounts"),
            count_distinct(substring_index("url", "?", 1)).alias("pages"),
            bit_count(bit_or(hour_bit)).alias("hours"),
        )
    )


def _seller_counts(pulls: DataFrame) -> DataFrame:
    gap_days = datediff(
        "date",
        lag("date").over(Window.partitionBy(*SOURCE_SELLER_KEYS).orderBy("date")),
    )
    return (
        pulls.select(*SOURCE_SELLER_KEYS, "ds")
        .distinct()
        .withColumn("date", day_to_date("ds"))
        .withColumn(
            "new_seller",
            when(gap_days <= LOOKBACK_DAYS, None).otherwise(col("owner_id")),
        )
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(
            count("owner_id").alias("sellers"), count("new_seller").alias("new_sellers")
        )
        .withColumn(
            "recent_days",
            count("*").over(calendar_window(["src_ip"], "ds", -LOOKBACK_DAYS, -1)),
        )
    )


def _monitor_counts(monitor: DataFrame) -> DataFrame:
    aliases = {
        "order_id_cnt_uv": "orders",
        "owner_id_cnt": "sellers",
        "diff_owner_cnt": "foreign",
    }
    count_exprs = [
        greatest(F.max(column), lit(0)).alias(f"metered_{name}")
        for column, name in aliases.items()
    ]
    return (
        monitor.filter(col("src_ip").isNotNull())
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(*count_exprs)
    )


def aggregate_daily_behaviour(
    pulls: DataFrame, pull_history: DataFrame, monitor: DataFrame
) -> DataFrame:
    """Aggregate counts per source IP and day from ``pulls`` and ``monitor``, filling missing counts with 0.

    ``pull_history`` must contain ``pulls`` plus the pulls from the preceding ``LOOKBACK_DAYS`` days.
    """
    daily_counts = _pull_counts(pulls).join(
        _seller_counts(pull_history), SOURCE_DAY_KEYS
    )
    return (
        daily_counts.join(_monitor_counts(monitor), SOURCE_DAY_KEYS, "full")
        .fillna(0)
        .fillna(False)
    )


def daily_features() -> dict[str, Column]:
    """Return features over :func:`aggregate_daily_behaviour`: log counts, and shares smoothed for low volumes."""

    def smoothed_share(numerator: str, denominator: str) -> Column:
        return least(col(numerator) / (col(denominator) + 1.0), lit(1.0))

    count_cols = (
        "orders",
        "sellers",
        "accounts",
        "pages",
        "hours",
        "recent_days",
        "metered_orders",
        "metered_sellers",
    )
    return {
        **{f"log_{name}": log1p(name) for name in count_cols},
        "foreign_share": smoothed_share("foreign_orders", "orders"),
        "night_share": smoothed_share("night_orders", "orders"),
        "new_seller_share": smoothed_share("new_sellers", "sellers"),
        "metered_foreign_share": smoothed_share("metered_foreign", "metered_orders"),
    }


def build_source_profiles(pulls: DataFrame, min_pulls: int) -> DataFrame:
    """Compute ``CLUSTER_FEATURES`` across all days for each source IP with at least ``min_pulls`` pulls."""
    total_pulls = count_distinct("event_id")
    profiles = (
        _with_night_flag(pulls)
        .groupBy("src_ip")
        .agg(
            total_pulls.alias("pulls"),
            log1p(count_distinct("order_id")).alias("log_orders"),
            log1p(count_distinct("owner_id")).alias("log_owners"),
            (count_distinct_where("event_id", "is_foreign") / total_pulls).alias(
                "foreign_share"
            ),
            (count_distinct_where("event_id", "at_night") / total_pulls).alias(
                "night_share"
            ),
        )
    )
    return profiles.filter(col("pulls") >= min_pulls).drop("pulls")


def source_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    min_pulls: int = 5,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Cluster source IPs by behaviour (e.g. sellers, agents, scrapers) so each cluster can have its own thresholds.

    Uses k-means on order volume, seller count, and the shares of foreign and night-time pulls.
    """
    profiles = materialize(
        build_source_profiles(read_pulls(spark, data_dir, channel), min_pulls)
    )
    return with_cluster(profiles, CLUSTER_FEATURES, clusters, "cluster_id")
