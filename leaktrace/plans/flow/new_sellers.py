"""Detect new sellers per source IP and new source IPs per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from leaktrace.days import RunDays
from leaktrace.functions import all_not_null, count_distinct_where
from leaktrace.functions.times import format_day
from leaktrace.operators.joins import with_membership
from leaktrace.operators.novelty import daily_presence, period_presence
from leaktrace.plans.flow.pulls import (
    SOURCE_SELLER_KEYS,
    filter_channel_events,
    read_pulls,
    filter_web_pulls,
)
from leaktrace.settings import RUN_DAYS, WEB_CHANNEL, Channel
from leaktrace.sources.feeds import max_day_subquery, read_feed


def count_new_owners(pulls: DataFrame, days: RunDays) -> DataFrame:
    """Count the sellers each IP accessed on the business day but not the previous day, as ``new_owner_cnt``.

    IPs with no new pairs are omitted. A null seller is treated as new but is not counted, so it can
    produce a row with a count of 0.
    """
    pairs = period_presence(
        pulls,
        SOURCE_SELLER_KEYS,
        col("ds") == days.business,
        col("ds") == days.previous,
    )
    return (
        pairs.filter("is_new")
        .groupBy("src_ip")
        .agg(count("owner_id").alias("new_owner_cnt"))
    )


def count_daily_new_owners(pulls: DataFrame) -> DataFrame:
    """Compute :func:`count_new_owners` for every ``ds`` at once."""
    new_pairs = daily_presence(pulls, SOURCE_SELLER_KEYS, "ds").filter("is_new")
    counts = new_pairs.groupBy("src_ip", "date").agg(
        count("owner_id").alias("new_owner_cnt")
    )
    return counts.select("src_ip", format_day("date").alias("ds"), "new_owner_cnt")


def compute_seller_turnover(pulls: DataFrame) -> DataFrame:
    """Count non-null sellers per IP and ``ds``, along with those new, retained and lost since the previous day."""
    in_current = col("now")
    in_previous = col("before")
    counts = (
        daily_presence(
            pulls.filter(col("owner_id").isNotNull()), SOURCE_SELLER_KEYS, "ds"
        )
        .groupBy("src_ip", col("date").alias("ds"))
        .agg(
            count_if(in_current).alias("sellers"),
            count_if(in_current & ~in_previous).alias("new_sellers"),
            count_if(in_current & in_previous).alias("kept_sellers"),
            count_if(~in_current).alias("lost_sellers"),
        )
    )
    return counts.withColumn("ds", format_day("ds"))


def source_new_owner_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Count the sellers each IP accessed on the business day but not the previous day."""
    return count_new_owners(read_pulls(spark, data_dir, channel), days)


def new_source_seller_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Return the IP-seller pairs seen on the business day but not the previous day, with distinct order counts.

    A pair with a null join key cannot match the previous day, so it is always included.
    """
    events = filter_channel_events(read_feed(spark, data_dir, "order_events"), channel)
    current_events = events.filter(col("ds") == days.business)
    previous_events = events.filter(
        (col("ds") == days.previous) & all_not_null(*SOURCE_SELLER_KEYS)
    )
    pairs = current_events.groupBy(*SOURCE_SELLER_KEYS).agg(
        count_distinct("order_id").alias("orders")
    )
    return pairs.join(
        previous_events.select(*SOURCE_SELLER_KEYS).distinct(),
        SOURCE_SELLER_KEYS,
        "left_anti",
    )


def source_seller_turnover(
    spark: SparkSession, data_dir: str, *, channel: Channel = WEB_CHANNEL
) -> DataFrame:
    """Count day-over-day new, retained and lost sellers for every IP and day in the event log."""
    events = read_feed(spark, data_dir, "order_events")
    return compute_seller_turnover(filter_web_pulls(events, channel)).filter(
        col("ds") <= max_day_subquery(events)
    )


def seller_new_source_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Find sellers with orders pulled on the business day from IPs not seen for that seller in the previous week."""
    pulls = read_pulls(spark, data_dir, channel).filter(col("owner_id").isNotNull())
    baseline_pulls = pulls.filter(
        (col("ds") >= days.baseline_start) & (col("ds") < days.business)
    )
    current_pulls = with_membership(
        pulls.filter(col("ds") == days.business),
        baseline_pulls,
        SOURCE_SELLER_KEYS,
        "known",
    )
    is_new = ~col("known")
    seller_stats = (
        current_pulls.withColumns(
            {"is_new": is_new, "is_new_foreign": is_new & col("is_foreign")}
        )
        .groupBy("owner_id")
        .agg(
            count_distinct("src_ip").alias("sources"),
            count_distinct_where("src_ip", "is_new").alias("new_sources"),
            count_distinct("order_id").alias("orders"),
            count_distinct_where("order_id", "is_new").alias("new_source_orders"),
            count_distinct_where("order_id", "is_new_foreign").alias(
                "foreign_new_orders"
            ),
        )
    )
    return with_membership(
        seller_stats.filter(col("new_sources") > 0),
        baseline_pulls,
        ["owner_id"],
        "had_history",
    )
