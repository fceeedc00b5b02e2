"""Link order readers to the orders that later became fraud cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    to_date,
    try_divide,
    zeroifnull,
)

from leaktrace.days import RunDays
from leaktrace.functions import all_not_null, count_distinct_where
from leaktrace.functions.times import day_to_date, earliest_day
from leaktrace.operators.joins import skew_join, semi_join, with_membership
from leaktrace.plans.flow.pulls import read_pulls
from leaktrace.plans.flow.report import find_reported_sources
from leaktrace.settings import (
    FLOW_THRESHOLDS,
    READER_KINDS,
    RUN_DAYS,
    WEB_CHANNEL,
    Channel,
    FlowThresholds,
)
from leaktrace.sources.feeds import days_between, read_feed


def _read_case_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "case_calls").filter(col("order_id").isNotNull())


def source_case_rate(
    spark: SparkSession, data_dir: str, *, event_type: str = WEB_CHANNEL.event_type
) -> DataFrame:
    """Compute the fraction of orders read by each app or IP that became cases, and its lift over the overall rate."""
    reads = read_feed(spark, data_dir, "order_events").filter(
        (col("event_type") == event_type)
        & col("dest_type").isin(*READER_KINDS)
        & all_not_null("dst_addr", "order_id")
    )
    reader_orders = reads.select("dest_type", "dst_addr", "order_id").distinct()
    labeled = with_membership(
        reader_orders, _read_case_calls(spark, data_dir), ["order_id"], "is_case"
    )
    case_rate = try_divide(count_if("is_case"), count("*"))
    overall_rate = (
        labeled.select("order_id", "is_case").distinct().agg(case_rate).scalar()
    )
    reader_stats = labeled.groupBy("dest_type", "dst_addr").agg(
        count("*").alias("orders"),
        count_if("is_case").alias("case_orders"),
        case_rate.alias("case_rate"),
    )
    return reader_stats.withColumn("lift", try_divide("case_rate", overall_rate))


def case_order_last_pull(
    spark: SparkSession, data_dir: str, *, channel: Channel = WEB_CHANNEL
) -> DataFrame:
    """Return each case order's latest pull by an account other than its seller, on or before its report date."""
    case_orders = (
        _read_case_calls(spark, data_dir)
        .groupBy("order_id")
        .agg(earliest_day("ds").alias("reported_ds"))
    )
    pull_cols = ["event_time", "event_id", "src_ip", "user_id"]
    foreign_pulls = read_pulls(spark, data_dir, channel).filter(
        col("is_foreign") & all_not_null("order_id", "event_time")
    )
    last_pulls = (
        skew_join(foreign_pulls, case_orders, ["order_id"])
        .filter(to_date("event_time") <= day_to_date("reported_ds"))
        .select("order_id", *pull_cols)
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("foreign_pulls"), F.max(struct(*pull_cols)).alias("last"))
    )
    return case_orders.join(last_pulls, "order_id", "left").select(
        "order_id",
        "reported_ds",
        zeroifnull("foreign_pulls").alias("foreign_pulls"),
        col("last.event_time").alias("pull_time"),
        "last.src_ip",
        "last.user_id",
    )


def reported_source_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    exposure_days: int = 7,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Find sellers to notify: those with orders recently pulled by other accounts from IPs on the daily report."""
    in_window = days_between("ds", days.business, days.business, exposure_days - 1)
    foreign_pulls = read_pulls(spark, data_dir, channel).filter(
        col("is_foreign") & in_window
    )
    reported_pulls = semi_join(
        foreign_pulls, find_reported_sources(spark, data_dir, days, levels, channel)
    )
    labeled = with_membership(
        reported_pulls, _read_case_calls(spark, data_dir), ["order_id"], "is_case"
    )
    return labeled.groupBy("owner_id").agg(
        count_distinct("src_ip").alias("sources"),
        count_distinct("user_id").alias("accounts"),
        count_distinct("order_id").alias("orders"),
        count_distinct_where("order_id", "is_case").alias("case_orders"),
        F.min("event_time").alias("first_pull"),
        F.max("event_time").alias("last_pull"),
    )
