"""Detect alert episodes and outliers in each source IP's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    transform,
)

from leaktrace.functions import evaluate_once
from leaktrace.functions.arrays import sorted_median
from leaktrace.functions.times import day_to_date, format_day
from leaktrace.operators.baselines import calendar_window
from leaktrace.plans.flow.pulls import (
    daily_counts,
    meets_monitor_threshold,
    read_series,
)
from leaktrace.settings import FLOW_THRESHOLDS, FlowThresholds
from leaktrace.sources.feeds import max_day_subquery, read_feed


def source_alert_episodes(
    spark: SparkSession, data_dir: str, *, levels: FlowThresholds = FLOW_THRESHOLDS
) -> DataFrame:
    """Group an IP's consecutive days that meet a report threshold into episodes, so each incident is handled once."""
    monitor = read_feed(spark, data_dir, "source_day_monitor")
    alert_days = (
        monitor.filter(col("src_ip").isNotNull() & meets_monitor_threshold(levels))
        .groupBy("src_ip", day_to_date("ds").alias("date"))
        .agg(F.max("order_id_cnt_uv").alias("orders"))
    )
    source_window = Window.partitionBy("src_ip")
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_key = date_sub("date", row_number().over(source_window.orderBy("date")))
    episodes = (
        alert_days.withColumn("run", episode_key)
        .groupBy("src_ip", "run")
        .agg(
            format_day(F.min("date")).alias("first_ds"),
            format_day(F.max("date")).alias("last_ds"),
            F.count("*").cast("int").alias("episode_days"),
            F.max("orders").alias("peak_orders"),
        )
    )
    return episodes.select(
        "src_ip",
        "first_ds",
        "last_ds",
        "episode_days",
        row_number().over(source_window.orderBy("run")).alias("episode_no"),
        "peak_orders",
        (col("last_ds") == max_day_subquery(monitor)).alias("ongoing"),
    )


def source_robust_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 14,
    min_days: int = 7,
    deviations: float = 5.0,
) -> DataFrame:
    """Detect order count spikes against a rolling median, so that a single earlier spike cannot mask them.

    A day is flagged if it is more than ``deviations`` times the median absolute deviation (floored at 1)
    above the median of the preceding ``history_days``. At least ``min_days`` observations are required.
    """
    history = collect_list("order_cnt").over(
        calendar_window(["src_ip"], "event_date", -history_days, -1)
    )
    excess = col("order_cnt") - col("median_cnt")
    candidates = (
        daily_counts(read_series(spark, data_dir))
        .withColumn("history", history)
        .filter(size("history") >= min_days)
        .withColumn("history", evaluate_once(sort_array("history")))
        .withColumn("median_cnt", sorted_median("history"))
        .filter(excess > deviations)
    )
    abs_deviations = sort_array(
        transform("history", lambda count: F.abs(count - col("median_cnt")))
    )
    return (
        candidates.withColumn("distances", evaluate_once(abs_deviations))
        .withColumn("mad", sorted_median("distances"))
        .filter(excess > deviations * greatest("mad", lit(1)))
        .select(
            "src_ip",
            "event_date",
            "order_cnt",
            size("history").alias("history_days"),
            "median_cnt",
            "mad",
        )
    )
