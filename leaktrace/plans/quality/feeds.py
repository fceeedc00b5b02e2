"""Checks for mismatches between feeds, conflicting keys, and late or missing deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from leaktrace.days import parse_day
from leaktrace.functions.arrays import sorted_median
from leaktrace.functions.times import day_to_date, format_day, earliest_day, latest_day
from leaktrace.operators.baselines import calendar_window
from leaktrace.plans.flow.pulls import SOURCE_DAY_KEYS, read_series
from leaktrace.settings import LATEST_LOCATION_DAY, LATEST_SNAPSHOT
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.schemas import DAILY_FEEDS

# Event time column of each log feed.
EVENT_TIME_COLUMNS = {
    "order_events": "event_time",
    "case_calls": "gmt_create",
    "device_locations": "event_time",
}


def flow_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monitor and series feeds, returning source-days that are missing, duplicated or inconsistent.

    These would cause dropped, duplicated or contradictory report rows.
    """
    monitor = read_feed(spark, data_dir, "source_day_monitor").selectExpr(
        *SOURCE_DAY_KEYS, "true AS in_monitor", "order_id_cnt_uv AS monitor_cnt"
    )
    series = read_series(spark, data_dir).selectExpr(
        "src_ip", "event_date AS ds", "true AS in_series", "order_cnt AS series_cnt"
    )
    comparison = (
        monitor.unionByName(series, allowMissingColumns=True)
        .filter(col("src_ip").isNotNull())
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(
            count("in_monitor").alias("monitor_rows"),
            count("in_series").alias("series_rows"),
            F.max("monitor_cnt").alias("monitor_cnt"),
            F.max("series_cnt").alias("series_cnt"),
        )
    )
    problem = (
        when(col("series_rows") == 0, "monitor_only")
        .when(col("monitor_rows") == 0, "series_only")
        .when(greatest("monitor_rows", "series_rows") > 1, "repeated")
        .when(col("monitor_cnt").isNull() | col("series_cnt").isNull(), "no_count")
        .when(col("monitor_cnt") != col("series_cnt"), "differs")
    )
    metric_cols = ["monitor_rows", "series_rows", "monitor_cnt", "series_cnt"]
    return comparison.select(
        *SOURCE_DAY_KEYS, problem.alias("problem"), *metric_cols
    ).filter(col("problem").isNotNull())


def _key_variant_struct(
    kind: str, key_col: str, variant_col: str, null_is_variant: bool
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        col(key_col).cast("string").alias("key_value"),
        col(variant_col).cast("string").alias("variant"),
        (col(variant_col).isNotNull() | null_is_variant).alias("is_variant"),
    )


def case_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with multiple nicknames, apps with multiple titles and orders with multiple sellers.

    Each of these conflicts duplicates or splits rows in the daily jobs.
    """
    key_variants = array(
        _key_variant_struct(
            "seller_nicks", "seller_id", "seller_nick", null_is_variant=True
        ),
        _key_variant_struct("app_titles", "appkey", "title", null_is_variant=True),
        _key_variant_struct(
            "order_sellers", "order_id", "seller_id", null_is_variant=False
        ),
    )
    variant_stats = (
        read_feed(spark, data_dir, "case_calls")
        .select("ds", inline(key_variants))
        .filter(col("key_value").isNotNull())
        .groupBy("kind", "key_value", "variant", "is_variant")
        .agg(
            count("*").alias("rows"),
            earliest_day("ds").alias("first_ds"),
            latest_day("ds").alias("last_ds"),
        )
    )
    key_stats = variant_stats.groupBy("kind", "key_value").agg(
        count_if("is_variant").alias("variants"),
        F.sum("rows").alias("row_count"),
        earliest_day("first_ds").alias("first_ds"),
        latest_day("last_ds").alias("last_ds"),
    )
    return key_stats.filter(col("variants") > 1)


def compute_delivery_lags(
    log: DataFrame, event_time_col: str, delivery_day_col: str
) -> DataFrame:
    """Count a log's rows by event date and delivery lag in days."""
    events = log.filter(col(event_time_col).isNotNull())
    counts = events.groupBy(
        to_date(event_time_col).alias("date"), delivery_day_col
    ).agg(count("*").alias("row_count"))
    lag = datediff(day_to_date(delivery_day_col), "date")
    return counts.select(
        format_day("date").alias("event_date"), lag.alias("lag_days"), "row_count"
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of rows delivered at each lag, per log feed and event date.

    This shows how long the jobs should wait for late-arriving data.
    """
    lags = [
        compute_delivery_lags(
            read_feed(spark, data_dir, feed), time_col, DAILY_FEEDS[feed]
        ).select(lit(feed).alias("feed"), "*")
        for feed, time_col in EVENT_TIME_COLUMNS.items()
    ]
    cumulative_window = Window.partitionBy("feed", "event_date").orderBy("lag_days")
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrived_share = F.sum("row_count").over(cumulative_window) / F.sum(
        "row_count"
    ).over(day_window)
    return reduce(DataFrame.unionByName, lags).withColumn(
        "arrived_share", arrived_share
    )


def feed_volume_check(
    spark: SparkSession,
    data_dir: str,
    *,
    due_day: str = LATEST_SNAPSHOT,
    location_due_day: str = LATEST_LOCATION_DAY,
    history_days: int = 7,
    tolerated_factor: float = 3.0,
) -> DataFrame:
    """Classify each day of each daily feed as ``missing``, ``low``, ``high`` or ``usual`` by its row count.

    A missing or incomplete partition fails silently: the next report treats every seller as new. Each day is
    compared with the median of the delivered days among the preceding ``history_days``. Every feed is expected
    up to its due day, so a feed that has stopped or never started is also reported as missing.
    """
    due_dates = {
        feed: parse_day(location_due_day if feed == "device_locations" else due_day)
        for feed in DAILY_FEEDS
    }
    expected = [
        struct(lit(feed), format_day(lit(day)), lit(None).cast("long"))
        for feed, day in due_dates.items()
    ]
    deliveries = [
        read_feed(spark, data_dir, feed).select(
            lit(feed).alias("feed"), col(day_column).alias("ds")
        )
        for feed, day_column in DAILY_FEEDS.items()
    ]
    date = day_to_date("ds")
    day_before_next = date_sub(
        lead(date).over(Window.partitionBy("feed").orderBy("ds")), 1
    )
    prior_counts = collect_list("row_count").over(
        calendar_window(["feed"], "ds", -history_days, -1)
    )
    calendar = (
        reduce(DataFrame.unionByName, deliveries)
        .groupBy("feed", "ds")
        .count()
        .union(spark.range(1).select(inline(array(*expected))))
        .groupBy("feed", "ds")
        .agg(F.max("count").alias("count"))
        .withColumn("until_next", sequence(date, coalesce(day_before_next, date)))
        .select("feed", "count", posexplode("until_next").alias("days_since", "date"))
        .withColumns(
            {
                "ds": format_day("date"),
                "row_count": when(col("days_since") == 0, col("count")),
            }
        )
        .withColumn("earlier", sort_array(prior_counts))
        .select(
            "feed",
            "ds",
            zeroifnull("row_count").alias("row_count"),
            sorted_median("earlier").alias("usual"),
        )
    )
    row_count = col("row_count")
    baseline = col("usual")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * tolerated_factor < baseline, "low")
        .when(row_count > baseline * tolerated_factor, "high")
        .otherwise("usual")
    )
    return calendar.select(
        "feed", "ds", row_count, baseline.alias("usual_rows"), status.alias("status")
    )
