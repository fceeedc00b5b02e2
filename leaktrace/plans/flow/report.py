"""Daily report of source IPs with suspicious order flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when
from pyspark.sql.types import StructType

from leaktrace.days import RunDays
from leaktrace.functions.ratios import format_new_owner_percent
from leaktrace.operators.baselines import (
    with_growth_vs_baseline,
    rolling_max,
    trailing_max,
)
from leaktrace.operators.joins import skew_join
from leaktrace.operators.novelty import period_presence
from leaktrace.plans.flow.new_sellers import count_daily_new_owners, count_new_owners
from leaktrace.plans.flow.pulls import (
    SOURCE_DAY_KEYS,
    SOURCE_SELLER_KEYS,
    count_pulled_orders,
    meets_report_threshold,
    read_pulls,
    read_series,
)
from leaktrace.settings import (
    FLOW_THRESHOLDS,
    RUN_DAYS,
    WEB_CHANNEL,
    Channel,
    FlowThresholds,
)
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import days_between, collect_distinct_days, read_feed
from leaktrace.sources.schemas import LONG, STRING, build_schema
from leaktrace.sources.workspace import materialize, resolve_output_dir

REPORT_SCHEMA = build_schema(
    ("event_date", LONG, "the day, as a number"),
    ("src_ip", STRING, "address that pulled orders"),
    ("city", STRING, "where the address was placed"),
    ("order_id_cnt_uv", LONG, "distinct orders pulled"),
    ("owner_id_cnt", LONG, "sellers covered"),
    ("new_owner_cnt", LONG, "sellers not covered the day before"),
    ("new_owner_ratio", STRING, "new sellers as a percent of all"),
    ("diff_owner_cnt", LONG, "orders pulled by an account other than their seller"),
    ("max_order_url", STRING, "page that gave the most orders"),
    ("diff_order_cnt_uv", LONG, "orders above the recent peak"),
    ("diff_ratio", STRING, "the same as a percent of the peak"),
    ("ds", STRING, "business day"),
)

EVENT_REPORT_SCHEMA = StructType(
    [
        *(
            REPORT_SCHEMA[name]
            for name in ("src_ip", "order_id_cnt_uv", "owner_id_cnt", "diff_owner_cnt")
        ),
        *(REPORT_SCHEMA[name] for name in ("new_owner_cnt", "new_owner_ratio")),
        *build_schema(("baseline", LONG, "the recent peak of daily orders")),
        *(REPORT_SCHEMA[name] for name in ("diff_order_cnt_uv", "diff_ratio", "ds")),
    ]
)


def report_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the report table, partitioned by business day."""
    return DayTable(spark, f"{out_dir}/order_flow_report", REPORT_SCHEMA)


def with_new_owners(
    monitor: DataFrame, new_owners: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``new_owner_cnt`` and ``new_owner_ratio`` to the monitor rows, dropping those with a null ``src_ip``."""
    joined = skew_join(
        monitor.filter(col("src_ip").isNotNull()), new_owners, join_keys, "left"
    )
    return joined.withColumn(
        "new_owner_ratio", format_new_owner_percent("new_owner_cnt", "owner_id_cnt")
    )


def build_report_rows(
    flow: DataFrame, counts: DataFrame, join_keys: Sequence[str], levels: FlowThresholds
) -> DataFrame:
    """Join the ``flow`` rows that meet a report threshold to the series ``counts`` on ``join_keys``."""
    return (
        flow.filter(meets_report_threshold(levels))
        .join(counts, list(join_keys))
        .withColumn("event_date", col("ds"))
    )


def _read_daily_flow(
    spark: SparkSession, data_dir: str, days: RunDays, channel: Channel
) -> DataFrame:
    monitor = read_feed(spark, data_dir, "source_day_monitor").filter(
        col("ds") == days.business
    )
    return with_new_owners(
        monitor,
        count_new_owners(read_pulls(spark, data_dir, channel), days),
        ["src_ip"],
    )


def find_reported_sources(
    spark: SparkSession,
    data_dir: str,
    days: RunDays,
    levels: FlowThresholds,
    channel: Channel,
) -> DataFrame:
    """Return the distinct source IPs in the daily report without computing its other columns."""
    flagged = _read_daily_flow(spark, data_dir, days, channel).filter(
        meets_report_threshold(levels)
    )
    daily_counts = read_series(spark, data_dir).filter(
        col("event_date") == days.business
    )
    return (
        flagged.select("src_ip")
        .distinct()
        .join(daily_counts.select("src_ip").distinct(), "src_ip")
    )


def source_trailing_peak(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Return each source IP's order count on the business day and its peak over the preceding week."""
    series = read_series(spark, data_dir)
    peaks = trailing_max(
        series,
        ["src_ip"],
        "event_date",
        "order_cnt",
        days.baseline_start,
        days.business,
    )
    return peaks.select("src_ip", "order_cnt", "baseline")


def source_growth_vs_baseline(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Return each source IP's growth over its peak in the preceding week, regardless of report thresholds."""
    return with_growth_vs_baseline(
        source_trailing_peak(spark, data_dir, days=days), "order_cnt"
    )


def source_new_owner_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Return the percentage of new sellers for each monitored source IP, regardless of report thresholds."""
    flow = _read_daily_flow(spark, data_dir, days, channel)
    return flow.select("src_ip", "owner_id_cnt", "new_owner_cnt", "new_owner_ratio")


def order_flow_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
    database: str | None = None,
) -> DataFrame:
    """Write the daily report of source IPs that meet a threshold for orders, sellers, new sellers or foreign orders.

    Each row includes growth over the trailing peak. An IP must appear in both the monitor and series feeds, and
    duplicate feed rows fan out in the join. Returns the written partition, sorted by order count descending.
    """
    flow = _read_daily_flow(spark, data_dir, days, channel)
    report = build_report_rows(
        flow, source_trailing_peak(spark, data_dir, days=days), ["src_ip"], levels
    )
    table = report_table(spark, resolve_output_dir(spark, out_dir)).in_database(
        database
    )
    table.replace_day(with_growth_vs_baseline(report, "order_cnt"), days.business)
    return table.read_day(days.business).orderBy(desc("order_id_cnt_uv"))


def order_flow_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    baseline_days: int = 7,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the report of every monitored day, or of those from ``first_day`` to ``last_day``, in one pass."""

    def filter_date_range(df: DataFrame, lookback_days: int) -> DataFrame:
        return df.filter(days_between("ds", first_day, last_day, lookback_days))

    monitor = filter_date_range(read_feed(spark, data_dir, "source_day_monitor"), 0)
    series = filter_date_range(
        read_series(spark, data_dir).withColumnRenamed("event_date", "ds"),
        baseline_days,
    )
    new_owners = count_daily_new_owners(
        filter_date_range(read_pulls(spark, data_dir, channel), 1)
    )
    flagged = materialize(
        with_new_owners(monitor, new_owners, SOURCE_DAY_KEYS).filter(
            meets_report_threshold(levels)
        )
    )
    series = skew_join(series, flagged.select("src_ip"), ["src_ip"], "left_semi")
    peaks = rolling_max(series, ["src_ip"], "ds", "order_cnt", baseline_days).drop(
        "order_cnt"
    )
    report = build_report_rows(flagged, series, SOURCE_DAY_KEYS, levels)

    table = report_table(spark, resolve_output_dir(spark, out_dir)).in_database(
        database
    )
    backfill_days = collect_distinct_days(monitor)
    table.replace_days(
        with_growth_vs_baseline(skew_join(report, peaks, SOURCE_DAY_KEYS), "order_cnt"),
        backfill_days,
    )
    return table.read(backfill_days).drop("ds")


def compute_flow_from_pulls(pulls: DataFrame, days: RunDays) -> DataFrame:
    """Compute the monitor counts, new seller count and baseline for each source IP active on the business day."""
    is_today = col("ds") == days.business
    order_counts = (
        count_pulled_orders(
            pulls.filter(
                is_today | col("ds").between(days.baseline_start, days.business)
            ),
            SOURCE_DAY_KEYS,
        )
        .groupBy("src_ip")
        .agg(
            F.max(when(is_today, col("orders"))).alias("order_id_cnt_uv"),
            F.max(when(is_today, col("foreign_orders"))).alias("diff_owner_cnt"),
            F.max(when(is_today, 0).otherwise(col("orders"))).alias("baseline"),
        )
    )
    owner_counts = (
        period_presence(pulls, SOURCE_SELLER_KEYS, is_today, col("ds") == days.previous)
        .filter("now")
        .groupBy("src_ip")
        .agg(
            count("owner_id").alias("owner_id_cnt"),
            count(when(col("is_new"), col("owner_id"))).alias("new_owner_cnt"),
        )
    )
    return order_counts.join(owner_counts, "src_ip")


def order_flow_from_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Write the daily report from raw events only, as a fallback when the monitor or series feed is missing."""
    flagged = compute_flow_from_pulls(
        read_pulls(spark, data_dir, channel), days
    ).filter(meets_report_threshold(levels))
    report = flagged.withColumn(
        "new_owner_ratio", format_new_owner_percent("new_owner_cnt", "owner_id_cnt")
    )
    table = DayTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/order_flow_from_events",
        EVENT_REPORT_SCHEMA,
    )
    table.replace_day(with_growth_vs_baseline(report, "order_id_cnt_uv"), days.business)
    return table.read_day(days.business)
