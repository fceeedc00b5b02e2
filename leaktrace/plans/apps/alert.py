"""Alerts for apps whose share of case orders is high or rising."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from leaktrace.days import RunDays, parse_day
from leaktrace.functions import all_not_null, evaluate_once
from leaktrace.functions.percents import (
    WORKING_PRECISION,
    parse_percent,
    percent_threshold,
    percent_to_fixed_point,
    percent_to_double,
)
from leaktrace.functions.ratios import rounded_ratio
from leaktrace.functions.times import day_to_date
from leaktrace.operators.joins import semi_join
from leaktrace.operators.novelty import period_presence
from leaktrace.settings import APP_THRESHOLDS, INTERNAL_APP, RUN_DAYS, AppThresholds
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import days_between, collect_distinct_days, read_feed
from leaktrace.sources.schemas import APP_DAY_REPORTS
from leaktrace.sources.workspace import resolve_output_dir

APP = ["appkey", "title"]
REASONS = ("sellers", "share", "growth")
GROWTH_PLACES = 2
# Maximum value that fits the growth column's decimal type.
MAX_GROWTH = Decimal("999999999999999999.99")


def alert_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the alert table, which holds the report rows of flagged apps, partitioned by snapshot."""
    return DayTable(spark, f"{out_dir}/app_case_alert", APP_DAY_REPORTS)


def read_snapshot(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Read the app report snapshot for ``day``, which holds every app's history before that day."""
    return read_feed(spark, data_dir, "app_day_reports").filter(col("ds") == day)


def share_growth(before: Column, after: Column) -> Column:
    """Compute growth relative to the earlier share, rounded before any threshold check (0.195 becomes 0.20)."""
    scale = WORKING_PRECISION - greatest(before["size"], after["size"])
    scaled_before = percent_to_fixed_point(before, scale)
    scaled_after = percent_to_fixed_point(after, scale)
    # Exact division is limited to 64 bits. Beyond that, the decimal places are insignificant, so use doubles.
    approx_growth = try_divide(percent_to_double(after), percent_to_double(before)) - 1
    capped_growth = coalesce(
        approx_growth.try_cast(f"decimal(20,{GROWTH_PLACES})"), lit(MAX_GROWTH)
    )
    may_overflow = (before > percent_threshold(0)) & (
        scaled_after.cast("double") > scaled_before.cast("double") * 1e15
    )
    return when(may_overflow, capped_growth).otherwise(
        rounded_ratio(scaled_after - scaled_before, scaled_before, GROWTH_PLACES)
    )


def compute_alert_metrics(
    reports: DataFrame, is_base_day: Column, is_next_day: Column, levels: AppThresholds
) -> DataFrame:
    """Compute the maximum ``sellers``, ``share`` and ``growth`` per snapshot and app, or null if below threshold.

    With duplicate rows, the maximum growth is from the minimum earlier share to the maximum later share,
    so a single aggregation covers all three checks without a self-join.
    """
    parsed_reports = reports.filter(
        all_not_null(*APP) & (is_base_day | is_next_day)
    ).withColumns(
        {
            "percent": evaluate_once(parse_percent("caseo_ratio")),
            "on_base": is_base_day,
            "on_next": is_next_day,
        }
    )
    percent = col("percent")
    base_day_flag = col("on_base")
    above_floor = percent >= percent_threshold(levels.growth_floor)
    is_candidate = (
        above_floor
        | (percent >= percent_threshold(levels.share))
        | (col("total_seller_day") >= levels.sellers)
    )
    aggregated = (
        parsed_reports.filter(is_candidate)
        .groupBy("ds", *APP)
        .agg(
            F.max(when(base_day_flag, col("total_seller_day"))).alias("sellers"),
            F.max(when(base_day_flag, percent)).alias("share"),
            F.min(when(base_day_flag & above_floor, percent)).alias("earlier"),
            F.max(when(col("on_next") & above_floor, percent)).alias("later"),
        )
    )
    metrics = aggregated.withColumn(
        "growth", evaluate_once(share_growth(col("earlier"), col("later")))
    )
    thresholds = {
        "sellers": levels.sellers,
        "share": percent_threshold(levels.share),
        "growth": levels.growth,
    }
    metric_cols = [
        when(col(name) >= threshold, col(name)).alias(name)
        for name, threshold in thresholds.items()
    ]
    return metrics.select("ds", *APP, *metric_cols)


def _metrics_for_days(
    snapshot: DataFrame, days: RunDays, levels: AppThresholds
) -> DataFrame:
    day = col("event_date")
    return compute_alert_metrics(
        snapshot, day == days.base, day == days.after_base, levels
    )


def _metrics_by_age(
    reports: DataFrame, base_days_ago: int, levels: AppThresholds
) -> DataFrame:
    age = datediff(day_to_date("ds"), day_to_date("event_date"))
    return compute_alert_metrics(
        reports, age == base_days_ago, age == base_days_ago - 1, levels
    )


def _any_threshold_met(*metric_names: str) -> Column:
    return expr(" OR ".join(f"{name} IS NOT NULL" for name in metric_names))


def get_flagged_history(
    reports: DataFrame, metrics: DataFrame, internal_app: str
) -> DataFrame:
    """Return all report rows of apps that meet a threshold in the same snapshot, excluding the internal app."""
    flagged = metrics.filter(_any_threshold_met(*REASONS)).select("ds", *APP)
    return semi_join(reports.filter(col("appkey") != internal_app), flagged)


def get_alerted_apps(
    snapshot: DataFrame, days: RunDays, levels: AppThresholds, internal_app: str
) -> DataFrame:
    """Return the distinct appkeys in the daily alert, regardless of title."""
    flagged = _metrics_for_days(snapshot, days, levels).filter(
        _any_threshold_met(*REASONS)
    )
    return flagged.filter(col("appkey") != internal_app).select("appkey").distinct()


def app_case_alert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
    internal_app: str = INTERNAL_APP,
    database: str | None = None,
) -> DataFrame:
    """Write the daily alert: the full report history of apps whose case share is high or rising.

    An app is flagged if its seller count or share of case orders on the base day, or its share growth to the
    next day, meets the corresponding threshold. Returns the written partition, latest day first.
    """
    snapshot = read_snapshot(spark, data_dir, days.business)
    table = alert_table(spark, resolve_output_dir(spark, out_dir)).in_database(database)
    table.replace_day(
        get_flagged_history(
            snapshot, _metrics_for_days(snapshot, days, levels), internal_app
        ),
        days.business,
    )
    return table.read_day(days.business).orderBy(
        "event_date", "caseo_ratio", "total_seller_day", ascending=False
    )


def app_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    base_days_ago: int = 2,
    levels: AppThresholds = APP_THRESHOLDS,
    internal_app: str = INTERNAL_APP,
    database: str | None = None,
) -> DataFrame:
    """Backfill alerts in a single pass for all snapshots, or for those from ``first_day`` to ``last_day``."""
    reports = read_feed(spark, data_dir, "app_day_reports").filter(
        days_between("ds", first_day, last_day)
    )
    metrics = _metrics_by_age(reports, base_days_ago, levels)
    table = alert_table(spark, resolve_output_dir(spark, out_dir)).in_database(database)
    snapshot_days = collect_distinct_days(reports)
    table.replace_days(
        get_flagged_history(reports, metrics, internal_app), snapshot_days
    )
    return table.read(snapshot_days)


def app_alert_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
    internal_app: str = INTERNAL_APP,
) -> DataFrame:
    """Classify alerts as ``raised``, ``continued`` or ``cleared`` to highlight changes since the previous day.

    If the day's snapshot has not arrived yet, open alerts are marked ``unknown`` instead of ``cleared``.
    """
    reports = read_feed(spark, data_dir, "app_day_reports")
    unflagged_state = (
        "unknown" if reports.filter(col("ds") == days.business).isEmpty() else "cleared"
    )
    reports = reports.filter(col("appkey") != internal_app)
    base_days_ago = (parse_day(days.business) - parse_day(days.base)).days
    flagged = _metrics_by_age(reports, base_days_ago, levels).filter(
        _any_threshold_met(*REASONS)
    )
    alert_state = (
        when(col("is_new"), "raised")
        .when(col("now"), "continued")
        .otherwise(unflagged_state)
    )
    presence = period_presence(
        flagged, APP, col("ds") == days.business, col("ds") == days.previous
    )
    return presence.select(*APP, alert_state.alias("alert_state"))


def app_alert_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
) -> DataFrame:
    """Return each app's alert reasons: one row per threshold met, with the metric value."""
    metrics = _metrics_for_days(
        read_snapshot(spark, data_dir, days.business), days, levels
    )
    metrics = metrics.withColumn("share", percent_to_double("share"))
    reason_cols = [col(name).cast("double").alias(name) for name in REASONS]
    return metrics.unpivot(APP, reason_cols, "reason", "measure").filter(
        col("measure").isNotNull()
    )


def app_level_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
) -> DataFrame:
    """Return apps that meet the seller count or case share threshold on the base day."""
    metrics = _metrics_for_days(
        read_snapshot(spark, data_dir, days.business), days, levels
    )
    return metrics.filter(_any_threshold_met("sellers", "share")).select(*APP)


def app_growth_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
) -> DataFrame:
    """Return apps that meet the share growth threshold from the base day to the next, with their maximum growth."""
    metrics = _metrics_for_days(
        read_snapshot(spark, data_dir, days.business), days, levels
    )
    return metrics.filter(_any_threshold_met("growth")).select(
        *APP, col("growth").alias("raise_ratio")
    )


def app_share_growth_full(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
) -> DataFrame:
    """Compute day-over-day share growth, including apps that are above the floor on only one of the two days.

    The daily alert misses those apps. An app that has just crossed the floor has unbounded growth and is
    flagged; one that fell below it has growth 0.
    """
    snapshot = read_snapshot(spark, data_dir, days.business).filter(all_not_null(*APP))

    def get_shares_above_floor(day: str, share_col: str) -> DataFrame:
        shares = snapshot.filter(col("event_date") == day).select(
            *APP, parse_percent("caseo_ratio").alias(share_col)
        )
        return shares.filter(col(share_col) >= percent_threshold(levels.growth_floor))

    base_shares = get_shares_above_floor(days.base, "share_before")
    next_shares = get_shares_above_floor(days.after_base, "share_after")
    # Spark can split a skewed key in a left anti join and a left join, but not in the equivalent full outer join.
    newly_above_floor = next_shares.join(base_shares, APP, "left_anti")
    pairs = base_shares.join(next_shares, APP, "left").unionByName(
        newly_above_floor, allowMissingColumns=True
    )

    before = col("share_before")
    after = col("share_after")
    growth_rates = pairs.select(
        *APP,
        percent_to_double(before).alias("share_before"),
        percent_to_double(after).alias("share_after"),
        when(after.isNull(), 0)
        .otherwise(share_growth(before, after))
        .alias("raise_ratio"),
        before.isNull().alias("unbounded"),
    )
    return growth_rates.withColumn(
        "flagged", col("unbounded") | (col("raise_ratio") >= levels.growth)
    )
