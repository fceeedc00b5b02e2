"""Build app report snapshots and analyse their history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    bool_and,
    col,
    concat,
    count,
    count_distinct,
    desc,
    get,
    least,
    length,
    lit,
    median,
    row_number,
    stack,
    to_date,
    try_divide,
    try_multiply,
    when,
)

from leaktrace.days import RunDays
from leaktrace.functions import all_not_null
from leaktrace.functions.percents import (
    WORKING_PRECISION,
    parse_percent,
    percent_to_fixed_point,
    percent_to_double,
)
from leaktrace.functions.ratios import rounded_ratio
from leaktrace.functions.times import format_time_of_day, format_day, second_of_day
from leaktrace.operators.joins import skew_join
from leaktrace.plans.apps.alert import APP, read_snapshot
from leaktrace.settings import LATEST_SNAPSHOT, RUN_DAYS
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import collect_distinct_days, feed_path, read_feed
from leaktrace.sources.schemas import APP_DAY_REPORTS
from leaktrace.sources.workspace import resolve_output_dir

REPORT_KEYS = ["event_date", *APP]


def app_day_report(case_calls: DataFrame) -> DataFrame:
    """Aggregate case order count and share, seller count and call time statistics by order creation day and app."""
    calls = case_calls.filter(all_not_null("gmt_create", "appkey", "order_id"))
    calls = calls.withColumn("date", to_date("gmt_create"))
    app_day_keys = ["date", *APP]
    daily_totals = calls.groupBy("date").agg(
        count_distinct("order_id").alias("total_order_day")
    )
    app_counts = calls.groupBy(*app_day_keys).agg(
        count_distinct("order_id").alias("appkey_total_order_day"),
        count_distinct("seller_id").alias("total_seller_day"),
    )
    # The exact median keeps one counter per distinct value, so its state is bounded by the 86,400 seconds in a day.
    call_time_stats = (
        calls.filter(col("call_time").isNotNull())
        .select(*app_day_keys, "order_id", "call_time")
        .distinct()
        .withColumn("second", second_of_day("call_time"))
        .groupBy(*app_day_keys)
        .agg(
            format_time_of_day(F.min("second")).alias("earliest_call_time"),
            format_time_of_day(F.expr("sum(second) div count(*)")).alias(
                "avg_call_time"
            ),
            format_time_of_day(median("second")).alias("median_call_time"),
        )
    )
    percent = rounded_ratio(col("appkey_total_order_day") * 100, "total_order_day", 2)
    return skew_join(
        skew_join(app_counts, call_time_stats, app_day_keys, "left"),
        daily_totals,
        ["date"],
    ).withColumns(
        {
            "event_date": format_day("date"),
            "caseo_ratio": concat(percent.cast("string"), lit("%")),
        }
    )


def app_day_report_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
) -> DataFrame:
    """Build the daily app report snapshot from the case calls listed up to the business day.

    It is written as a partition of the report feed, so ``out_dir`` can be used as the app alert's ``data_dir``.
    """
    calls = read_feed(spark, data_dir, "case_calls").filter(col("ds") <= days.business)
    table = DayTable(
        spark,
        feed_path(resolve_output_dir(spark, out_dir), "app_day_reports"),
        APP_DAY_REPORTS,
    )
    table.replace_day(app_day_report(calls), days.business)
    return table.read_day(days.business)


def app_report_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or changed in each snapshot relative to the previous one.

    A restated day can raise or clear an alert. Each row is emitted twice, as the new version in its own snapshot
    and as the old version in the next, so a single aggregation compares all snapshots.
    """
    reports = read_feed(spark, data_dir, "app_day_reports")
    snapshot_days = lit(collect_distinct_days(reports)).cast("array<string>")
    next_snapshot_day = get(
        snapshot_days, array_position(snapshot_days, col("ds")).cast("int")
    )
    row_versions = reports.filter(all_not_null(*REPORT_KEYS)).select(
        *REPORT_KEYS,
        col("appkey_total_order_day").alias("orders"),
        col("total_seller_day").alias("sellers"),
        stack(lit(2), lit(True), col("ds"), lit(False), next_snapshot_day).alias(
            "is_new", "ds"
        ),
    )
    is_new = col("is_new")
    metric_aggs = {
        f"{side}_{metric}": F.max(when(side_filter, col(metric)))
        for metric in ("orders", "sellers")
        for side, side_filter in (("old", ~is_new), ("new", is_new))
    }
    comparison = (
        row_versions.filter(col("ds") > get(snapshot_days, 0))
        .groupBy("ds", *REPORT_KEYS)
        .agg(
            bool_and(is_new).alias("only_new"),
            bool_and(~is_new).alias("only_old"),
            *(expr.alias(name) for name, expr in metric_aggs.items()),
        )
    )
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(
            ~F.expr("old_orders <=> new_orders AND old_sellers <=> new_sellers"),
            "changed",
        )
    )
    changes = comparison.select(
        "ds", *REPORT_KEYS, change_type.alias("change_type"), *metric_aggs
    )
    return changes.filter(col("change_type").isNotNull())


def _split_gain_ordering(scaled_mean_diff: Column, pair_count: Column) -> list[Column]:
    """Order splits by ``scaled_mean_diff**2 / pair_count``, using decimals for exact ties and doubles on overflow."""
    exact_gain = try_divide(
        try_multiply(scaled_mean_diff, scaled_mean_diff), pair_count
    )
    return [
        exact_gain.desc_nulls_first(),
        when(exact_gain.isNull(), col("gain")).desc(),
        asc("onset_date"),
    ]


def app_leak_onset(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: str = LATEST_SNAPSHOT,
    min_days: int = 3,
) -> DataFrame:
    """Estimate the day on which each app's share of case orders shifted upward.

    Finds the least-squares change point that splits the app's daily shares into two segments of at least
    ``min_days`` each, with a higher mean in the later segment. Apps with no increase are excluded.
    """
    daily_shares = (
        read_snapshot(spark, data_dir, snapshot_day)
        .filter(all_not_null("event_date", "appkey"))
        .groupBy("appkey", col("event_date").alias("onset_date"))
        .agg(F.max(parse_percent("caseo_ratio")).alias("share"))
        .filter(col("share").isNotNull())
    )
    app_window = Window.partitionBy("appkey")
    # Use the largest decimal scale among an app's shares so that fixed-point sums and products are exact.
    scale = least(
        F.max(length("share.fraction")).over(app_window),
        WORKING_PRECISION - F.max("share.size").over(app_window),
    )
    segment_windows = {
        "before": app_window.orderBy("onset_date").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "after": app_window.orderBy(desc("onset_date")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    aggs = {
        "sum": F.sum("units"),
        "count": count("*"),
        "mean": avg(percent_to_double("share")),
    }
    splits = (
        daily_shares.withColumn("places", scale)
        .withColumn("units", percent_to_fixed_point("share", col("places")))
        .withColumns(
            {
                f"{name}_{segment}": aggs[name].over(segment_windows[segment])
                for name in aggs
                for segment in segment_windows
            }
        )
    )
    days_before = col("count_before")
    days_after = col("count_after")
    scaled_mean_diff = col("rise")
    pair_count = days_before * days_after
    scored = (
        splits.withColumn(
            "rise", col("sum_after") * days_before - col("sum_before") * days_after
        )
        .filter(
            (days_before >= min_days)
            & (days_after >= min_days)
            & (scaled_mean_diff > 0)
        )
        .withColumn(
            "gain",
            F.pow(scaled_mean_diff.cast("double") / F.pow(10, "places"), 2)
            / pair_count
            / (days_before + days_after),
        )
    )
    ranked = scored.withColumn(
        "place",
        row_number().over(
            app_window.orderBy(*_split_gain_ordering(scaled_mean_diff, pair_count))
        ),
    )
    return ranked.filter("place = 1").select(
        "appkey", "onset_date", "mean_before", "mean_after", "gain"
    )
