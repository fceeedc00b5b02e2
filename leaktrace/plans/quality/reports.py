"""Validating the app report snapshots before the alert reads them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, try_multiply, when
from pyspark.sql.types import StructType

from leaktrace.functions import all_not_null, evaluate_once
from leaktrace.functions.percents import parse_percent, percent_to_fixed_point
from leaktrace.operators.joins import skew_join
from leaktrace.plans.apps.snapshots import REPORT_KEYS
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import (
    days_between,
    collect_distinct_days,
    feed_path,
    read_feed,
)
from leaktrace.sources.schemas import APP_DAY_REPORTS, STRING, build_schema
from leaktrace.sources.workspace import materialize, resolve_output_dir

# Maximum difference, in percentage points, between a reported share and the share computed from its counts.
SHARE_TOLERANCE = Decimal("0.05")
_COMPARISON_SCALE = 18

QUARANTINE_SCHEMA = StructType(
    [
        *APP_DAY_REPORTS,
        *build_schema(("reason", STRING, "first check that the row failed")),
    ]
)


def _share_exceeds_tolerance(
    share: Column, orders: Column, total: Column, tolerance: Decimal
) -> Column:
    """Check whether ``|share - 100 * orders / total| > tolerance``, cross-multiplying to compare integers.

    A share with more decimal places than the comparison scale is slightly larger than its truncated fixed-point
    value, which matters only exactly at the upper bound.
    """
    scale_factor = Decimal(10**_COMPARISON_SCALE)
    reported = try_multiply(percent_to_fixed_point(share, _COMPARISON_SCALE), total)
    expected = try_multiply(lit(100 * scale_factor), orders)
    max_diff = try_multiply(lit(Decimal(int(tolerance * scale_factor))), total)
    truncated_at_bound = (reported - expected == max_diff) & (
        length(share["fraction"]) > _COMPARISON_SCALE
    )
    return coalesce(
        (F.abs(reported - expected) > max_diff) | truncated_at_bound, lit(True)
    )


def with_failure_reason(
    reports: DataFrame, tolerance: Decimal = SHARE_TOLERANCE
) -> DataFrame:
    """Add a ``reason`` column with the first check that each row fails, or null if the row is valid."""
    key_cols = ["ds", *REPORT_KEYS]
    key_counts = reports.groupBy(*key_cols).agg(count("*").alias("copies"))
    duplicates = materialize(key_counts.filter(col("copies") > 1))
    orders = col("appkey_total_order_day")
    total = col("total_order_day")
    has_valid_counts = (
        orders.between(0, total) & (total > 0) & (col("total_seller_day") >= 0)
    )
    reason = (
        when(~all_not_null(*REPORT_KEYS), "missing_key")
        .when(col("share").isNull(), "bad_ratio")
        .when(~has_valid_counts.eqNullSafe(True), "bad_counts")
        .when(
            _share_exceeds_tolerance(col("share"), orders, total, tolerance),
            "ratio_mismatch",
        )
        .when(col("copies").isNotNull(), "repeated_key")
    )
    joined = skew_join(reports, duplicates, key_cols, "left").withColumn(
        "share", evaluate_once(parse_percent("caseo_ratio"))
    )
    return joined.select(*reports.columns, reason.alias("reason"))


def app_report_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    tolerance: Decimal = SHARE_TOLERANCE,
) -> DataFrame:
    """Split the report snapshots into valid rows and invalid rows that would cause incorrect alerts.

    Valid rows are written to the report feed under ``<out_dir>/validated``; invalid rows are quarantined with all
    their columns. Returns the keys, ratio and failure reason of the invalid rows.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    reports = read_feed(spark, data_dir, "app_day_reports").filter(
        days_between("ds", first_day, last_day)
    )
    checked = with_failure_reason(reports, tolerance)
    snapshot_days = collect_distinct_days(reports)
    valid_table = DayTable(
        spark, feed_path(f"{out_dir}/validated", "app_day_reports"), APP_DAY_REPORTS
    )
    quarantine_table = DayTable(
        spark, f"{out_dir}/app_report_quarantine", QUARANTINE_SCHEMA
    )
    valid_table.replace_days(checked.filter(col("reason").isNull()), snapshot_days)
    quarantine_table.replace_days(
        checked.filter(col("reason").isNotNull()), snapshot_days
    )
    return quarantine_table.read(snapshot_days).select(
        "ds", *REPORT_KEYS, "caseo_ratio", "reason"
    )
