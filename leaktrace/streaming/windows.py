"""Apply the app alert thresholds to sliding windows of case calls.

The state holds each window's counts and the underlying distinct IDs. A batch increments the counts only for IDs
that are new to a window, and alerts are derived from the counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
)

from leaktrace.days import expand_days
from leaktrace.functions import all_not_null
from leaktrace.functions.times import format_day, time_bucket_start, time_bucket
from leaktrace.operators.joins import skew_join
from leaktrace.settings import APP_THRESHOLDS, INTERNAL_APP, AppThresholds
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import stream_feed
from leaktrace.sources.merged_table import KeyedTable, MergedState
from leaktrace.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from leaktrace.sources.workspace import (
    materialize,
    materialize_with_metric,
    resolve_output_dir,
)
from leaktrace.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# 24-hour windows that slide every six hours.
SLIDE_SECONDS = 6 * 3600
SLIDES_PER_WINDOW = 4

MEMBER_KEYS = ("id", "is_seller", "appkey")
_APP_FIELD = (
    "appkey",
    STRING,
    "app that read case orders, or null for all apps together",
)

MEMBERS = KeyedTable(
    "members",
    build_schema(
        ("id", LONG, "a case order or its seller"),
        ("is_seller", BOOLEAN, "which of the two"),
        _APP_FIELD,
        ("step", LONG, "six-hour slot in which the order was created"),
    ),
    (*MEMBER_KEYS, "step"),
)
COUNTS = KeyedTable(
    "counts",
    build_schema(
        ("first_step", LONG, "slot with which the window starts"),
        _APP_FIELD,
        ("orders", LONG, "distinct case orders created in the window"),
        ("sellers", LONG, "their distinct sellers"),
    ),
    ("first_step", "appkey"),
)
ALERT_SCHEMA = build_schema(
    ("window_start", TIMESTAMP_NTZ, "start of the 24 hours"),
    ("appkey", STRING, "app that read case orders"),
    ("app_orders", LONG, "case orders created in the window that the app read"),
    ("total_orders", LONG, "all case orders created in the window"),
    ("sellers", LONG, "sellers involved"),
    ("start_date", STRING, "day on which the window starts"),
)


def _extract_members(calls: DataFrame) -> DataFrame:
    stack_expr = "stack(3, order_id, false, appkey, order_id, false, null, seller_id, true, appkey)"
    return (
        calls.select(expr(stack_expr).alias(*MEMBER_KEYS), "step")
        .filter(col("id").isNotNull())
        .distinct()
    )


def _find_new_window_ranges(
    incoming_members: DataFrame, stored_members: DataFrame
) -> DataFrame:
    """Return, per incoming row, the range of window start steps (``since`` to ``until``) in which its member is new.

    Windows already covered by the member's previous step or next stored step are excluded, so a step that is
    itself already stored yields no range. A member has at most two rows per step, so the time range bounds
    the number of rows sorted.
    """
    max_offset = SLIDES_PER_WINDOW - 1
    step = col("step")
    member_steps = incoming_members.unionByName(
        stored_members.withColumn("known_step", step), allowMissingColumns=True
    )
    member_window = Window.partitionBy(*MEMBER_KEYS).orderBy("step")
    previous_step = F.max("step").over(member_window.rangeBetween(-max_offset, -1))
    next_stored_step = F.min("known_step").over(
        member_window.rangeBetween(0, max_offset)
    )
    bounds = {
        "since": greatest(step - max_offset, previous_step + 1),
        "until": least(step, next_stored_step - SLIDES_PER_WINDOW),
    }
    return member_steps.withColumns(bounds).filter(col("since") <= col("until"))


def _count_new_members(
    state: MergedState, calls: DataFrame, min_step: int, max_step: int
) -> None:
    max_offset = SLIDES_PER_WINDOW - 1
    incoming_members = materialize(_extract_members(calls))
    stored_members = state.lookup(
        MEMBERS,
        incoming_members.select(*MEMBER_KEYS),
        col("step").between(min_step - max_offset, max_step + max_offset),
    )
    increments = materialize(
        _find_new_window_ranges(incoming_members, stored_members)
        .groupBy("appkey", "since", "until")
        .agg(
            count_if(~col("is_seller")).alias("orders"),
            count_if("is_seller").alias("sellers"),
        )
    ).select(
        explode(sequence("since", "until")).alias("first_step"),
        "appkey",
        "orders",
        "sellers",
    )
    grouped_counts = (
        state.lookup(COUNTS, increments.select(*COUNTS.keys))
        .unionByName(increments)
        .groupBy(*COUNTS.keys)
    )
    updated_counts = grouped_counts.agg(
        F.sum("orders").alias("orders"), F.sum("sellers").alias("sellers")
    )
    state.merge({MEMBERS: incoming_members, COUNTS: updated_counts})


def compute_window_alerts(
    counts: DataFrame, levels: AppThresholds, internal_app: str
) -> DataFrame:
    """Return the windows in which an app meets the threshold for seller count or share of case orders.

    The totals have one row per window. They are materialized so Spark knows their size before shuffling the app counts.
    """
    totals = counts.filter(col("appkey").isNull()).select(
        "first_step", col("orders").alias("total_orders")
    )
    app_counts = counts.filter(col("appkey") != internal_app).withColumnRenamed(
        "orders", "app_orders"
    )
    has_high_share = col("app_orders") * 100 >= col("total_orders") * levels.share
    window_start = time_bucket_start("first_step", SLIDE_SECONDS)
    return (
        skew_join(app_counts, materialize(totals), ["first_step"])
        .filter((col("sellers") >= levels.sellers) | has_high_share)
        .withColumns(
            {"window_start": window_start, "start_date": format_day(window_start)}
        )
    )


def _process_batch(
    state: MergedState,
    alerts: DayTable,
    levels: AppThresholds,
    internal_app: str,
    batch: DataFrame,
) -> None:
    batch_stats = struct(
        F.min("step"),
        F.max("step"),
        collect_set(format_day(time_bucket_start("step", SLIDE_SECONDS))),
    )
    calls, (min_step, max_step, creation_days) = materialize_with_metric(
        batch, batch_stats
    )
    if creation_days:
        _count_new_members(state, calls, min_step, max_step)
        affected_days = expand_days(creation_days, -1, 0)
        counts = state.read(
            COUNTS,
            format_day(time_bucket_start("first_step", SLIDE_SECONDS)).isin(
                affected_days
            ),
        )
        alerts.replace_days(
            compute_window_alerts(counts, levels, internal_app),
            set(affected_days).intersection(alerts.days()),
        )


def stream_app_share_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    levels: AppThresholds = APP_THRESHOLDS,
    internal_app: str = INTERNAL_APP,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the app alert thresholds to sliding 24-hour windows of case calls, avoiding a two-day delay.

    Other apps' orders lower an app's share, so alerts can be retracted. Returns the stored alerts.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    alerts = DayTable(spark, f"{out_dir}/app_window_alerts", ALERT_SCHEMA, "start_date")
    calls = (
        stream_feed(spark, data_dir, "case_calls", pace.files_per_batch)
        .filter(all_not_null("gmt_create", "appkey", "order_id"))
        .select(
            time_bucket("gmt_create", SLIDE_SECONDS).alias("step"),
            "appkey",
            "order_id",
            "seller_id",
        )
    )
    process_batch = partial(
        _process_batch,
        MergedState(spark, f"{out_dir}/app_windows"),
        alerts,
        levels,
        internal_app,
    )
    run_stream(
        calls,
        out_dir,
        "app_window_alerts",
        process_batch,
        pace,
        levels=levels,
        internal_app=internal_app,
    )
    return alerts.read().drop("start_date")
