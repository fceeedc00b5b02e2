"""Intraday alerts that apply the order-flow report's checks to source IPs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from leaktrace.functions.ratios import format_growth, format_percent
from leaktrace.operators.baselines import expand_key_days, rolling_max
from leaktrace.operators.joins import semi_join
from leaktrace.operators.ordering import value_at_rank
from leaktrace.plans.flow.new_sellers import compute_seller_turnover
from leaktrace.plans.flow.pulls import (
    SOURCE_DAY_KEYS,
    daily_counts,
    parse_series_counts,
    filter_web_pulls,
)
from leaktrace.settings import FLOW_THRESHOLDS, WEB_CHANNEL, Channel, FlowThresholds
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.derived_table import DerivedTable
from leaktrace.sources.feeds import stream_feed
from leaktrace.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from leaktrace.sources.workspace import resolve_output_dir
from leaktrace.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_SOURCE_FIELD = ("src_ip", STRING, "address that pulled orders")
_BATCH_DAY_FIELD = ("ds", STRING, "batch day")
_SELLER_FIELD = ("owner_id", LONG, "seller whose orders were pulled")

FIRST_PULL_SCHEMA = build_schema(
    _SOURCE_FIELD,
    _BATCH_DAY_FIELD,
    _SELLER_FIELD,
    ("order_id", LONG, "the order"),
    ("is_foreign", BOOLEAN, "whether an account other than the seller pulled it"),
    ("event_time", TIMESTAMP_NTZ, "when that first happened"),
)
THRESHOLD_ALERT_SCHEMA = build_schema(
    _SOURCE_FIELD,
    _BATCH_DAY_FIELD,
    ("measure", STRING, "orders, owners or mismatch"),
    ("final_count", LONG, "the count so far"),
    ("crossed_at", TIMESTAMP_NTZ, "when the count reached its level"),
)

REACHED_SELLERS_SCHEMA = build_schema(_SOURCE_FIELD, _BATCH_DAY_FIELD, _SELLER_FIELD)
NEW_SELLER_ALERT_SCHEMA = build_schema(
    _SOURCE_FIELD,
    _BATCH_DAY_FIELD,
    ("owner_id_cnt", LONG, "sellers covered"),
    ("new_owner_cnt", LONG, "sellers not covered the day before"),
    ("new_owner_ratio", STRING, "new sellers as a percent of all"),
)

_DAILY_COUNT_FIELDS = (
    _SOURCE_FIELD,
    ("event_date", STRING, "the day"),
    ("order_cnt", LONG, "largest count delivered for it"),
)
DAILY_COUNT_SCHEMA = build_schema(*_DAILY_COUNT_FIELDS)
BREACH_SCHEMA = build_schema(
    *_DAILY_COUNT_FIELDS,
    ("baseline", LONG, "peak of the days before"),
    ("diff_ratio", STRING, "growth over that peak, as a percent"),
)


def _get_earliest_pulls(pulls: DataFrame) -> DataFrame:
    timestamped_pulls = pulls.filter(col("event_time").isNotNull())
    return timestamped_pulls.groupBy(
        *SOURCE_DAY_KEYS, "owner_id", "order_id", "is_foreign"
    ).agg(F.min("event_time").alias("event_time"))


def _find_candidate_source_days(df: DataFrame, has_enough_rows: Column) -> DataFrame:
    """Return the source-days that could reach a threshold. Row counts are a cheap prefilter for nearly all others."""
    return (
        df.groupBy(*SOURCE_DAY_KEYS)
        .agg(has_enough_rows.alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def level_crossings(pulls: DataFrame, levels: FlowThresholds) -> DataFrame:
    """Return the measures that reach their threshold ``n``, with the time the ``n``-th distinct value was first seen."""
    has_enough_rows = (count("*") >= min(levels.orders, levels.owners)) | (
        count_if("is_foreign") >= levels.mismatch
    )
    measures = [
        col("order_id").alias("orders"),
        col("owner_id").alias("owners"),
        when(col("is_foreign"), col("order_id")).alias("mismatch"),
    ]
    first_seen = (
        semi_join(pulls, _find_candidate_source_days(pulls, has_enough_rows))
        .unpivot([*SOURCE_DAY_KEYS, "event_time"], measures, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy(*SOURCE_DAY_KEYS, "measure", "value")
        .agg(F.min("event_time").alias("crossed_at"))
    )
    threshold = (
        when(col("measure") == "orders", levels.orders)
        .when(col("measure") == "owners", levels.owners)
        .otherwise(levels.mismatch)
    )
    crossings = value_at_rank(
        first_seen, [*SOURCE_DAY_KEYS, "measure"], "crossed_at", threshold
    )
    return crossings.withColumnRenamed("size", "final_count")


def stream_source_level_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert as soon as a source IP reaches a report threshold, and record the crossing time.

    A late pull can move that time earlier. Returns the stored alerts.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    alerts = DerivedTable(
        evidence=DayTable(spark, f"{out_dir}/source_level_pulls", FIRST_PULL_SCHEMA),
        result=DayTable(
            spark, f"{out_dir}/source_level_alerts", THRESHOLD_ALERT_SCHEMA
        ),
        derive=partial(level_crossings, levels=levels),
        keys=["src_ip"],
    )
    pulls = filter_web_pulls(
        stream_feed(spark, data_dir, "order_events", pace.files_per_batch), channel
    )
    pulls = pulls.select(*FIRST_PULL_SCHEMA.names)
    process_batch = alerts.absorbing(_get_earliest_pulls)
    run_stream(
        pulls,
        out_dir,
        "source_level_alerts",
        process_batch,
        pace,
        [alerts.evidence],
        levels=levels,
        channel=channel,
    )
    return alerts.result.read()


def new_seller_alerts(reached: DataFrame, levels: FlowThresholds) -> DataFrame:
    """Return the source-days whose count of sellers not accessed the previous day meets the threshold."""
    comparison_days = expand_key_days(
        _find_candidate_source_days(reached, count("*") >= levels.new_owners),
        ["src_ip"],
        "ds",
        -1,
        0,
    )
    alerts = compute_seller_turnover(semi_join(reached, comparison_days)).filter(
        col("new_sellers") >= levels.new_owners
    )
    return alerts.select(
        *SOURCE_DAY_KEYS,
        col("sellers").alias("owner_id_cnt"),
        col("new_sellers").alias("new_owner_cnt"),
        format_percent("new_sellers", "sellers").alias("new_owner_ratio"),
    )


def stream_new_seller_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for source IPs that access many sellers they did not access the previous day.

    A late pull from the previous day can retract an alert. Returns the stored alerts.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    alerts = DerivedTable(
        evidence=DayTable(spark, f"{out_dir}/reached_sellers", REACHED_SELLERS_SCHEMA),
        result=DayTable(spark, f"{out_dir}/new_seller_alerts", NEW_SELLER_ALERT_SCHEMA),
        derive=partial(new_seller_alerts, levels=levels),
        keys=["src_ip"],
        reach=(0, 1),
    )
    pulls = filter_web_pulls(
        stream_feed(spark, data_dir, "order_events", pace.files_per_batch), channel
    )
    accessed_sellers = pulls.filter(col("owner_id").isNotNull()).select(
        *REACHED_SELLERS_SCHEMA.names
    )
    process_batch = alerts.absorbing(DataFrame.distinct)
    run_stream(
        accessed_sellers,
        out_dir,
        "new_seller_alerts",
        process_batch,
        pace,
        [alerts.evidence],
        levels=levels,
        channel=channel,
    )
    return alerts.result.read()


def baseline_breaches(counts: DataFrame, baseline_days: int) -> DataFrame:
    """Return the source-days whose count exceeds the rolling maximum over the preceding ``baseline_days``."""
    with_baseline = rolling_max(
        counts, ["src_ip"], "event_date", "order_cnt", baseline_days
    )
    breaches = with_baseline.filter(col("order_cnt") > col("baseline"))
    return breaches.withColumn("diff_ratio", format_growth("order_cnt", "baseline"))


def stream_baseline_breach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    baseline_days: int = 7,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the daily count feed and track source-days that exceed the maximum of the preceding ``baseline_days``.

    A late count for an earlier day can retract a breach. Returns the stored breaches.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    breaches = DerivedTable(
        evidence=DayTable(
            spark, f"{out_dir}/source_daily_counts", DAILY_COUNT_SCHEMA, "event_date"
        ),
        result=DayTable(
            spark, f"{out_dir}/baseline_breaches", BREACH_SCHEMA, "event_date"
        ),
        derive=partial(baseline_breaches, baseline_days=baseline_days),
        keys=["src_ip"],
        reach=(0, baseline_days),
    )
    counts = parse_series_counts(
        stream_feed(spark, data_dir, "source_day_series", pace.files_per_batch)
    )
    process_batch = breaches.absorbing(daily_counts)
    run_stream(
        counts,
        out_dir,
        "baseline_breaches",
        process_batch,
        pace,
        [breaches.evidence],
        baseline_days=baseline_days,
    )
    return breaches.result.read()
