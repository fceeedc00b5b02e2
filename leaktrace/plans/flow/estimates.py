"""Approximate order flow metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from leaktrace.functions import all_not_null
from leaktrace.functions.sketches import build_sketch
from leaktrace.operators.baselines import calendar_window
from leaktrace.plans.flow.pulls import SOURCE_DAY_KEYS, filter_web_pulls
from leaktrace.settings import WEB_CHANNEL, Channel
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import days_between, collect_distinct_days, read_feed
from leaktrace.sources.schemas import BINARY, STRING, build_schema
from leaktrace.sources.workspace import resolve_output_dir

REACH_SKETCH_SCHEMA = build_schema(
    ("src_ip", STRING, "address that pulled orders"),
    ("owners", BINARY, "HyperLogLog summary of their sellers"),
    ("orders", BINARY, "HyperLogLog summary of the orders"),
    ("ds", STRING, "batch day"),
)

# Counters allocated per potential heavy hitter. This keeps the error below one fifth of the threshold.
COUNTERS_PER_HEAVY_HITTER = 15


def reach_sketch_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the table of HyperLogLog sketches, with one row per IP and batch day."""
    return DayTable(spark, f"{out_dir}/source_reach_summaries", REACH_SKETCH_SCHEMA)


def estimate_rolling_reach(sketches: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct sellers and orders over the trailing ``window_days`` per :func:`reach_sketch_table` row."""
    window = calendar_window(["src_ip"], "ds", 1 - window_days, 0)
    merged = {
        f"{name}_est": hll_union_agg(name).over(window) for name in ("owners", "orders")
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()
    ]
    return sketches.select(
        *SOURCE_DAY_KEYS,
        count("*").over(window).cast("int").alias("active_days"),
        *estimates,
    )


def source_weekly_reach_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    window_days: int = 7,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Estimate distinct sellers and orders per IP over a rolling week to detect low-rate scrapers.

    Sketches are rebuilt for the days in the feed, and the rolling windows also include sketches from earlier runs.
    ``first_day`` and ``last_day`` limit both the days rebuilt and the days returned.
    """
    table = reach_sketch_table(spark, resolve_output_dir(spark, out_dir))
    events = read_feed(spark, data_dir, "order_events").filter(
        days_between("ds", first_day, last_day)
    )
    sketch_exprs = [
        build_sketch("owner_id").alias("owners"),
        build_sketch("order_id").alias("orders"),
    ]
    table.replace_days(
        filter_web_pulls(events, channel).groupBy(*SOURCE_DAY_KEYS).agg(*sketch_exprs),
        collect_distinct_days(events),
    )
    sketches = table.read().filter(
        days_between("ds", first_day, last_day, window_days - 1)
    )
    return estimate_rolling_reach(sketches, window_days).filter(
        days_between("ds", first_day, last_day)
    )


def heavy_order_readers(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 200,
    event_type: str = WEB_CHANNEL.event_type,
) -> DataFrame:
    """Find heavy hitters: IPs and apps that account for at least ``1 / one_in`` of a day's order reads.

    A single-pass frequent-items sketch uses a fixed number of counters per day, regardless of reader cardinality.
    It never underestimates, so no heavy hitter is missed, but readers just below the threshold may be included.
    """
    reads = read_feed(spark, data_dir, "order_events").filter(
        (col("event_type") == event_type) & all_not_null("dest_type", "dst_addr")
    )
    k = lit(2 * one_in)
    max_items_tracked = lit(COUNTERS_PER_HEAVY_HITTER * one_in)
    top_readers = call_function("approx_top_k", col("dst_addr"), k, max_items_tracked)
    return (
        reads.groupBy("ds", "dest_type")
        .agg(top_readers.alias("heaviest"), count("*").alias("total_reads"))
        .select(
            "ds",
            "dest_type",
            inline("heaviest").alias("dst_addr", "reads_est"),
            "total_reads",
        )
        .filter(col("reads_est") * one_in >= col("total_reads"))
    )
