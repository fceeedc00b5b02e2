"""Event log and count feed transformations shared by the order flow jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from leaktrace.functions.text import parse_count
from leaktrace.settings import Channel, FlowThresholds
from leaktrace.sources.feeds import read_feed

SOURCE_DAY_KEYS = ["src_ip", "ds"]
SOURCE_SELLER_KEYS = ["src_ip", "owner_id"]

# Maps each report threshold to the monitor column it applies to.
MONITOR_MEASURES = {
    "orders": "order_id_cnt_uv",
    "owners": "owner_id_cnt",
    "mismatch": "diff_owner_cnt",
}


def filter_channel_events(events: DataFrame, channel: Channel) -> DataFrame:
    """Filter events to one channel and rename the reader column ``dst_addr`` to ``src_ip``.

    ``is_foreign`` is true when the reading account and the order's seller are both non-null and differ.
    """
    for column, code in asdict(channel).items():
        events = events.filter(col(column) == code)
    is_foreign = coalesce(col("user_id") != col("owner_id"), lit(False))
    return events.withColumnRenamed("dst_addr", "src_ip").withColumn(
        "is_foreign", is_foreign
    )


def filter_web_pulls(events: DataFrame, channel: Channel) -> DataFrame:
    """Return the channel's events with a non-null source IP. Supports batch and streaming DataFrames."""
    return filter_channel_events(events, channel).filter(col("src_ip").isNotNull())


def read_pulls(spark: SparkSession, data_dir: str, channel: Channel) -> DataFrame:
    """Read the event log and apply :func:`filter_web_pulls`."""
    return filter_web_pulls(read_feed(spark, data_dir, "order_events"), channel)


def count_pulled_orders(
    pulls: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Count distinct orders per key: ``orders`` for all pulls and ``foreign_orders`` for foreign pulls.

    Each of ``extra_aggs``, such as ``city=F.min("city")``, aggregates the distinct values of the same-named column
    in the same pass. Those values must be in separate rows with a null ``order_id``.
    """
    orders = pulls.groupBy(*keys, "order_id", *extra_aggs).agg(
        F.max("is_foreign").alias("is_foreign")
    )
    foreign_order_id = when(col("is_foreign"), col("order_id"))
    count_exprs = count("order_id").alias("orders"), count(foreign_order_id).alias(
        "foreign_orders"
    )
    return orders.groupBy(*keys).agg(
        *count_exprs, *(expr.alias(name) for name, expr in extra_aggs.items())
    )


def parse_series_counts(series: DataFrame) -> DataFrame:
    """Parse the count feed's string counts into the numeric column ``order_cnt``."""
    return series.select(
        "src_ip", "event_date", parse_count("order_id_cnt_uv").alias("order_cnt")
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the count feed and apply :func:`parse_series_counts`."""
    return parse_series_counts(read_feed(spark, data_dir, "source_day_series"))


def daily_counts(counts: DataFrame) -> DataFrame:
    """Deduplicate to the maximum count per IP and day, dropping null IPs and null counts."""
    max_counts = counts.groupBy("src_ip", "event_date").agg(
        F.max("order_cnt").alias("order_cnt")
    )
    return max_counts.filter(col("src_ip").isNotNull() & col("order_cnt").isNotNull())


def meets_monitor_threshold(levels: FlowThresholds) -> Column:
    """Return whether any of a monitor row's own counts meets its report threshold. Null counts never do."""
    orders, owners, mismatch = (
        col(column) >= getattr(levels, rule)
        for rule, column in MONITOR_MEASURES.items()
    )
    return orders | owners | mismatch


def meets_report_threshold(levels: FlowThresholds) -> Column:
    """Return whether a monitor row meets any report threshold, including the one for ``new_owner_cnt``."""
    return meets_monitor_threshold(levels) | (col("new_owner_cnt") >= levels.new_owners)
