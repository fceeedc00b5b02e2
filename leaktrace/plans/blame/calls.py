"""Filters for the historical and current case calls used to compute priors and case shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from leaktrace.days import RunDays, parse_day
from leaktrace.functions import all_not_null
from leaktrace.functions.times import format_day
from leaktrace.sources.feeds import read_feed

SELLER_APP_KEYS = ["seller_id", "appkey"]
SELLER_DAY_KEYS = ["event_date", "seller_id"]


def filter_valid_calls(case_calls: DataFrame) -> DataFrame:
    """Keep calls with a non-null seller id, appkey and order id."""
    return case_calls.filter(all_not_null(*SELLER_APP_KEYS, "order_id"))


def read_valid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case calls feed and apply :func:`filter_valid_calls`."""
    return filter_valid_calls(read_feed(spark, data_dir, "case_calls"))


def is_historical(days: RunDays) -> Column:
    """Match orders listed on or before the base day."""
    return col("ds") <= days.base


def is_current(days: RunDays) -> Column:
    """Match orders created and listed on or after the case day, comparing raw timestamps for predicate pushdown."""
    case_day_start = lit(parse_day(days.case).isoformat()).cast("timestamp_ntz")
    return (col("ds") >= days.case) & (col("gmt_create") >= case_day_start)


def filter_current_calls(calls: DataFrame, days: RunDays) -> DataFrame:
    """Keep calls on current case orders and add the order creation day as ``event_date``."""
    return calls.filter(is_current(days)).withColumn(
        "event_date", format_day("gmt_create")
    )


def count_distinct_orders(calls: DataFrame, *keys: str) -> DataFrame:
    """Count distinct orders per key as ``orders``. Shuffling by order id spreads large sellers across tasks."""
    return calls.groupBy(*keys).agg(count_distinct("order_id").alias("orders"))
