"""Approximate aggregations over case calls using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from leaktrace.days import RunDays
from leaktrace.functions import all_not_null
from leaktrace.functions.sketches import build_sketch
from leaktrace.functions.times import seconds_between
from leaktrace.operators.shares import with_fraction
from leaktrace.plans.blame.calls import (
    SELLER_APP_KEYS,
    filter_valid_calls,
    is_historical,
)
from leaktrace.settings import RUN_DAYS
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import days_between, collect_distinct_days, read_feed
from leaktrace.sources.schemas import BINARY, LONG, STRING, build_schema
from leaktrace.sources.workspace import resolve_output_dir

ORDER_SKETCH_SCHEMA = build_schema(
    ("seller_id", LONG, "seller with case orders"),
    ("appkey", STRING, "app that read them"),
    ("orders", BINARY, "HyperLogLog summary of those orders"),
    ("ds", STRING, "batch day that listed them"),
)

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_sketch_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the table of HyperLogLog sketches, with one row per seller, app and batch day."""
    return DayTable(spark, f"{out_dir}/seller_app_summaries", ORDER_SKETCH_SCHEMA)


def estimate_priors(sketches: DataFrame) -> DataFrame:
    """Estimate the priors by merging the given daily sketches from :func:`order_sketch_table`."""
    counts = sketches.groupBy(*SELLER_APP_KEYS).agg(
        hll_sketch_estimate(hll_union_agg("orders")).alias("orders_est")
    )
    return with_fraction(counts, ["seller_id"], "orders_est", "prior_est")


def seller_app_prior_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    summarise_from: str | None = None,
    days: RunDays = RUN_DAYS,
) -> DataFrame:
    """Estimate the priors from daily HyperLogLog sketches, to avoid storing or rescanning order ids.

    Sketches are rebuilt for the feed's partitions up to the base day, starting at ``summarise_from`` if given.
    Stored sketches are reused for other days, so a daily run only needs the latest partition of calls.
    """
    table = order_sketch_table(spark, resolve_output_dir(spark, out_dir))
    calls = read_feed(spark, data_dir, "case_calls").filter(
        days_between("ds", summarise_from, days.base)
    )
    sketches = (
        filter_valid_calls(calls)
        .groupBy(*SELLER_APP_KEYS, "ds")
        .agg(build_sketch("order_id").alias("orders"))
    )
    table.replace_days(sketches, collect_distinct_days(calls))
    return estimate_priors(table.read().filter(is_historical(days)))


def call_delay_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles, per app, of the delay in seconds from case order creation to call.

    Each percentile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    Calls timestamped before their order was created are ignored.
    """
    call_columns = ["appkey", "order_id", "gmt_create", "call_time"]
    calls = read_feed(spark, data_dir, "case_calls").filter(
        all_not_null(*call_columns) & expr("call_time >= gmt_create")
    )
    delays = percentile_approx(
        seconds_between("gmt_create", "call_time"),
        list(DELAY_QUANTILES.values()),
        accuracy,
    )
    quantiles = [
        delays[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        calls.select(*call_columns)
        .distinct()
        .groupBy("appkey")
        .agg(count("*").alias("calls"), *quantiles)
    )
