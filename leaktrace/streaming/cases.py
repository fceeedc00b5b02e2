"""Streaming jobs over case calls that identify suspect apps and other accounts that pulled the same orders."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from leaktrace.days import RunDays, expand_days
from leaktrace.functions import all_not_null
from leaktrace.functions.ratios import rounded_ratio
from leaktrace.functions.times import format_day, seconds_between, time_bucket
from leaktrace.operators.ordering import top_label
from leaktrace.operators.shares import SHARE_TYPE, WEIGHT_PLACES, WEIGHT_TYPE
from leaktrace.plans.blame.by_seller import compute_case_weights, compute_seller_priors
from leaktrace.plans.blame.calls import (
    SELLER_DAY_KEYS,
    filter_current_calls,
    filter_valid_calls,
    read_valid_calls,
)
from leaktrace.plans.flow.pulls import filter_web_pulls
from leaktrace.settings import RUN_DAYS, WEB_CHANNEL, Channel
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.derived_table import DerivedTable
from leaktrace.sources.feeds import stream_feed
from leaktrace.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from leaktrace.sources.workspace import cached, resolve_output_dir
from leaktrace.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_APP_FIELD = ("appkey", STRING, "app that read case orders")
_ORDER_FIELD = ("order_id", LONG, "the order")
_SELLER_FIELD = ("seller_id", LONG, "its seller")
_CREATION_DAY_FIELD = ("event_date", STRING, "day on which the order was created")
_CREATION_TIME_FIELD = ("gmt_create", TIMESTAMP_NTZ, "when the order was created")

FIXED_PRIOR_SCHEMA = build_schema(
    _SELLER_FIELD,
    _APP_FIELD,
    ("prior", SHARE_TYPE, "share of past calls"),
    ("ds", STRING, "base day"),
)
CURRENT_CALL_SCHEMA = build_schema(
    _SELLER_FIELD, _APP_FIELD, _ORDER_FIELD, _CREATION_DAY_FIELD
)
SUSPECT_SCHEMA = build_schema(
    _CREATION_DAY_FIELD,
    _SELLER_FIELD,
    ("appkey", STRING, "app most likely to have leaked"),
    ("posterior", WEIGHT_TYPE, "how likely"),
    ("apps", LONG, "apps that read the day's case orders"),
)

_EVENT_FIELD = ("event_id", LONG, "log record of the pull")
_PULL_FIELDS = (
    ("src_ip", STRING, "address that pulled"),
    ("user_id", LONG, "its account"),
    ("event_time", TIMESTAMP_NTZ, "when"),
)
CASE_ORDER_SCHEMA = build_schema(
    _ORDER_FIELD, _CREATION_TIME_FIELD, _CREATION_DAY_FIELD
)
FOREIGN_PULL_SCHEMA = build_schema(
    _EVENT_FIELD, _ORDER_FIELD, *_PULL_FIELDS, ("event_date", STRING, "day of the pull")
)
MATCH_SCHEMA = build_schema(
    _EVENT_FIELD,
    _CREATION_TIME_FIELD,
    _ORDER_FIELD,
    *_PULL_FIELDS,
    ("delay_seconds", LONG, "time from creation to pull"),
    ("event_date", STRING, "day of the pull"),
)


def top_suspects(current: DataFrame, priors: DataFrame) -> DataFrame:
    """Return the highest-weighted app, its posterior, and the app count for each seller and day."""
    return (
        compute_case_weights(current, priors)
        .groupBy(*SELLER_DAY_KEYS)
        .agg(
            top_label("appkey", "weight").alias("appkey"),
            rounded_ratio(F.max("weight"), F.sum("weight"), WEIGHT_PLACES).alias(
                "posterior"
            ),
            count("*").alias("apps"),
        )
    )


def stream_seller_top_suspect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each seller's most likely leaking app as case calls arrive.

    Priors are computed from historical calls on the first run and stay fixed. Returns the stored suspects.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    priors = DayTable(spark, f"{out_dir}/top_suspect_priors", FIXED_PRIOR_SCHEMA)
    if not priors.record(days.base).read_note():
        priors.replace_day(
            compute_seller_priors(read_valid_calls(spark, data_dir), days), days.base
        )
        priors.record(days.base).write_note(f"finished from {data_dir}")
    suspects = DerivedTable(
        evidence=DayTable(
            spark, f"{out_dir}/top_suspect_calls", CURRENT_CALL_SCHEMA, "event_date"
        ),
        result=DayTable(spark, f"{out_dir}/top_suspects", SUSPECT_SCHEMA, "event_date"),
        derive=partial(top_suspects, priors=priors.read_day(days.base)),
        keys=["seller_id"],
    )
    calls = filter_current_calls(
        filter_valid_calls(
            stream_feed(spark, data_dir, "case_calls", pace.files_per_batch)
        ),
        days,
    )
    calls = calls.select(*CURRENT_CALL_SCHEMA.names)
    run_stream(
        calls,
        out_dir,
        "top_suspects",
        suspects.absorbing(DataFrame.distinct),
        pace,
        [suspects.evidence],
        days=days,
    )
    return suspects.result.read()


def match_early_pulls(
    pulls: DataFrame, orders: DataFrame, within_seconds: int
) -> DataFrame:
    """Return the pulls made at most ``within_seconds`` after their order was created.

    The join key includes a time bucket of that length, which limits the comparisons for frequently pulled orders.
    """
    creation_bucket = time_bucket("gmt_create", within_seconds)
    bucketed_orders = orders.select(
        "order_id",
        "gmt_create",
        explode(array(creation_bucket, creation_bucket + 1)).alias("slot"),
    )
    return (
        pulls.select(
            *FOREIGN_PULL_SCHEMA.names,
            time_bucket("event_time", within_seconds).alias("slot"),
        )
        .join(bucketed_orders, ["order_id", "slot"])
        .withColumn("delay_seconds", seconds_between("gmt_create", "event_time"))
        .filter(col("delay_seconds").between(0, within_seconds))
        .select(*MATCH_SCHEMA.names)
    )


def _match_batch(
    orders: DayTable,
    pulls: DayTable,
    matches: DayTable,
    within_hours: int,
    batch: DataFrame,
) -> None:
    """Store the batch's orders and pulls, then join new pulls to all orders and new orders to previously stored pulls."""
    within_days = math.ceil(within_hours / 24)
    within_seconds = within_hours * 3600
    with cached(batch.distinct()) as deduped:
        new_orders = deduped.filter(col("event_id").isNull())
        new_pulls = deduped.filter(col("event_id").isNotNull())
        previous_pulls = pulls.read(
            expand_days(orders.append(new_orders), 0, within_days)
        )
        stored_orders = orders.read(
            expand_days(pulls.append(new_pulls), -within_days, 0)
        ).distinct()
        batch_matches = match_early_pulls(
            new_pulls, stored_orders, within_seconds
        ).union(match_early_pulls(previous_pulls, new_orders, within_seconds))
        with cached(batch_matches.distinct()) as distinct_matches:
            matches.append_new(distinct_matches, ["event_id", "gmt_create"])


def stream_case_pull_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_hours: int = 72,
    channel: Channel = WEB_CHANNEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the case call and order event streams to find other accounts that pulled a case order soon after creation.

    Either side may arrive first, with no limit on lateness. Each match is appended once. Returns the stored matches.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    matches = DayTable(
        spark, f"{out_dir}/case_pull_matches", MATCH_SCHEMA, "event_date"
    )
    orders = (
        stream_feed(spark, data_dir, "case_calls", pace.files_per_batch)
        .filter(all_not_null("order_id", "gmt_create"))
        .select("order_id", "gmt_create", format_day("gmt_create").alias("event_date"))
    )
    pulls = (
        filter_web_pulls(
            stream_feed(spark, data_dir, "order_events", pace.files_per_batch), channel
        )
        .filter(col("is_foreign") & all_not_null("order_id", "event_time"))
        .withColumn("event_date", format_day("event_time"))
        .select(*FOREIGN_PULL_SCHEMA.names)
    )
    pulls_and_orders = pulls.unionByName(orders, allowMissingColumns=True)
    state_tables = [
        DayTable(
            spark, f"{out_dir}/match_case_orders", CASE_ORDER_SCHEMA, "event_date"
        ),
        DayTable(
            spark, f"{out_dir}/match_foreign_pulls", FOREIGN_PULL_SCHEMA, "event_date"
        ),
    ]
    process_batch = partial(_match_batch, *state_tables, matches, within_hours)
    run_stream(
        pulls_and_orders,
        out_dir,
        "case_pull_matches",
        process_batch,
        pace,
        state_tables,
        within_hours=within_hours,
        channel=channel,
    )
    return matches.read().drop("event_date")
