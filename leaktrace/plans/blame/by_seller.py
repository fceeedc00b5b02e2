"""Posteriors keyed by seller id alone, so that a renamed seller still has one row per app and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, nullifzero

from leaktrace.days import RunDays
from leaktrace.functions.ratios import rounded_ratio
from leaktrace.functions.times import format_day, earliest_day
from leaktrace.operators.joins import skew_join
from leaktrace.operators.shares import (
    SHARE_PLACES,
    DEFAULT_PRIOR,
    with_group_share,
    normalise_and_rank,
    normalise_weights,
    weight_by_prior,
    with_fraction,
    with_weight,
)
from leaktrace.plans.blame.calls import (
    SELLER_APP_KEYS,
    SELLER_DAY_KEYS,
    filter_current_calls,
    is_historical,
    count_distinct_orders,
    read_valid_calls,
)
from leaktrace.settings import RUN_DAYS
from leaktrace.sources.feeds import collect_distinct_days
from leaktrace.sources.workspace import materialize


def compute_seller_priors(calls: DataFrame, days: RunDays) -> DataFrame:
    """Compute each app's ``prior`` as its share of the seller's historical order counts."""
    counts = count_distinct_orders(calls.filter(is_historical(days)), *SELLER_APP_KEYS)
    return with_group_share(counts, ["seller_id"], "orders", "prior").select(
        *SELLER_APP_KEYS, "prior"
    )


def compute_case_weights(current_calls: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute ``case_share``, ``prior`` and their product ``weight`` per day, seller and app in the current calls."""
    shares = with_group_share(
        count_distinct_orders(current_calls, *SELLER_DAY_KEYS, "appkey"),
        SELLER_DAY_KEYS,
        "orders",
        "case_share",
    )
    return weight_by_prior(shares, priors, SELLER_APP_KEYS, "case_share")


def posterior_by_seller_id(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Compute each app's posterior and suspect rank per seller and day for the current cases."""
    calls = read_valid_calls(spark, data_dir)
    current_calls = filter_current_calls(calls, days)
    affected_seller_calls = skew_join(
        calls, current_calls.select("seller_id").distinct(), ["seller_id"], "left_semi"
    )
    weights = compute_case_weights(
        current_calls, compute_seller_priors(affected_seller_calls, days)
    )
    return normalise_and_rank(weights, SELLER_DAY_KEYS).select(
        *SELLER_DAY_KEYS,
        "appkey",
        "case_share",
        "prior",
        col("unseen").alias("new_app"),
        "weight",
        "posterior",
        col("rank").alias("suspect_rank"),
    )


def _daily_order_counts(calls: DataFrame) -> DataFrame:
    """Count newly ``listed`` orders and newly created ``cases`` per seller, app and day."""
    order_keys = [*SELLER_APP_KEYS, "order_id"]
    listed_orders = calls.groupBy(*order_keys).agg(
        earliest_day("ds").alias("event_date")
    )
    dated_calls = calls.withColumn("event_date", format_day("gmt_create"))
    created_orders = (
        dated_calls.filter(col("ds") >= col("event_date"))
        .select(*order_keys, "event_date")
        .distinct()
    )
    order_events = listed_orders.withColumn("is_case", lit(False)).unionByName(
        created_orders.withColumn("is_case", lit(True))
    )
    return order_events.groupBy(*SELLER_APP_KEYS, "event_date").agg(
        count_if(~col("is_case")).alias("listed"), count_if("is_case").alias("cases")
    )


def posterior_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each past day's cases using the point-in-time prior as of the start of that day.

    An order is counted in the history once, on the day it is first listed, so all priors come from running sums
    over a small table of daily counts instead of re-aggregating the history for each day.
    """
    daily_counts = _daily_order_counts(read_valid_calls(spark, data_dir))
    history_window = Window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    app_counts = daily_counts.withColumn(
        "app_history",
        F.sum("listed").over(history_window.partitionBy(*SELLER_APP_KEYS)),
    )
    seller_totals = (
        daily_counts.groupBy(*SELLER_DAY_KEYS)
        .agg(F.sum("listed").alias("listed"), F.sum("cases").alias("seller_cases"))
        .withColumn(
            "seller_history",
            F.sum("listed").over(history_window.partitionBy("seller_id")),
        )
        .drop("listed")
    )
    shares = skew_join(
        app_counts.filter(col("cases") > 0), seller_totals, SELLER_DAY_KEYS
    ).withColumns(
        {
            "case_share": rounded_ratio("cases", "seller_cases", SHARE_PLACES),
            "prior": rounded_ratio(
                nullifzero("app_history"), "seller_history", SHARE_PLACES
            ),
        }
    )
    scored = normalise_weights(with_weight(shares, "case_share"), SELLER_DAY_KEYS)
    return scored.select(
        *SELLER_DAY_KEYS, "appkey", "case_share", "prior", "weight", "posterior"
    )


def _case_shares_with_priors(calls: DataFrame, days: RunDays) -> DataFrame:
    """Return unrounded case shares with each app's historical ``prior`` and next day with cases (``next_date``)."""
    historical_counts = count_distinct_orders(
        calls.filter(is_historical(days)), *SELLER_APP_KEYS
    )
    current_counts = count_distinct_orders(
        filter_current_calls(calls, days), *SELLER_DAY_KEYS, "appkey"
    )
    return (
        with_fraction(current_counts, SELLER_DAY_KEYS, "orders", "case_share")
        .join(
            with_fraction(historical_counts, ["seller_id"], "orders", "prior"),
            SELLER_APP_KEYS,
            "left",
        )
        .drop("orders")
        .fillna({"prior": DEFAULT_PRIOR})
        .withColumn(
            "next_date",
            lead("event_date").over(
                Window.partitionBy(*SELLER_APP_KEYS).orderBy("event_date")
            ),
        )
    )


def posterior_daily_chain(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Apply sequential Bayesian updates per seller and app, using each day's posterior as the next day's prior.

    Days are processed in order, all sellers at once. Case shares are partitioned by ``event_date`` and posteriors
    by ``next_date``, so each row is read, shuffled and written once regardless of the number of days.
    """
    case_shares = materialize(
        _case_shares_with_priors(read_valid_calls(spark, data_dir), days),
        partition_by="event_date",
    )
    daily_results = [case_shares.withColumn("posterior", col("prior")).limit(0)]
    for day in collect_distinct_days(case_shares, "event_date"):
        previous_posteriors = reduce(DataFrame.unionByName, daily_results).filter(
            col("next_date") == day
        )
        weights = (
            case_shares.filter(col("event_date") == day)
            .join(
                previous_posteriors.select(*SELLER_APP_KEYS, "posterior"),
                SELLER_APP_KEYS,
                "left",
            )
            .withColumn("prior", coalesce("posterior", "prior"))
            .withColumn("weight", col("case_share") * col("prior"))
        )
        posteriors = with_fraction(weights, ["seller_id"], "weight", "posterior").drop(
            "weight"
        )
        daily_results.append(materialize(posteriors, partition_by="next_date"))
    all_posteriors = reduce(DataFrame.unionByName, daily_results)
    return all_posteriors.select(
        *SELLER_DAY_KEYS, "appkey", "case_share", "prior", "posterior"
    )
