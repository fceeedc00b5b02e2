"""Jobs that identify apps to investigate from seller posteriors and backtest the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, zeroifnull

from leaktrace.days import RunDays
from leaktrace.operators.joins import skew_join, semi_join, with_membership, with_totals
from leaktrace.operators.novelty import period_presence
from leaktrace.operators.ordering import top_label, with_rank
from leaktrace.operators.shares import WEIGHT_TYPE, normalise_weights
from leaktrace.plans.apps.alert import get_alerted_apps, read_snapshot
from leaktrace.plans.blame.by_seller import (
    compute_case_weights,
    posterior_by_seller_id,
    compute_seller_priors,
)
from leaktrace.plans.blame.calls import (
    SELLER_APP_KEYS,
    SELLER_DAY_KEYS,
    filter_current_calls,
    is_current,
    is_historical,
    count_distinct_orders,
    read_valid_calls,
)
from leaktrace.settings import APP_THRESHOLDS, INTERNAL_APP, RUN_DAYS, AppThresholds
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize


def app_suspicion_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    internal_app: str = INTERNAL_APP,
) -> DataFrame:
    """Rank external apps by the sum of their posteriors across sellers; ties share a rank."""
    posteriors = posterior_by_seller_id(spark, data_dir, days=days).filter(
        col("posterior").isNotNull() & (col("appkey") != internal_app)
    )
    app_stats = (
        posteriors.groupBy("appkey", "seller_id", "new_app")
        .agg(
            count("*").alias("days"),
            count_if(col("suspect_rank") == 1).alias("top_days"),
            F.sum("posterior").alias("blame"),
        )
        .groupBy("appkey")
        .agg(
            count("*").alias("sellers"),
            F.sum("days").alias("seller_days"),
            F.sum("top_days").alias("top_days"),
            count_if("new_app").alias("new_app_sellers"),
            F.sum("blame").cast(WEIGHT_TYPE).alias("posterior_sum"),
        )
    )
    return with_rank(materialize(app_stats), [], "posterior_sum", "app_rank")


def alerted_app_sellers(
    spark: SparkSession,
    data_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    levels: AppThresholds = APP_THRESHOLDS,
    internal_app: str = INTERNAL_APP,
) -> DataFrame:
    """Summarise each alerted app's posteriors for every seller whose current case orders it read."""
    alerted_apps = get_alerted_apps(
        read_snapshot(spark, data_dir, days.business), days, levels, internal_app
    )
    posteriors = skew_join(
        posterior_by_seller_id(spark, data_dir, days=days),
        alerted_apps,
        ["appkey"],
        "left_semi",
    )
    return posteriors.groupBy("appkey", "seller_id").agg(
        count("*").alias("case_days"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.max("posterior").alias("max_posterior"),
        count_if((col("suspect_rank") == 1) & col("posterior").isNotNull()).alias(
            "top_days"
        ),
    )


def new_app_spread(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Detect apps that appear in sellers' current cases but not in their history.

    An app's current sellers are classified as *known* (history with this app), *switched* (history with other
    apps only) or *first case* (no history).
    """
    calls = read_valid_calls(spark, data_dir)
    pairs = materialize(
        period_presence(calls, SELLER_APP_KEYS, is_current(days), is_historical(days))
    )
    pairs = with_totals(pairs, ["seller_id"], has_history=F.max("before"))
    is_active = col("now")
    is_known = col("before")
    has_history = col("has_history")
    has_switched = is_active & has_history & ~is_known
    app_stats = pairs.groupBy("appkey").agg(
        count_if(is_active & is_known).alias("known_sellers"),
        count_if(has_switched).alias("switched_sellers"),
        count_if(is_active & ~has_history).alias("first_case_sellers"),
        (~F.max(is_known)).alias("app_is_new"),
        F.max(is_active).alias("is_current"),
    )
    switched_orders = count_distinct_orders(
        semi_join(
            calls.filter(is_current(days)),
            pairs.filter(has_switched).select(*SELLER_APP_KEYS),
        ),
        "appkey",
    )
    seller_count_columns = ["known_sellers", "switched_sellers", "first_case_sellers"]
    current_apps = app_stats.filter("is_current").join(
        switched_orders, "appkey", "left"
    )
    return current_apps.select(
        "appkey",
        *seller_count_columns,
        zeroifnull("orders").alias("switched_orders"),
        "app_is_new",
    )


def posterior_backtest(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Compute the posterior's top-1 hit rate against investigator verdicts, with case share and prior as baselines."""
    verdicts = read_feed(spark, data_dir, "case_verdicts").filter(
        col("appkey").isNotNull()
    )
    score_exprs = {
        "posterior": F.sum(zeroifnull("posterior")),
        "case_share": F.sum("case_share"),
        "prior": F.max("prior"),
    }
    calls = read_valid_calls(spark, data_dir)
    weights = compute_case_weights(
        filter_current_calls(calls, days), compute_seller_priors(calls, days)
    )
    app_scores = (
        normalise_weights(weights, SELLER_DAY_KEYS)
        .groupBy(*SELLER_APP_KEYS)
        .agg(*(score.alias(method) for method, score in score_exprs.items()))
    )
    candidate = struct("appkey", "leaked")
    seller_hits = (
        with_membership(app_scores, verdicts, SELLER_APP_KEYS, "leaked")
        .groupBy("seller_id")
        .agg(
            *(
                top_label(candidate, method)["leaked"].alias(method)
                for method in score_exprs
            )
        )
        .join(verdicts.select("seller_id").distinct(), "seller_id")
    )
    hit_counts = seller_hits.agg(
        count("*").alias("sellers"),
        *(count_if(method).alias(method) for method in score_exprs),
    )
    return hit_counts.unpivot("sellers", list(score_exprs), "method", "hits").select(
        "method", "sellers", "hits", try_divide("hits", "sellers").alias("hit_rate")
    )
