"""The daily prior and posterior tables.

These tables aggregate by seller *and nickname* but join totals on seller alone, so a seller with several nicknames
fans out to one row per combination. Downstream consumers rely on that grain; ``by_seller`` has one row per app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leaktrace.days import RunDays
from leaktrace.operators.shares import (
    SHARE_TYPE,
    WEIGHT_TYPE,
    with_group_share,
    normalise_weights,
    weight_by_prior,
)
from leaktrace.plans.blame.calls import (
    SELLER_APP_KEYS,
    SELLER_DAY_KEYS,
    filter_current_calls,
    is_historical,
    count_distinct_orders,
)
from leaktrace.settings import RUN_DAYS
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.schemas import LONG, STRING, build_schema
from leaktrace.sources.workspace import resolve_output_dir

NICK_KEYS = ["seller_nick"]
SELLER_NICK_APP_KEYS = ["seller_id", "seller_nick", "appkey"]

PRIOR_SCHEMA = build_schema(
    ("event_date", STRING, "business day on which the prior holds"),
    ("seller_id", LONG, "seller with case orders"),
    ("seller_nick", STRING, "name of the seller"),
    ("appkey", STRING, "app that read them"),
    (
        "app_prior_prob",
        STRING,
        "the app's share of the calls on the seller's past case orders",
    ),
    ("ds", STRING, "business day"),
)

POSTERIOR_SCHEMA = build_schema(
    ("event_date", STRING, "day on which the case orders were created"),
    ("seller_id", LONG, "seller with case orders"),
    ("seller_nick", STRING, "name of the seller"),
    ("appkey", STRING, "app that read them"),
    ("s_bayes_app_prob", STRING, "the app's case share times its prior"),
    ("s_bayes_prob", STRING, "sum of those products over the seller's apps"),
    ("app_poster_prob", STRING, "probability that the app leaked the orders"),
    ("ds", STRING, "business day"),
)


def prior_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the prior table, partitioned by business day."""
    return DayTable(spark, f"{out_dir}/seller_app_prior", PRIOR_SCHEMA)


def posterior_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the posterior table, partitioned by business day."""
    return DayTable(spark, f"{out_dir}/seller_app_posterior", POSTERIOR_SCHEMA)


def read_priors(table: DayTable, day: str) -> DataFrame:
    """Read one partition of the prior table, casting the probability to decimal."""
    return table.read_day(day).withColumn(
        "app_prior_prob", col("app_prior_prob").cast(SHARE_TYPE)
    )


def read_posteriors(table: DayTable, day: str) -> DataFrame:
    """Read one partition of the posterior table, casting the probabilities to decimal."""
    prob_columns = ("s_bayes_app_prob", "s_bayes_prob", "app_poster_prob")
    return table.read_day(day).withColumns(
        {name: col(name).cast(WEIGHT_TYPE) for name in prob_columns}
    )


def compute_historical_shares(calls: DataFrame, days: RunDays) -> DataFrame:
    """Compute historical ``orders`` per seller and app, the seller's ``total``, and their ratio as ``prior``."""
    counts = count_distinct_orders(
        calls.filter(is_historical(days)), *SELLER_NICK_APP_KEYS
    )
    return with_group_share(
        counts, ["seller_id"], "orders", "prior", split_by=NICK_KEYS
    )


def compute_case_shares(calls: DataFrame, days: RunDays) -> DataFrame:
    """Compute current ``orders`` per seller, day and app, the seller-day ``total``, and their ratio as ``case_share``."""
    counts = count_distinct_orders(
        filter_current_calls(calls, days), "event_date", *SELLER_NICK_APP_KEYS
    )
    return with_group_share(
        counts, SELLER_DAY_KEYS, "orders", "case_share", split_by=NICK_KEYS
    )


def seller_app_prior(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Write the business day's priors: each app's share of the calls on a seller's historical case orders."""
    priors = compute_historical_shares(read_feed(spark, data_dir, "case_calls"), days)
    output_df = priors.withColumns(
        {"event_date": lit(days.business), "app_prior_prob": col("prior")}
    )
    table = prior_table(spark, resolve_output_dir(spark, out_dir)).in_database(database)
    table.replace_day(output_df, days.business)
    return read_priors(table, days.business)


def score_with_stored_priors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    days: RunDays = RUN_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Write the business day's posteriors using the priors that :func:`seller_app_prior` wrote for that day."""
    calls = read_feed(spark, data_dir, "case_calls").filter(
        col("seller_id").isNotNull()
    )
    priors = read_priors(
        prior_table(spark, out_dir).in_database(database), days.business
    )
    priors = priors.withColumnRenamed("app_prior_prob", "prior")
    weights = weight_by_prior(
        compute_case_shares(calls, days), priors, SELLER_APP_KEYS, "case_share"
    )
    output_df = normalise_weights(
        weights, SELLER_DAY_KEYS, split_by=NICK_KEYS
    ).withColumnsRenamed(
        {
            "weight": "s_bayes_app_prob",
            "total": "s_bayes_prob",
            "posterior": "app_poster_prob",
        }
    )
    table = posterior_table(spark, out_dir).in_database(database)
    table.replace_day(output_df, days.business)
    return read_posteriors(table, days.business)


def seller_app_posterior(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Write the business day's priors, then the probability that each app leaked a seller's current case orders.

    The posterior is the app's share of the current cases times its prior, normalised per seller and day.
    The prior defaults to 1 for an app that is new to the seller.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    seller_app_prior(spark, data_dir, out_dir, days=days, database=database)
    return score_with_stored_priors(
        spark, data_dir, out_dir, days=days, database=database
    )


def seller_app_orders(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Count distinct historical case orders per seller, nickname and app (the numerator of the prior)."""
    return count_distinct_orders(
        read_feed(spark, data_dir, "case_calls").filter(is_historical(days)),
        *SELLER_NICK_APP_KEYS,
    )


def seller_call_totals(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Compute the denominator of the prior per seller and nickname. An order read by two apps counts twice."""
    counts = seller_app_orders(spark, data_dir, days=days)
    return counts.groupBy("seller_id", "seller_nick").agg(
        F.sum("orders").alias("total")
    )


def seller_case_shares(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Return each app's share of the calls on a seller's current case orders, per order creation day."""
    shares = compute_case_shares(read_feed(spark, data_dir, "case_calls"), days)
    return shares.select(
        "event_date", *SELLER_NICK_APP_KEYS, "orders", "total", "case_share"
    )


def seller_app_weights(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Return each app's case share, its prior, and their product (the unnormalised posterior)."""
    calls = read_feed(spark, data_dir, "case_calls")
    weights = weight_by_prior(
        compute_case_shares(calls, days),
        compute_historical_shares(calls, days),
        SELLER_APP_KEYS,
        "case_share",
    )
    return weights.select(
        col("event_date").alias("create_date"),
        *SELLER_NICK_APP_KEYS,
        col("case_share").alias("app_base_prob"),
        col("prior").alias("app_prior_prob"),
        col("weight").alias("s_bayes_app_prob"),
    )
