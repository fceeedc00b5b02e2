"""Ranking of a seller's apps by leak probability, using a model trained on closed investigations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from leaktrace.days import parse_day
from leaktrace.functions.times import (
    day_to_date,
    day_to_int,
    earliest_day,
    latest_day,
    seconds_between,
)
from leaktrace.operators.joins import skew_join, with_membership
from leaktrace.operators.learning import LogisticModel
from leaktrace.operators.ordering import with_running_sums
from leaktrace.operators.shares import with_fraction
from leaktrace.plans.blame.calls import SELLER_APP_KEYS, read_valid_calls
from leaktrace.settings import INTERNAL_APP, NIGHT_END_HOUR, VERDICT_TRAINING_CUTOFF
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize, resolve_output_dir

# Additive smoothing for an app's (guilty, cleared) counts, matching a base rate of one guilty app in four.
VERDICT_PSEUDOCOUNTS = (1, 3)

# Clip log-odds to this magnitude to avoid underflow and overflow when exponentiating.
MAX_LOG_ODDS = 50.0


def aggregate_candidate_stats(calls: DataFrame) -> DataFrame:
    """Aggregate case-order call statistics per seller and app, and join the seller-level aggregates."""
    delay = seconds_between("gmt_create", "call_time")
    deduped = calls.groupBy(
        *SELLER_APP_KEYS, "order_id", "gmt_create", "call_time"
    ).agg(F.min(day_to_int("ds")).alias("ds"))
    app_stats = deduped.groupBy(*SELLER_APP_KEYS).agg(
        count("*").alias("calls"),
        count_distinct("order_id").alias("orders"),
        count_if(hour("call_time") < NIGHT_END_HOUR).alias("night_calls"),
        avg(when(delay >= 0, log1p(delay))).alias("log_delay"),
        day_to_date(earliest_day("ds")).alias("first_date"),
        day_to_date(latest_day("ds")).alias("last_date"),
    )
    app_stats = materialize(app_stats)
    seller_stats = app_stats.groupBy("seller_id").agg(
        count("*").alias("seller_apps"),
        avg("orders").alias("usual_orders"),
        avg("log_delay").alias("usual_delay"),
        F.min("first_date").alias("seller_first_date"),
        F.max("last_date").alias("seller_last_date"),
    )
    order_counts = calls.groupBy("seller_id").agg(
        count_distinct("order_id").alias("seller_orders")
    )
    return skew_join(
        app_stats, seller_stats.join(order_counts, "seller_id"), ["seller_id"]
    )


def with_verdicts(candidates: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the ``leaked`` label and seller flags ``closed`` (has a verdict) and ``solved`` (it names a candidate)."""
    verdict_apps = with_membership(
        verdicts.select(*SELLER_APP_KEYS).distinct(),
        candidates,
        SELLER_APP_KEYS,
        "is_candidate",
    )
    sellers = verdict_apps.groupBy("seller_id").agg(
        lit(True).alias("closed"), F.max("is_candidate").alias("solved")
    )
    labelled = with_membership(candidates, verdicts, SELLER_APP_KEYS, "leaked")
    return skew_join(labelled, sellers, ["seller_id"], "left").fillna(
        False, ["closed", "solved"]
    )


def with_app_verdict_history(candidates: DataFrame) -> DataFrame:
    """Add each app's seller count and its ``guilty`` and ``cleared`` counts across *other* sellers.

    The seller's own verdict is excluded (leave-one-out) to prevent target leakage.
    """
    outcomes = {"guilty": col("leaked"), "cleared": col("solved") & ~col("leaked")}
    count_exprs = [count_if(outcome).alias(name) for name, outcome in outcomes.items()]
    app_history = candidates.groupBy("appkey").agg(
        count("*").alias("app_sellers"), *count_exprs
    )
    leave_one_out_counts = {
        name: col(name) - outcome.cast("int") for name, outcome in outcomes.items()
    }
    return skew_join(candidates, app_history, ["appkey"]).withColumns(
        leave_one_out_counts
    )


def _features(internal_app: str) -> dict[str, Column]:
    orders = col("orders")
    calls = col("calls")
    seller_orders = col("seller_orders")
    guilty_prior, cleared_prior = VERDICT_PSEUDOCOUNTS
    delay = zeroifnull(coalesce("log_delay", "usual_delay"))
    extra_delay = delay - zeroifnull("usual_delay")
    return {
        "coverage": orders / (seller_orders + 1),
        "extra_coverage": (orders - col("usual_orders")) / (seller_orders + 1),
        "repeat_calls": log((calls + 1) / (orders + 1)),
        "delay": delay,
        "extra_delay": extra_delay * calls / (calls + 1),
        "night_share": col("night_calls") / (calls + 1),
        "late_start": log1p(zeroifnull(datediff("first_date", "seller_first_date"))),
        "early_stop": log1p(zeroifnull(datediff("seller_last_date", "last_date"))),
        "rivals": log("seller_apps"),
        "popularity": log("app_sellers"),
        "record": log(
            (col("guilty") + guilty_prior) / (col("cleared") + cleared_prior)
        ),
        "internal": (col("appkey") == internal_app).cast("double"),
    }


def leak_model(spark: SparkSession, out_dir: str) -> LogisticModel:
    """Return the saved logistic model that predicts whether an app leaked a seller's orders."""
    return LogisticModel(spark, f"{out_dir}/leak_model")


def leak_app_ranker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = VERDICT_TRAINING_CUTOFF,
    refit: bool = True,
    internal_app: str = INTERNAL_APP,
) -> DataFrame:
    """Train on investigations closed up to ``train_until`` and rank the apps of sellers with open cases.

    Features include an app's coverage of the seller's case orders, call frequency, call delay and verdict history
    with other sellers. Scoring always uses the saved model, which comes from an earlier run if ``refit`` is false.
    Probabilities sum to 1 per seller.
    """
    parse_day(train_until)
    model = leak_model(spark, resolve_output_dir(spark, out_dir))
    verdicts = read_feed(spark, data_dir, "case_verdicts").filter(
        col("closed_ds") <= train_until
    )
    labelled = materialize(
        with_verdicts(
            aggregate_candidate_stats(read_valid_calls(spark, data_dir)), verdicts
        )
    )
    features = _features(internal_app)
    candidates = with_app_verdict_history(labelled).withColumns(features)
    if refit:
        model.fit(materialize(candidates.filter("solved")), list(features), "leaked")

    odds = exp(greatest(least(model.log_odds(), lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS)))
    scored = materialize(
        candidates.filter(~col("closed")).select(*SELLER_APP_KEYS, odds.alias("odds"))
    )
    normalized = with_fraction(scored, ["seller_id"], "odds", "probability")
    ranked = with_running_sums(
        normalized, ["seller_id"], [desc("probability"), asc("appkey")], place=lit(1)
    )
    return ranked.select(
        *SELLER_APP_KEYS, "probability", col("place").cast("int").alias("suspect_rank")
    )
