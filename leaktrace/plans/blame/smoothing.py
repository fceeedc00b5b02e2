"""Priors smoothed towards global app usage, as an alternative to the default of 1 for an unseen app."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, try_divide, zeroifnull

from leaktrace.days import RunDays, parse_day
from leaktrace.functions.times import earliest_day
from leaktrace.operators.joins import skew_join
from leaktrace.plans.blame.calls import SELLER_APP_KEYS, is_historical, read_valid_calls
from leaktrace.settings import PRIOR_TRAINING_CUTOFF, RUN_DAYS
from leaktrace.sources.workspace import materialize

# Candidate strengths, as pseudo-counts: global usage is weighted like this many of the seller's own calls.
SMOOTHING_STRENGTHS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)


def _with_marginals(counts: DataFrame, count_col: str) -> DataFrame:
    """Add the seller and app totals of ``count_col``, and the app's share of all calls as ``overall_use``."""
    total_calls = counts.agg(F.sum(count_col)).scalar()
    seller_totals = counts.groupBy("seller_id").agg(
        F.sum(count_col).alias("seller_calls")
    )
    app_totals = counts.groupBy("appkey").agg(F.sum(count_col).alias("app_calls"))
    global_share = zeroifnull(try_divide("app_calls", total_calls))
    return skew_join(
        skew_join(counts, seller_totals, ["seller_id"]), app_totals, ["appkey"]
    ).withColumn("overall_use", global_share)


def _smoothed_prior(count_col: str, strength: float) -> Column:
    return (col(count_col) + strength * col("overall_use")) / (
        col("seller_calls") + strength
    )


def _select_best_strength(counts: DataFrame, strengths: Sequence[float]) -> float:
    """Return the strength that maximises the held-out log-likelihood, choosing the smallest on ties."""
    held_out = col("history") - col("training")
    validation_df = _with_marginals(counts, "training").filter(
        (held_out > 0) & (col("app_calls") > 0)
    )
    log_likelihoods = (
        zeroifnull(F.sum(held_out * log(_smoothed_prior("training", s))))
        for s in strengths
    )
    scores = validation_df.agg(*log_likelihoods).first()
    return min(
        s
        for s, score in zip(strengths, scores, strict=True)
        if math.isclose(score, max(scores), rel_tol=1e-12)
    )


def prior_smoothing_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: str = PRIOR_TRAINING_CUTOFF,
    strengths: Sequence[float] = SMOOTHING_STRENGTHS,
    days: RunDays = RUN_DAYS,
) -> DataFrame:
    """Smooth each seller's prior towards global app usage, with a strength ``alpha`` fitted on historical calls.

    Calls first seen up to ``train_until`` form the training set and the rest of the history is held out. All
    strengths are scored in one pass, and the best is applied to the full history for every observed seller-app pair.
    """
    parse_day(train_until)
    counts = materialize(
        read_valid_calls(spark, data_dir)
        .groupBy(*SELLER_APP_KEYS, "order_id")
        .agg(earliest_day("ds").alias("ds"))
        .groupBy(*SELLER_APP_KEYS)
        .agg(
            count_if(is_historical(days)).alias("history"),
            count_if(is_historical(days) & (col("ds") <= train_until)).alias(
                "training"
            ),
        )
    )
    alpha = float(_select_best_strength(counts, strengths))
    smoothed = _smoothed_prior("history", alpha).alias("smoothed_prior")
    return _with_marginals(counts, "history").select(
        *SELLER_APP_KEYS, lit(alpha).alias("alpha"), smoothed
    )
