"""Supervised and unsupervised scraping scores per source IP and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaktrace.days import shift_day
from leaktrace.operators.baselines import expand_key_days
from leaktrace.operators.joins import semi_join
from leaktrace.operators.learning import LogisticModel, CovarianceStats
from leaktrace.plans.flow.backtest import build_source_labels
from leaktrace.plans.flow.pulls import SOURCE_DAY_KEYS, read_pulls
from leaktrace.plans.models.behaviour import (
    LOOKBACK_DAYS,
    aggregate_daily_behaviour,
    daily_features,
)
from leaktrace.settings import SOURCE_TRAINING_CUTOFF, WEB_CHANNEL, Channel
from leaktrace.sources.feeds import days_between, read_feed
from leaktrace.sources.workspace import materialize, resolve_output_dir

# Noise floor for log and share features: differences this small are insignificant, even if other rows have no variance.
FEATURE_NOISE = 0.1


def abuse_model(spark: SparkSession, out_dir: str) -> LogisticModel:
    """Return the persisted model that predicts whether a source IP was scraping on a given day."""
    return LogisticModel(spark, f"{out_dir}/abuse_model")


def abusive_source_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = SOURCE_TRAINING_CUTOFF,
    refit: bool = True,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Train on analyst verdicts up to ``train_until`` and predict the scraping probability of each later source-day.

    Scoring always uses the persisted model; if ``refit`` is false, the model from an earlier run is reused.
    A score never uses data from after the day being scored.
    """
    first_scored_day = shift_day(train_until, 1)
    labels = build_source_labels(
        read_feed(spark, data_dir, "source_verdicts").filter(col("ds") <= train_until)
    )

    def filter_days(df: DataFrame, lookback_days: int) -> DataFrame:
        """Keep the rows for the scoring and training days, plus the ``lookback_days`` days before each."""
        is_recent = days_between("ds", first_scored_day, None, lookback_days)
        if not refit:
            return df.filter(is_recent)
        training_keys = expand_key_days(labels, ["src_ip"], "ds", -lookback_days, 0)
        return df.filter(is_recent).unionByName(
            semi_join(df.filter(~is_recent), training_keys)
        )

    pulls = read_pulls(spark, data_dir, channel)
    monitor = read_feed(spark, data_dir, "source_day_monitor")
    behaviour = aggregate_daily_behaviour(
        filter_days(pulls, 0),
        filter_days(pulls, LOOKBACK_DAYS),
        filter_days(monitor, 0),
    )
    source_days = materialize(behaviour.filter("pulled")).withColumns(daily_features())
    model = abuse_model(spark, resolve_output_dir(spark, out_dir))
    if refit:
        model.fit(
            materialize(source_days.join(labels, SOURCE_DAY_KEYS)),
            list(daily_features()),
            "abusive",
        )
    return source_days.filter(col("ds") >= first_scored_day).select(
        *SOURCE_DAY_KEYS, model.probability().alias("score")
    )


def source_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    outlier_threshold: float = 2.0,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Compute an unsupervised anomaly score for each source-day from its volume, sellers, pages and hours.

    The score is the Mahalanobis distance from baseline behaviour, scaled so that a typical day scores about 1.
    It also detects unusual combinations of normal values, such as many sellers through one account within an hour.
    The baseline is estimated twice, the second time excluding days that score above ``outlier_threshold``, so
    that scrapers do not mask each other. ``main_factor`` is the feature with the largest contribution.
    """
    features = list(daily_features())
    pulls = read_pulls(spark, data_dir, channel)
    monitor = read_feed(spark, data_dir, "source_day_monitor")
    source_days = materialize(
        aggregate_daily_behaviour(pulls, pulls, monitor).withColumns(daily_features())
    )

    def score_against(baseline: DataFrame) -> DataFrame:
        distances = CovarianceStats.of(baseline, features).with_distance(
            source_days, FEATURE_NOISE
        )
        return distances.withColumn("score", col("distance") / math.sqrt(len(features)))

    scored = score_against(
        score_against(source_days).filter(col("score") <= outlier_threshold)
    )
    return scored.select(
        *SOURCE_DAY_KEYS,
        "score",
        "main_factor",
        "orders",
        "sellers",
        "pages",
        "hours",
        "metered_orders",
    )
