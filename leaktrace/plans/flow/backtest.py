"""Backtest the report thresholds against analyst verdicts."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from leaktrace.operators.baselines import expand_key_days
from leaktrace.operators.joins import semi_join
from leaktrace.operators.ordering import with_running_sums
from leaktrace.plans.flow.new_sellers import count_daily_new_owners
from leaktrace.plans.flow.pulls import (
    MONITOR_MEASURES,
    SOURCE_DAY_KEYS,
    SOURCE_SELLER_KEYS,
    read_pulls,
)
from leaktrace.settings import FLOW_THRESHOLDS, WEB_CHANNEL, Channel, FlowThresholds
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize_with_metric

RULES = [*MONITOR_MEASURES, "new_owners"]


def build_source_labels(verdicts: DataFrame) -> DataFrame:
    """Return one label per IP and day with a non-null verdict: ``abusive`` if any analyst flagged it."""
    non_null_verdicts = verdicts.filter(col("abusive").isNotNull())
    return non_null_verdicts.groupBy(*SOURCE_DAY_KEYS).agg(
        F.max("abusive").alias("abusive")
    )


def _read_labeled_metrics(
    spark: SparkSession, data_dir: str, channel: Channel
) -> DataFrame:
    """Join each label to the metric for each of the ``RULES``. Metrics missing from the feeds are null."""
    labels = build_source_labels(read_feed(spark, data_dir, "source_verdicts"))
    daily_pairs = (
        read_pulls(spark, data_dir, channel)
        .select(*SOURCE_SELLER_KEYS, "ds")
        .distinct()
    )
    new_owners = count_daily_new_owners(
        semi_join(daily_pairs, expand_key_days(labels, ["src_ip"], "ds", -1, 0))
    )
    max_exprs = [F.max(column).alias(rule) for rule, column in MONITOR_MEASURES.items()]
    metrics = (
        read_feed(spark, data_dir, "source_day_monitor")
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(*max_exprs)
    )
    labeled = labels.join(metrics, SOURCE_DAY_KEYS, "left").join(
        new_owners, SOURCE_DAY_KEYS, "left"
    )
    return labeled.withColumnRenamed("new_owner_cnt", "new_owners").select(
        "abusive", *RULES
    )


def _confusion_counts(rule: str, predicted: Column) -> Column:
    abusive = col("abusive")
    return struct(
        lit(rule).alias("rule_name"),
        count_if(predicted & abusive).alias("true_pos"),
        count_if(predicted & ~abusive).alias("false_pos"),
        count_if(~predicted & abusive).alias("false_neg"),
        count_if(~predicted & ~abusive).alias("true_neg"),
    )


def _with_precision_recall(counts: DataFrame, actual_pos: Column) -> DataFrame:
    tp = col("true_pos")
    return counts.withColumns(
        {
            "precision_rate": try_divide(tp, tp + col("false_pos")),
            "recall_rate": try_divide(tp, actual_pos),
        }
    )


def flow_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Compute precision and recall against analyst verdicts for each report rule and for all rules combined."""
    predictions = {
        rule: (col(rule) >= threshold).eqNullSafe(True)
        for rule, threshold in asdict(levels).items()
    }
    predictions["any"] = greatest(*predictions.values())
    counts_expr = array(
        *(_confusion_counts(rule, pred) for rule, pred in predictions.items())
    ).alias("tallies")
    counts = (
        _read_labeled_metrics(spark, data_dir, channel)
        .agg(counts_expr)
        .select(inline("tallies"))
    )
    return _with_precision_recall(counts, col("true_pos") + col("false_neg"))


def flow_level_sweep(
    spark: SparkSession, data_dir: str, *, channel: Channel = WEB_CHANNEL
) -> DataFrame:
    """Compute each report rule's precision-recall curve for threshold tuning.

    The candidate thresholds are the counts observed on labeled days, since predictions change only at those values.
    """
    labeled, actual_pos = materialize_with_metric(
        _read_labeled_metrics(spark, data_dir, channel), count_if("abusive")
    )
    label_counts = (
        labeled.unpivot("abusive", RULES, "rule_name", "level")
        .filter(col("level") > 0)
        .groupBy("rule_name", "level")
        .agg(
            count_if("abusive").alias("abusive"),
            count_if(~col("abusive")).alias("harmless"),
        )
    )
    cumulative_counts = with_running_sums(
        label_counts,
        ["rule_name"],
        [desc("level")],
        true_pos=col("abusive"),
        false_pos=col("harmless"),
    )
    return _with_precision_recall(
        cumulative_counts.drop("abusive", "harmless"), lit(actual_pos)
    )
