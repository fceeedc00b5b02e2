"""Significance testing to distinguish sellers with leaks from those with isolated cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
    zeroifnull,
)

from leaktrace.functions import all_not_null, evaluate_once
from leaktrace.functions.binomial import binomial_tail
from leaktrace.operators.joins import skew_join, with_membership
from leaktrace.operators.ordering import with_running_min, with_running_sums
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize, materialize_with_metric

# Probabilities below this threshold are set to 0, so they rank as ties.
NEGLIGIBLE_PROBABILITY = 1e-200

OUTCOME_COLUMNS = ["orders", "case_orders"]


def compute_q_values(test_results: DataFrame, num_tests: int) -> DataFrame:
    """Compute the Benjamini-Hochberg ``q_value`` per ``p_value``; each input row represents ``count`` tests."""
    p_value_counts = test_results.groupBy("p_value").agg(F.sum("count").alias("count"))
    ranked = with_running_sums(
        p_value_counts, [], [col("p_value")], at_most=col("count")
    )
    adjusted_p_value = col("p_value") * num_tests / col("at_most")
    return with_running_min(
        ranked, [], [desc("p_value")], q_value=adjusted_p_value
    ).select("p_value", "q_value")


def seller_leak_screening(
    spark: SparkSession, data_dir: str, *, false_discoveries: float = 0.05
) -> DataFrame:
    """Flag sellers with a significantly elevated case rate.

    The posterior attributes even an isolated case to some app. This job compares each seller's case rate with the
    overall rate using an exact binomial test, and controls the false discovery rate (FDR) at ``false_discoveries``.
    """
    events = read_feed(spark, data_dir, "order_events")
    calls = read_feed(spark, data_dir, "case_calls")
    orders = (
        events.filter(all_not_null("owner_id", "order_id"))
        .select("owner_id", "order_id")
        .distinct()
    )
    seller_counts, (num_tests, base_rate) = materialize_with_metric(
        with_membership(orders, calls, ["order_id"], "is_case")
        .groupBy(col("owner_id").alias("seller_id"))
        .agg(count("*").alias("orders"), count_if("is_case").alias("case_orders")),
        struct(count("*"), zeroifnull(F.sum("case_orders") / F.sum("orders"))),
    )
    tail_probability = evaluate_once(
        binomial_tail(col("case_orders"), col("orders"), lit(base_rate))
    )
    p_value = when(col("chance") >= NEGLIGIBLE_PROBABILITY, col("chance")).otherwise(
        0.0
    )
    outcomes = (
        seller_counts.groupBy(*OUTCOME_COLUMNS)
        .count()
        .withColumn("chance", tail_probability)
    )
    outcomes = materialize(outcomes.withColumn("p_value", p_value))
    return skew_join(
        seller_counts,
        skew_join(outcomes, compute_q_values(outcomes, num_tests), ["p_value"]),
        OUTCOME_COLUMNS,
    ).select(
        "seller_id",
        *OUTCOME_COLUMNS,
        (col("orders") * base_rate).alias("expected_cases"),
        "p_value",
        "q_value",
        (col("q_value") <= false_discoveries).alias("flagged"),
    )
