"""Chain-ladder estimation of final case counts from reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, product, to_date, when

from leaktrace.days import RunDays, parse_day
from leaktrace.functions import all_not_null
from leaktrace.functions.times import day_to_date, format_day
from leaktrace.operators.joins import skew_join
from leaktrace.settings import RUN_DAYS
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize


def estimate_completeness_by_age(case_counts: DataFrame) -> DataFrame:
    """Estimate the fraction of a day's cases reported by each age, from the ``count`` per ``age_days`` and ``lag``.

    Each development factor compares cases reported at lag ``k + 1`` with those reported by lag ``k`` and older than
    ``k`` days. A case is in the latter group while ``lag <= k < age_days``, so the group's size is computed as a
    running sum, with one row per day of age.
    """
    deltas = case_counts.selectExpr(
        "stack(3, lag, count, 0L, age_days, -count, 0L, lag - 1, 0L, count) AS (k, joining, next)"
    )
    daily_deltas = deltas.groupBy("k").agg(
        F.sum("joining").alias("joining"), F.sum("next").alias("next")
    )
    reported_count = col("known")
    inverse_factor = when(
        reported_count > 0, reported_count / (reported_count + col("next"))
    ).otherwise(1.0)
    return daily_deltas.withColumn(
        "known", F.sum("joining").over(Window.orderBy("k"))
    ).select(
        col("k").alias("age_days"),
        product(inverse_factor).over(Window.orderBy(desc("k"))).alias("completeness"),
    )


def case_count_nowcast(
    spark: SparkSession, data_dir: str, *, days: RunDays = RUN_DAYS
) -> DataFrame:
    """Estimate each app's final case order count for recent days whose data is still incomplete.

    Cases can arrive weeks after the order is created, so the latest days are always undercounted. Calls with a
    batch day before their order's creation date are ignored.
    """
    calls = read_feed(spark, data_dir, "case_calls").filter(
        all_not_null("appkey", "order_id", "gmt_create")
    )
    case_counts = materialize(
        calls.filter(col("ds") <= days.business)
        .withColumn("created", to_date("gmt_create"))
        .withColumn("lag", datediff(day_to_date("ds"), "created"))
        .filter(col("lag") >= 0)
        .groupBy("appkey", "created", "order_id")
        .agg(F.min("lag").alias("lag"))
        .groupBy("appkey", "created", "lag")
        .count()
        .withColumn("age_days", datediff(lit(parse_day(days.business)), "created"))
    )
    by_app_day = case_counts.groupBy(
        "appkey", format_day("created").alias("event_date"), "age_days"
    )
    estimates = skew_join(
        by_app_day.agg(F.sum("count").alias("reported_orders")),
        estimate_completeness_by_age(case_counts),
        ["age_days"],
    )
    return estimates.withColumn(
        "expected_orders", col("reported_orders") / col("completeness")
    )
