"""Forecasting daily order counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expm1,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from leaktrace.days import expand_days
from leaktrace.functions.arrays import sorted_median
from leaktrace.functions.times import day_to_date
from leaktrace.plans.flow.pulls import daily_counts, read_series
from leaktrace.settings import SOURCE_TRAINING_CUTOFF
from leaktrace.sources.workspace import materialize

# Clip each day's deviation from its source IP's median to this bound (natural log scale) to limit the effect of spikes.
SPIKE_CLIP = 1.0


def _weekday() -> Column:
    return F.weekday(day_to_date("event_date"))


def _collect_histories(counts: DataFrame, min_days: int) -> DataFrame:
    """Collect the ``weekday`` and ``log`` of each count for source IPs with at least ``min_days`` of history.

    There is only one count per day, so the collected array stays small.
    """
    days = collect_list(
        struct(_weekday().alias("weekday"), log1p("order_cnt").alias("log"))
    )
    return (
        counts.groupBy("src_ip")
        .agg(days.alias("days"))
        .filter(size("days") >= min_days)
    )


def _estimate_weekday_effects(histories: DataFrame) -> list[float]:
    """Return each weekday's mean clipped deviation from the per-IP median log count, starting with Monday."""
    with_median = histories.withColumn("logs", sort_array("days.log")).withColumn(
        "median", sorted_median("logs")
    )
    deviation = greatest(
        least(col("log") - col("median"), lit(SPIKE_CLIP)), lit(-SPIKE_CLIP)
    )
    effects = [
        zeroifnull(avg(when(col("weekday") == weekday, deviation)))
        for weekday in range(7)
    ]
    return list(with_median.select("median", inline("days")).agg(*effects).first())


def source_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: str = SOURCE_TRAINING_CUTOFF,
    horizon_days: int = 7,
    min_days: int = 14,
) -> DataFrame:
    """Forecast daily orders per source IP after ``train_until``, as a baseline with weekly seasonality.

    Only IPs with at least ``min_days`` of history are included. A count is modelled as the IP's level times a
    weekday factor. The factors are pooled across IPs because each IP has few observations per weekday. The level
    is a median, so it is robust to spikes.
    """
    forecast_days = expand_days([train_until], 1, horizon_days)
    training_counts = daily_counts(
        read_series(spark, data_dir).filter(col("event_date") <= train_until)
    )
    histories = materialize(_collect_histories(training_counts, min_days))
    effects = lit(_estimate_weekday_effects(histories))
    deseasonalized = sort_array(
        transform("days", lambda day: day["log"] - get(effects, day["weekday"]))
    )
    levels = histories.withColumn("logs", deseasonalized).select(
        "src_ip", sorted_median("logs").alias("level")
    )
    forecast = expm1(col("level") + get(effects, _weekday()))
    daily_levels = levels.withColumn("event_date", explode(lit(forecast_days)))
    return daily_levels.select(
        "src_ip", "event_date", greatest(forecast, lit(0.0)).alias("forecast")
    )
