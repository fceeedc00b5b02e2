"""Device distribution by city and movement between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from leaktrace.functions.ratios import rounded_ratio
from leaktrace.functions.times import day_to_int, format_day, time_bucket
from leaktrace.operators.novelty import daily_presence
from leaktrace.operators.ordering import top_label, with_previous
from leaktrace.operators.shares import SHARE_PLACES, with_group_share
from leaktrace.plans.location.export import clean_location_reports
from leaktrace.settings import LOCATION_PRODUCT
from leaktrace.sources.feeds import read_feed

# Many devices share one default ID, so each device's reports are sorted in hourly buckets to limit skew.
TIME_BUCKET_SECONDS = 3600


def city_device_distribution(
    spark: SparkSession, data_dir: str, *, product: str = LOCATION_PRODUCT
) -> DataFrame:
    """Count devices per day and city, with the city's share and the number not seen there the previous day."""
    reports = clean_location_reports(
        read_feed(spark, data_dir, "device_locations"), product
    )
    city_counts = (
        daily_presence(reports, ["city", "cuid"], "event_day")
        .filter("now")
        .groupBy("date", "city")
        .agg(count("*").alias("devices"), count_if("is_new").alias("new_devices"))
    )
    city_shares = with_group_share(city_counts, ["date"], "devices", "device_share")
    return city_shares.select(
        format_day("date").alias("event_day"),
        "city",
        "devices",
        "device_share",
        "new_devices",
    )


def device_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's home city: the city where it was seen on the most days, with ties broken by recency."""
    reports = clean_location_reports(read_feed(spark, data_dir, "device_locations"))
    days_per_city = (
        reports.select("cuid", "city", day_to_int("event_day").alias("day"))
        .distinct()
        .groupBy("cuid", "city")
        .agg(count("*").alias("days"), F.max("day").alias("last_day"))
    )
    return days_per_city.groupBy("cuid").agg(
        top_label("city", "days", "last_day").alias("home_city"),
        F.max("days").alias("home_days"),
        count("*").alias("cities"),
        rounded_ratio(F.max("days"), F.sum("days"), SHARE_PLACES).alias("home_share"),
    )


def detect_city_changes(reports: DataFrame) -> DataFrame:
    """Return reports whose city differs from the device's previous city, which is added as ``from_city``."""
    history = (
        reports.filter(col("event_time").isNotNull())
        .select("cuid", "event_time", "city")
        .distinct()
    )
    hour_bucket = time_bucket("event_time", TIME_BUCKET_SECONDS)
    transitions = with_previous(
        history, ["cuid"], ["event_time", "city"], hour_bucket, "city", "from_city"
    )
    return transitions.filter(col("from_city") != col("city"))


def city_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves and distinct devices per day, origin city and destination city."""
    moves = detect_city_changes(
        clean_location_reports(read_feed(spark, data_dir, "device_locations"))
    )
    group_keys = [
        format_day("event_time").alias("move_date"),
        "from_city",
        col("city").alias("to_city"),
    ]
    return moves.groupBy(*group_keys).agg(
        count("*").alias("moves"), count_distinct("cuid").alias("devices")
    )
