"""Daily export of device-city pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from leaktrace.days import parse_day
from leaktrace.functions.text import drop_last_character
from leaktrace.settings import LOCATION_DAY, LOCATION_PRODUCT
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.schemas import STRING, build_schema
from leaktrace.sources.text_export import from_lines, to_lines
from leaktrace.sources.workspace import resolve_output_dir

EXPORT_COLUMNS = ("cuid", "city")
EXPORT_SCHEMA = build_schema(
    ("value", STRING, "a device and a city, separated by a tab"),
    ("event_day", STRING, "batch day"),
)


def clean_location_reports(
    locations: DataFrame, product: str | None = None
) -> DataFrame:
    """Drop reports missing a device ID or city and strip the city suffix, optionally filtering by ``product``."""
    if product is not None:
        locations = locations.filter(col("event_product") == product)
    valid = locations.filter((col("cuid") != "") & (length("location_city") > 1))
    return valid.select(
        "cuid",
        drop_last_character("location_city").alias("city"),
        "event_day",
        "event_time",
    )


def get_device_city_pairs(locations: DataFrame, day: str, product: str) -> DataFrame:
    """Return the distinct device-city pairs for the given day and product."""
    parse_day(day)
    return (
        clean_location_reports(locations, product)
        .filter(col("event_day") == day)
        .select(*EXPORT_COLUMNS)
        .distinct()
    )


def export_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the export table. Each daily partition holds text files written in parallel by the executors."""
    return DayTable(
        spark, f"{out_dir}/device_city_export", EXPORT_SCHEMA, "event_day", "text"
    )


def device_city_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    location_day: str = LOCATION_DAY,
    product: str = LOCATION_PRODUCT,
    database: str | None = None,
) -> DataFrame:
    """Export one day's distinct device-city pairs as tab-separated text.

    A rerun overwrites that day's partition. Returns the pairs read back from the export.
    """
    pairs = get_device_city_pairs(
        read_feed(spark, data_dir, "device_locations"), location_day, product
    )
    table = export_table(spark, resolve_output_dir(spark, out_dir)).in_database(
        database
    )
    table.replace_day(to_lines(pairs), location_day)
    return from_lines(table.read_day(location_day), EXPORT_COLUMNS)
