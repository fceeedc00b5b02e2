"""Streaming ingestion jobs that write each record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from leaktrace.functions.times import format_day
from leaktrace.plans.location.export import EXPORT_COLUMNS, clean_location_reports
from leaktrace.session import run_concurrently
from leaktrace.settings import LOCATION_PRODUCT
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import feed_path, stream_feed
from leaktrace.sources.schemas import ORDER_EVENTS, STRING, build_schema
from leaktrace.sources.workspace import resolve_output_dir
from leaktrace.streaming.runner import AVAILABLE_NOW, Pace, run_stream

STATUS_LANDED = "landed"
QUARANTINE_SCHEMA = StructType(
    [*ORDER_EVENTS, *build_schema(("status", STRING, "why the record is unusable"))]
)
PAIRS_SCHEMA = build_schema(
    ("event_day", STRING, "batch day"),
    ("cuid", STRING, "device id"),
    ("city", STRING, "city in which the device was seen"),
)


def landed_events_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the table of valid events. Daily jobs read it by using ``<out_dir>/landed`` as their ``data_dir``."""
    return DayTable(spark, feed_path(f"{out_dir}/landed", "order_events"), ORDER_EVENTS)


def quarantined_events_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the table of invalid events, with the rejection reason in ``status``."""
    return DayTable(spark, f"{out_dir}/event_quarantine", QUARANTINE_SCHEMA)


def stream_event_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest order events, deduplicating redeliveries and quarantining invalid records.

    A redelivered record keeps its batch day, so only that partition is checked for duplicates. Returns counts
    of the stored records per day and status.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    landed = landed_events_table(spark, out_dir)
    quarantine = quarantined_events_table(spark, out_dir)
    status = (
        when(col("dst_addr").isNull() | (col("dst_addr") == ""), "no_address")
        .when(col("event_type").isNull() | col("dest_type").isNull(), "no_type")
        .otherwise(STATUS_LANDED)
    )

    def write_batch(batch: DataFrame) -> None:
        valid_events = batch.filter(col("status") == STATUS_LANDED).dropDuplicates(
            ["event_id", "ds"]
        )
        invalid_events = batch.filter(col("status") != STATUS_LANDED).dropDuplicates(
            ["event_id", "ds"]
        )
        run_concurrently(
            spark,
            [
                lambda: landed.append_new(valid_events, ["event_id"]),
                lambda: quarantine.append_new(invalid_events, ["event_id"]),
            ],
        )

    events = stream_feed(spark, data_dir, "order_events", pace.files_per_batch)
    run_stream(
        events.withColumn("status", status), out_dir, "event_landing", write_batch, pace
    )

    stored_events = (
        landed.read()
        .withColumn("status", lit(STATUS_LANDED))
        .unionByName(quarantine.read())
    )
    return stored_events.groupBy("ds", "status").agg(
        count("*").alias("events"),
        count_if(format_day("event_time") < col("ds")).alias("late_events"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
    )


def stream_device_city_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    product: str = LOCATION_PRODUCT,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each day's distinct device-city pairs as they arrive. Returns all stored pairs."""
    out_dir = resolve_output_dir(spark, out_dir)
    pairs = DayTable(spark, f"{out_dir}/device_city_pairs", PAIRS_SCHEMA, "event_day")
    location_reports = clean_location_reports(
        stream_feed(spark, data_dir, "device_locations", pace.files_per_batch), product
    )

    def append_new_pairs(batch: DataFrame) -> None:
        pairs.append_new(batch.distinct(), EXPORT_COLUMNS)

    run_stream(
        location_reports.select(*PAIRS_SCHEMA.names),
        out_dir,
        "device_city_pairs",
        append_new_pairs,
        pace,
        product=product,
    )
    return pairs.read()
