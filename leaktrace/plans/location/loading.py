"""Ingestion of raw text files into the location log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, size, split, when
from pyspark.sql.types import StructType

from leaktrace.functions import evaluate_once
from leaktrace.functions.times import is_valid_day, parse_timestamp_strict
from leaktrace.sources.day_table import (
    DayTable,
    empty_dataframe,
    isolated_append_options,
)
from leaktrace.sources.feeds import feed_path, read_feed
from leaktrace.sources.files import SharedPath
from leaktrace.sources.schemas import (
    DEVICE_LOCATIONS,
    LOCATION_DUMP,
    STRING,
    build_schema,
)
from leaktrace.sources.text_export import NULL_FIELD
from leaktrace.sources.workspace import resolve_output_dir

STATUS_LOADED = "loaded"
LOG_SCHEMA = StructType([*DEVICE_LOCATIONS, LOCATION_DUMP["line_id"]])
QUARANTINE_SCHEMA = StructType(
    [*LOCATION_DUMP, *build_schema(("status", STRING, "why the line was not loaded"))]
)


def location_log_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the location log table, stored at the feed path that the location jobs read from."""
    return DayTable(
        spark, feed_path(out_dir, "device_locations"), LOG_SCHEMA, "event_day"
    )


def _quarantine_path(out_dir: str) -> str:
    return f"{out_dir}/location_quarantine"


def read_quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all quarantined lines with their source file and status."""
    if not SharedPath(spark, _quarantine_path(out_dir)).exists():
        return empty_dataframe(spark, QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(_quarantine_path(out_dir))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``status`` and five typed fields, which are null for invalid lines."""
    field_names = DEVICE_LOCATIONS.names
    split_lines = lines.withColumn("fields", evaluate_once(split("raw_line", "\t")))
    raw_fields = {
        name: nullif(get("fields", i), lit(NULL_FIELD))
        for i, name in enumerate(field_names)
    }
    typed_fields = {
        **raw_fields,
        "event_time": parse_timestamp_strict(raw_fields["event_time"]),
    }
    status = (
        when(col("raw_line").isNull() | (col("raw_line") == ""), "blank")
        .when(size("fields") != len(field_names), "field_count")
        .when(~is_valid_day(raw_fields["event_day"]), "bad_day")
        .when(
            raw_fields["event_time"].isNotNull() & typed_fields["event_time"].isNull(),
            "bad_time",
        )
        .otherwise(STATUS_LOADED)
    )
    fields = [
        when(col("status") == STATUS_LOADED, value).alias(name)
        for name, value in typed_fields.items()
    ]
    return split_lines.withColumn("status", status).select(
        *lines.columns, "status", *fields
    )


def location_log_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw lines into the day-partitioned location log and quarantine malformed ones.

    The load is idempotent: both tables skip existing ``line_id`` values, so rerunning or resuming an interrupted
    load appends only the missing lines. Returns every input line with its status.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = parse_lines(read_feed(spark, data_dir, "location_dump"))
    location_log_table(spark, out_dir).append_new(
        parsed.filter(col("status") == STATUS_LOADED), ["line_id"]
    )

    rejected = parsed.filter(col("status") != STATUS_LOADED).select(
        *QUARANTINE_SCHEMA.names
    )
    new_rejects = rejected.join(
        read_quarantined_lines(spark, out_dir), "line_id", "left_anti"
    )
    new_rejects.hint("rebalance").write.mode("append").options(
        **isolated_append_options()
    ).parquet(_quarantine_path(out_dir))
    return parsed.select("line_id", "status", *DEVICE_LOCATIONS.names)
