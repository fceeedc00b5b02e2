"""Declared schemas of the input feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    """Build a schema from (name, type, comment) tuples. Comments propagate to catalogs and Parquet footers."""
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


ORDER_EVENTS = build_schema(
    ("event_id", LONG, "log record; a redelivered record repeats in every column"),
    ("event_time", TIMESTAMP_NTZ, "when the order data was read"),
    ("event_type", STRING, "what was read"),
    ("dest_type", STRING, "whether the reader is an address or an app"),
    ("src_channel", STRING, "channel that served the read"),
    ("ext_type", STRING, "kind of page, file or call"),
    ("dst_addr", STRING, "the reader: an address or an appkey"),
    ("owner_id", LONG, "seller who owns the order"),
    ("user_id", LONG, "account that read it"),
    ("order_id", LONG, "the order"),
    ("url", STRING, "page that showed it"),
    ("city", STRING, "where the address was placed"),
    ("ds", STRING, "batch day"),
)

CASE_CALLS = build_schema(
    ("appkey", STRING, "app that read the order"),
    ("title", STRING, "name of the app"),
    ("seller_id", LONG, "seller of the order"),
    ("seller_nick", STRING, "name of the seller"),
    ("order_id", LONG, "order named in a fraud case"),
    ("gmt_create", TIMESTAMP_NTZ, "when the order was created"),
    ("call_time", TIMESTAMP_NTZ, "when the app read it"),
    ("ds", STRING, "batch day that listed the order"),
)

APP_DAY_REPORTS = build_schema(
    ("event_date", STRING, "day on which the orders were created"),
    ("appkey", STRING, "the app"),
    ("title", STRING, "name of the app"),
    ("appkey_total_order_day", LONG, "case orders of that day read by the app"),
    ("total_order_day", LONG, "all case orders of that day"),
    ("caseo_ratio", STRING, "the app's share of them, as a percent"),
    ("total_seller_day", LONG, "sellers involved"),
    ("earliest_call_time", STRING, "earliest time of day of a call"),
    ("avg_call_time", STRING, "mean time of day of the calls"),
    ("median_call_time", STRING, "median time of day of the calls"),
    ("ds", STRING, "snapshot day"),
)

SOURCE_DAY_MONITOR = build_schema(
    ("src_ip", STRING, "address that pulled orders"),
    ("city", STRING, "where the address was placed"),
    ("order_id_cnt_uv", LONG, "distinct orders pulled"),
    ("owner_id_cnt", LONG, "sellers covered"),
    ("diff_owner_cnt", LONG, "orders pulled by an account other than their seller"),
    ("max_order_url", STRING, "page that gave the most orders"),
    ("ds", STRING, "the day"),
)

SOURCE_DAY_SERIES = build_schema(
    ("src_ip", STRING, "address that pulled orders"),
    ("event_date", STRING, "the day"),
    ("order_id_cnt_uv", STRING, "distinct orders pulled, as text"),
)

SOURCE_VERDICTS = build_schema(
    ("review_id", LONG, "the verdict"),
    ("src_ip", STRING, "address that an analyst looked at"),
    ("ds", STRING, "day that was looked at"),
    ("abusive", BOOLEAN, "true for scraping, null if undecided"),
)

CASE_VERDICTS = build_schema(
    ("verdict_id", LONG, "the verdict"),
    ("seller_id", LONG, "seller whose leak was investigated"),
    ("appkey", STRING, "app found to have leaked, null if none was"),
    ("closed_ds", STRING, "closing day"),
)

DEVICE_LOCATIONS = build_schema(
    ("cuid", STRING, "device id"),
    ("location_city", STRING, "city name with a one-character suffix"),
    ("event_day", STRING, "batch day"),
    ("event_product", STRING, "product that reported the position"),
    ("event_time", TIMESTAMP_NTZ, "when the position was reported"),
)

LOCATION_DUMP = build_schema(
    ("line_id", LONG, "number given on receipt"),
    ("file_name", STRING, "the delivered file"),
    ("raw_line", STRING, "one tab-separated position report"),
)

FEEDS = {
    "order_events": ORDER_EVENTS,
    "case_calls": CASE_CALLS,
    "app_day_reports": APP_DAY_REPORTS,
    "source_day_monitor": SOURCE_DAY_MONITOR,
    "source_day_series": SOURCE_DAY_SERIES,
    "source_verdicts": SOURCE_VERDICTS,
    "case_verdicts": CASE_VERDICTS,
    "device_locations": DEVICE_LOCATIONS,
    "location_dump": LOCATION_DUMP,
}

# Feeds read by the daily run, mapped to their delivery date column.
DAILY_FEEDS = {
    "order_events": "ds",
    "case_calls": "ds",
    "app_day_reports": "ds",
    "source_day_monitor": "ds",
    "source_day_series": "event_date",
    "device_locations": "event_day",
}
