"""Helpers for building small feed directories from hand-written rows. All ids, names and addresses are synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from leaktrace.sources.schemas import FEEDS

_ids = count(1)


def append_feed_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Atomically append one Parquet file to a feed. Columns missing from a row are written as null."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in FEEDS[name]]
    )
    feed_dir = Path(data_dir) / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    staging_path = feed_dir / "_being_written"
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    staging_path.rename(feed_dir / f"part-{next(_ids):08d}.parquet")


def write_feeds(data_dir: Path | str, **rows_by_feed: list[dict]) -> str:
    """Write every feed, leaving it empty if no rows are given for it."""
    assert set(rows_by_feed) <= set(FEEDS)
    for name in FEEDS:
        append_feed_file(data_dir, name, rows_by_feed.get(name, []))
    return str(data_dir)


def make_timestamp(day: str, time_of_day: str = "12:00:00") -> datetime:
    return datetime.strptime(f"{day} {time_of_day}", "%Y%m%d %H:%M:%S")


def make_order_event(src_ip, owner_id, order_id=1, ds="20141027", **overrides) -> dict:
    """Build a web order access event. ``user_id`` defaults to the seller's own account."""
    codes = {
        "event_type": "order_id",
        "dest_type": "IP",
        "src_channel": "WEB_A",
        "ext_type": "WEB_A_URL",
    }
    keys = {
        "event_id": next(_ids),
        "dst_addr": src_ip,
        "owner_id": owner_id,
        "order_id": order_id,
    }
    return {
        **codes,
        **keys,
        "user_id": owner_id,
        "event_time": make_timestamp(ds),
        "ds": ds,
        **overrides,
    }


def make_case_call(seller_id, appkey, order_id, ds="20141020", **overrides) -> dict:
    """Build an app call on a case order. By default, the order was created on the partition date ``ds``."""
    keys = {
        "seller_id": seller_id,
        "seller_nick": "nick",
        "appkey": appkey,
        "title": "app",
        "order_id": order_id,
    }
    return {
        **keys,
        "gmt_create": make_timestamp(ds),
        "call_time": make_timestamp(ds, "12:30:00"),
        "ds": ds,
        **overrides,
    }


def make_app_day_report(
    appkey, event_date, caseo_ratio, ds="20141027", **overrides
) -> dict:
    keys = {"appkey": appkey, "title": "app", "event_date": event_date, "ds": ds}
    return {**keys, "caseo_ratio": caseo_ratio, "total_seller_day": 1, **overrides}


def make_monitor_row(src_ip, orders=1, owners=1, mismatch=0, ds="20141027") -> dict:
    counts = {
        "order_id_cnt_uv": orders,
        "owner_id_cnt": owners,
        "diff_owner_cnt": mismatch,
    }
    return {"src_ip": src_ip, **counts, "ds": ds}


def make_series_row(src_ip, raw_count, event_date="20141027") -> dict:
    return {"src_ip": src_ip, "order_id_cnt_uv": raw_count, "event_date": event_date}


def make_device_location(
    cuid, location_city, event_day="20141226", **overrides
) -> dict:
    keys = {"cuid": cuid, "location_city": location_city, "event_day": event_day}
    return {
        **keys,
        "event_product": "lbs",
        "event_time": make_timestamp(event_day),
        **overrides,
    }
