"""Incrementally maintained table of each device's latest city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leaktrace.functions.times import interval_since_epoch
from leaktrace.operators.ordering import top_label
from leaktrace.plans.location.export import clean_location_reports
from leaktrace.settings import LOCATION_PRODUCT, LOCATIONS_INITIAL_LOAD_CUTOFF
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.merged_table import KeyedTable, MergedState
from leaktrace.sources.progress import merge_changed_partitions
from leaktrace.sources.schemas import STRING, TIMESTAMP_NTZ, build_schema
from leaktrace.sources.workspace import resolve_output_dir

CURRENT_CITY_SCHEMA = build_schema(
    ("cuid", STRING, "device id"),
    ("city", STRING, "city of the latest report"),
    ("first_seen", TIMESTAMP_NTZ, "time of the earliest report"),
    ("last_seen", TIMESTAMP_NTZ, "time of the latest report"),
)
CURRENT_CITIES = KeyedTable("cities", CURRENT_CITY_SCHEMA, ("cuid",))


def merge_location_reports(state: MergedState, reports: DataFrame) -> None:
    """Upsert a batch of reports. Conflicts are resolved by event time, so batches may overlap or be out of order."""
    timestamped = reports.filter(col("event_time").isNotNull())
    merged = (
        state.lookup(CURRENT_CITIES, timestamped.select("cuid"))
        .unionByName(
            timestamped.selectExpr(
                "cuid", "city", "event_time AS first_seen", "event_time AS last_seen"
            )
        )
        .groupBy("cuid")
        .agg(
            top_label("city", interval_since_epoch("last_seen")).alias("city"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    state.merge({CURRENT_CITIES: merged})


def device_current_city_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_until: str = LOCATIONS_INITIAL_LOAD_CUTOFF,
    last_day: str | None = None,
    product: str = LOCATION_PRODUCT,
) -> DataFrame:
    """Upsert each device's latest city. A late-arriving report never overwrites a newer one.

    Partitions up to ``first_load_until`` are loaded in one batch, and later ones, up to ``last_day``, one at a time.
    A previously merged partition is reprocessed only if it has new rows. Returns the updated table.
    """
    state = MergedState(
        spark, f"{resolve_output_dir(spark, out_dir)}/device_current_city"
    )

    def merge_batch(locations: DataFrame) -> None:
        merge_location_reports(state, clean_location_reports(locations, product))

    feed = read_feed(spark, data_dir, "device_locations")
    merge_changed_partitions(
        feed,
        "event_day",
        merge_batch,
        state.path,
        {"product": product},
        first_load_until,
        last_day,
    )
    return state.read(CURRENT_CITIES)
