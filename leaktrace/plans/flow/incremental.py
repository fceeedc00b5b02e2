"""Per-IP tables that are updated incrementally instead of being rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from leaktrace.functions.times import format_day, earliest_day, latest_day
from leaktrace.operators.joins import with_membership
from leaktrace.plans.flow.pulls import SOURCE_SELLER_KEYS, filter_web_pulls
from leaktrace.settings import EVENTS_INITIAL_LOAD_CUTOFF, WEB_CHANNEL, Channel
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.derived_table import DerivedTable
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.merged_table import KeyedTable, MergedState
from leaktrace.sources.progress import merge_changed_partitions
from leaktrace.sources.schemas import BOOLEAN, LONG, STRING, build_schema
from leaktrace.sources.workspace import materialize, resolve_output_dir

PULLED_ORDERS_SCHEMA = build_schema(
    ("src_ip", STRING, "address that pulled the order"),
    ("order_id", LONG, "the order"),
    ("ds", STRING, "batch day that delivered the pull"),
    ("event_date", STRING, "day on which the pull happened"),
)

SERIES_SCHEMA = build_schema(
    ("src_ip", STRING, "address that pulled orders"),
    ("event_date", STRING, "day on which the pulls happened"),
    ("order_id_cnt_uv", LONG, "distinct orders pulled"),
    ("first_ds", STRING, "first batch day that delivered any of them"),
    ("revised_ds", STRING, "last batch day that raised the count"),
)

REGISTRY_SCHEMA = build_schema(
    ("src_ip", STRING, "address that pulled orders"),
    ("owner_id", LONG, "seller who owns them"),
    ("first_ds", STRING, "first day with a pull"),
    ("last_ds", STRING, "last day with a pull"),
    ("active_days", LONG, "days with a pull"),
    (
        "ever_foreign",
        BOOLEAN,
        "whether an account other than the seller made any of the pulls",
    ),
)
REGISTRY = KeyedTable("registry", REGISTRY_SCHEMA, tuple(SOURCE_SELLER_KEYS))

ACTIVE_DAY_SCHEMA = build_schema(
    ("ds", STRING, "a day that the registry has counted"),
    ("src_ip", STRING, "for this address"),
    ("owner_id", LONG, "and this seller"),
)
ACTIVE_DAYS = KeyedTable("active_days", ACTIVE_DAY_SCHEMA, ("ds", *SOURCE_SELLER_KEYS))


def _deduplicate_deliveries(pulls: DataFrame) -> DataFrame:
    return pulls.groupBy("src_ip", "event_date", "order_id").agg(
        earliest_day("ds").alias("ds")
    )


def _aggregate_series(deliveries: DataFrame) -> DataFrame:
    return (
        _deduplicate_deliveries(deliveries)
        .groupBy("src_ip", "event_date")
        .agg(
            count("*").alias("order_id_cnt_uv"),
            earliest_day("ds").alias("first_ds"),
            latest_day("ds").alias("revised_ds"),
        )
    )


def order_series_table(spark: SparkSession, out_dir: str) -> DerivedTable:
    """Return the daily series table, backed by the order IDs used to deduplicate late-arriving pulls."""
    return DerivedTable(
        evidence=DayTable(
            spark, f"{out_dir}/source_series_orders", PULLED_ORDERS_SCHEMA, "event_date"
        ),
        result=DayTable(spark, f"{out_dir}/source_series", SERIES_SCHEMA, "event_date"),
        derive=_aggregate_series,
        keys=["src_ip"],
    )


def merge_into_series(series: DerivedTable, pulls: DataFrame) -> None:
    """Merge a batch of pulls, rewriting only the affected event date partitions."""
    orders = pulls.filter(col("order_id").isNotNull())
    series.absorb(
        _deduplicate_deliveries(
            orders.withColumn("event_date", coalesce(format_day("event_time"), "ds"))
        )
    )


def source_series_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_until: str = EVENTS_INITIAL_LOAD_CUTOFF,
    last_day: str | None = None,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Upsert order counts per IP and event date, correcting past days for late-arriving events.

    Days up to ``first_load_until`` form the initial load; later days, up to ``last_day``, are merged one at a time.
    A previously merged partition is reprocessed only if it has new rows. Returns the stored series.
    """
    series = order_series_table(spark, resolve_output_dir(spark, out_dir))

    def merge_batch(events: DataFrame) -> None:
        merge_into_series(series, filter_web_pulls(events, channel))

    feed = read_feed(spark, data_dir, "order_events")
    merge_changed_partitions(
        feed,
        "ds",
        merge_batch,
        series.result.path,
        {"channel": channel},
        first_load_until,
        last_day,
    )
    return series.result.read()


def merge_into_registry(state: MergedState, pulls: DataFrame) -> None:
    """Upsert a batch of pulls into the registry. Batches may arrive out of order and may overlap."""
    activity = materialize(
        pulls.filter(col("owner_id").isNotNull())
        .groupBy(*ACTIVE_DAYS.keys)
        .agg(F.max("is_foreign").alias("foreign"))
    )
    existing_days = state.lookup(ACTIVE_DAYS, activity.select(*ACTIVE_DAYS.keys))
    activity = with_membership(activity, existing_days, ACTIVE_DAYS.keys, "is_counted")
    updates = activity.select(
        *SOURCE_SELLER_KEYS, "ds", "ds", (~col("is_counted")).cast("long"), "foreign"
    )
    merged = (
        state.lookup(REGISTRY, activity.select(*SOURCE_SELLER_KEYS))
        .unionByName(updates.toDF(*REGISTRY_SCHEMA.names))
        .groupBy(*SOURCE_SELLER_KEYS)
        .agg(
            earliest_day("first_ds").alias("first_ds"),
            latest_day("last_ds").alias("last_ds"),
            F.sum("active_days").alias("active_days"),
            F.max("ever_foreign").alias("ever_foreign"),
        )
    )
    state.merge({REGISTRY: merged, ACTIVE_DAYS: activity.filter(~col("is_counted"))})


def source_seller_registry_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_until: str = EVENTS_INITIAL_LOAD_CUTOFF,
    last_day: str | None = None,
    channel: Channel = WEB_CHANNEL,
) -> DataFrame:
    """Maintain a registry of all observed IP-seller pairs, so that never-before-seen pairs can be identified.

    Batching works as in :func:`source_series_upsert`. Returns the stored registry.
    """
    state = MergedState(
        spark, f"{resolve_output_dir(spark, out_dir)}/source_seller_registry"
    )

    def merge_batch(events: DataFrame) -> None:
        merge_into_registry(state, filter_web_pulls(events, channel))

    feed = read_feed(spark, data_dir, "order_events")
    merge_changed_partitions(
        feed,
        "ds",
        merge_batch,
        state.path,
        {"channel": channel},
        first_load_until,
        last_day,
    )
    return state.read(REGISTRY)
