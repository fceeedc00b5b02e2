"""Table maintenance jobs: catalog registration and small-file compaction."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    substring_index,
)

from leaktrace.days import RunDays, parse_day
from leaktrace.plans.apps.alert import app_alert_backfill, app_case_alert
from leaktrace.plans.blame.daily import score_with_stored_priors, seller_app_prior
from leaktrace.plans.flow.report import order_flow_backfill, order_flow_report
from leaktrace.settings import RUN_DAYS
from leaktrace.sources.compaction import ROWS_PER_FILE, compact_partitions, is_compacted
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import feed_path
from leaktrace.sources.schemas import ORDER_EVENTS
from leaktrace.sources.workspace import materialize, resolve_output_dir


def list_catalog_partitions(spark: SparkSession, table_name: str) -> DataFrame:
    """Return each ``ds`` partition registered for a table, with its ``row_count`` as read through the catalog."""
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": table_name}
    )
    counts = spark.table(table_name).groupBy("ds").agg(count("*").alias("row_count"))
    return (
        partitions.select(substring_index("partition", "=", -1).alias("ds"))
        .join(counts, "ds", "left")
        .fillna(0)
    )


def catalog_table_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
    days: RunDays = RUN_DAYS,
) -> DataFrame:
    """Create a catalog database, publish the four daily tables to it, then backfill the alert and report tables.

    If ``database`` is omitted, a unique name is generated. Returns the partitions visible in the catalog after each job.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    database = database or f"leaktrace_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": database, "path": out_dir},
    )
    steps = [
        ("app_case_alert", "app_case_alert", partial(app_case_alert, days=days)),
        ("seller_app_prior", "seller_app_prior", partial(seller_app_prior, days=days)),
        (
            "seller_app_posterior",
            "seller_app_posterior",
            partial(score_with_stored_priors, days=days),
        ),
        (
            "order_flow_report",
            "order_flow_report",
            partial(order_flow_report, days=days),
        ),
        ("app_alert_backfill", "app_case_alert", app_alert_backfill),
        ("order_flow_backfill", "order_flow_report", order_flow_backfill),
    ]
    snapshots = []
    for job, table, run_job in steps:
        run_job(spark, data_dir, out_dir, database=database)
        partitions = list_catalog_partitions(spark, f"{database}.{table}")
        snapshots.append(
            materialize(
                partitions.select(
                    lit(job).alias("job"), lit(table).alias("table_name"), "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def _partition_stats(table: DayTable) -> DataFrame:
    """Count the data ``files``, ``rows`` and distinct ``events`` in each partition."""
    days = table.days()
    file_counts = map_from_arrays(
        lit(days).cast("array<string>"),
        lit([len(table.files(day)) for day in days]).cast("array<long>"),
    )
    counts = (
        table.read()
        .groupBy("ds")
        .agg(count("*").alias("rows"), count_distinct("event_id").alias("events"))
    )
    return (
        table.spark.range(1)
        .select(explode(file_counts).alias("ds", "files"))
        .join(counts, "ds", "left")
        .fillna(0)
    )


def event_log_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    last_closed_day: str = RUN_DAYS.business,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the event log's closed partitions in place and deduplicate redelivered records.

    The log in ``data_dir`` must be partitioned by day, as written by the landing stream. Skips partitions after
    ``last_closed_day`` and those unchanged since their last compaction. Returns before/after stats per partition.
    """
    parse_day(last_closed_day)
    table = DayTable(spark, feed_path(data_dir, "order_events"), ORDER_EVENTS)
    before = materialize(
        _partition_stats(table).selectExpr(
            "ds", "rows AS rows_before", "files AS files_before"
        )
    )
    compact_partitions(
        table,
        [
            day
            for day in table.days()
            if day <= last_closed_day and not is_compacted(table, day)
        ],
        rows_per_file,
    )
    stats = _partition_stats(table).join(before, "ds", "left").fillna(0)
    return stats.select(
        "ds",
        (col("ds") <= last_closed_day).alias("compacted"),
        "rows_before",
        col("rows").alias("rows_after"),
        "files_before",
        col("files").alias("files_after"),
        "events",
    )
