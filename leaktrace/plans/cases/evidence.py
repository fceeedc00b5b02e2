"""Export of each case order's full audit trail for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    inline,
    lag,
    row_number,
    sort_array,
    struct,
)

from leaktrace.functions.times import earliest_day, seconds_between
from leaktrace.operators.joins import skew_join
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import materialize, resolve_output_dir

READ_DETAIL_COLUMNS = ["event_id", "event_type", "user_id", "url"]
STEP_COLUMNS = [
    "step_no",
    "kind",
    "step_time",
    "reader",
    *READ_DETAIL_COLUMNS,
    "gap_seconds",
]
STEP_SORT_KEYS = ["step_time", "kind", "reader", "event_id"]


def build_case_timelines(case_calls: DataFrame, events: DataFrame) -> DataFrame:
    """Return each case order's first reported day and a chronological ``trail`` of its app calls and logged reads."""
    calls = case_calls.filter(col("order_id").isNotNull())
    orders = materialize(
        calls.groupBy("order_id").agg(earliest_day("ds").alias("reported_ds"))
    )
    calls = calls.selectExpr(
        "order_id", "'call' AS kind", "call_time AS step_time", "appkey AS reader"
    )
    reads = events.selectExpr(
        "order_id",
        "'read' AS kind",
        "event_time AS step_time",
        "dst_addr AS reader",
        *READ_DETAIL_COLUMNS,
    )
    steps = skew_join(
        reads.unionByName(calls, allowMissingColumns=True), orders, ["order_id"]
    ).distinct()
    order_window = Window.partitionBy("order_id").orderBy(
        *map(asc_nulls_last, STEP_SORT_KEYS)
    )
    gap_seconds = seconds_between(lag("step_time").over(order_window), "step_time")
    numbered_steps = steps.withColumns(
        {"step_no": row_number().over(order_window), "gap_seconds": gap_seconds}
    )
    return numbered_steps.groupBy("order_id", "reported_ds").agg(
        sort_array(collect_list(struct(*STEP_COLUMNS))).alias("trail")
    )


def case_evidence_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON Lines record per case order, with all its app calls and logged reads in chronological order.

    Each run overwrites the whole export. Returns the data read back from the export, with one row per step.
    """
    timelines = build_case_timelines(
        read_feed(spark, data_dir, "case_calls"),
        read_feed(spark, data_dir, "order_events"),
    )
    path = f"{resolve_output_dir(spark, out_dir)}/case_evidence"
    timelines.write.json(path, "overwrite", ignoreNullFields=False)
    exported = spark.read.json(
        path, timelines.schema, mode="FAILFAST", encoding="UTF-8"
    )
    return exported.select("order_id", "reported_ds", inline("trail"))
