"""Test that physical plans scale: scans are pruned and hot keys are split across tasks."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from leaktrace import jobs
from leaktrace.operators.shares import with_group_share
from leaktrace.plans.daily_sql import DAILY_ROW_COUNTS
from leaktrace.plans.flow.monitor import source_day_monitor
from leaktrace.plans.flow.pulls import read_pulls
from leaktrace.settings import WEB_CHANNEL
from leaktrace.sources.feeds import feed_path, read_feed
from tests.compare import assert_matches_sql

# Feed -> (partition column, a day that the daily run should prune).
PRUNED_PARTITIONS = {
    "device_locations": ("event_day", "20141227"),
    "app_day_reports": ("ds", "20141031"),
    "source_day_monitor": ("ds", "20141026"),
    "source_day_series": ("event_date", "20141019"),
    "order_events": ("ds", "20141025"),
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []

    def capture_plan(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plan(getattr(DataFrameWriter, method))
        )
    return plans


def test_daily_run_prunes_unneeded_partitions(spark, hostile, tmp_path):
    read_feed(spark, hostile, "case_calls").write.partitionBy("ds").parquet(
        feed_path(tmp_path, "case_calls")
    )
    for feed, (day_column, day) in PRUNED_PARTITIONS.items():
        read_feed(spark, hostile, feed).write.partitionBy(day_column).parquet(
            feed_path(tmp_path, feed)
        )
        # Add a corrupt file so that the job fails if it reads this partition.
        Path(
            feed_path(tmp_path, feed), f"{day_column}={day}", "part-broken.parquet"
        ).write_text("not Parquet")
    assert_matches_sql(
        jobs.daily_risk_run(spark, str(tmp_path)), DAILY_ROW_COUNTS, hostile
    )


def test_event_scan_uses_column_pruning_and_predicate_pushdown(spark, hostile):
    plan = get_query_plan(jobs.source_new_owner_counts(spark, hostile))
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert (
        "EqualTo(ext_type,WEB_A_URL)" in pushed_filters
        and "EqualTo(ds,20141026)" in pushed_filters
    )
    assert "url" not in read_schema and "order_id" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        jobs.app_alert_reasons,
        jobs.app_share_growth_full,
        jobs.seller_app_weights,
        jobs.posterior_by_seller_id,
        jobs.posterior_walk_forward,
        jobs.new_app_spread,
        jobs.source_growth_vs_baseline,
        jobs.seller_new_source_alert,
        jobs.case_order_last_pull,
        jobs.subnet_flow_rollup,
        jobs.city_move_flows,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_single_partition_forced_broadcast_or_python_udf(
    spark, job, hostile, many_tasks
):
    plan = get_query_plan(job(spark, hostile))
    for operator in (
        "SinglePartition",
        "GlobalLimit",
        "Broadcast",
        "CartesianProduct",
        "EvalPython",
    ):
        assert operator not in plan


def test_monitor_hash_aggregates_raw_pulls_before_sorting(spark, hostile, many_tasks):
    plan_tree = get_query_plan(
        source_day_monitor(read_pulls(spark, hostile, WEB_CHANNEL))
    ).partition("\n\n")[0]
    operators = re.findall("Scan|Sort|HashAggregate", plan_tree)
    assert {parent for parent, child in pairwise(operators) if child == "Scan"} == {
        "HashAggregate"
    }


def test_monitor_shuffles_non_skewed_addresses_once(spark, hostile, many_tasks):
    plan_tree = get_query_plan(
        source_day_monitor(read_pulls(spark, hostile, WEB_CHANNEL))
    ).partition("\n\n")[0]
    assert re.findall("Exchange|Join|Scan", plan_tree) == ["Exchange", "Scan"]


def test_sessions_join_pulls_once_and_write_ids_once(
    spark, hostile, many_tasks, written_plans
):
    jobs.stream_source_sessions(spark, hostile)
    assert sum(plan.count("SortMergeJoin") for plan in written_plans) == 1
    # Only the input batch is written without a shuffle.
    assert sum("Exchange" not in plan for plan in written_plans) == 1
    assert sum(plan.count("Scan ") for plan in written_plans) <= 11


def test_app_windows_avoid_shuffling_ids_per_window(spark, hostile, written_plans):
    jobs.stream_app_share_windows(spark, hostile)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", "".join(written_plans))
    shuffle_keys = [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]
    id_shuffle_keys = [
        columns for columns in shuffle_keys if columns & {"id", "order_id"}
    ]
    assert len(id_shuffle_keys) == 2 and not any(
        "first_step" in columns for columns in id_shuffle_keys
    )


def test_group_share_distributes_hot_key_across_tasks(spark, configure, many_tasks):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 12).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    shares_df = with_group_share(skewed_df, ["key"], "id", "share").select(
        spark_partition_id().alias("task"), "share"
    )
    rows_per_task = shares_df.toArrow().to_pandas().task.value_counts()
    assert rows_per_task.sum() == 90_000 and rows_per_task.max() < 9_000
