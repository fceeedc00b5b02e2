"""Test that the daily run validates input before writing and resumes after an interruption."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leaktrace import jobs
from leaktrace.days import RunDays
from leaktrace.plans.daily_sql import DAILY_ROW_COUNTS
from leaktrace.settings import FlowThresholds
from leaktrace.sources.day_table import DayTable
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeds import make_series_row, make_monitor_row


def data_files(directory: str) -> set[Path]:
    """Return all part files under a directory. Each write uses new names, so an unchanged path was not rewritten."""
    return set(Path(directory).rglob("part-*"))


def test_restart_skips_completed_jobs_and_preserves_other_partitions(
    spark, hostile, out_dir, stopped_at
):
    jobs.order_flow_report(spark, hostile, out_dir, days=RunDays.of("20141026"))
    other_partition_files = data_files(out_dir)
    with stopped_at(
        DayTable, "replace_day", lambda table, *_: table.path.endswith("posterior")
    ):
        jobs.daily_risk_run(spark, hostile, out_dir)
    committed_files = data_files(out_dir)

    assert_matches_sql(
        jobs.daily_risk_run(spark, hostile, out_dir), DAILY_ROW_COUNTS, hostile
    )
    assert other_partition_files < committed_files < data_files(out_dir)
    assert {file.parents[1].name for file in data_files(out_dir) - committed_files} == {
        "seller_app_posterior"
    }

    counts_df = jobs.daily_risk_run(
        spark, hostile, out_dir, redo=True, database="default"
    )
    assert_matches_sql(counts_df, DAILY_ROW_COUNTS, hostile)
    assert committed_files & data_files(out_dir) == other_partition_files
    published_df = spark.sql(
        "SELECT 'seller_app_prior', ds, count(*) FROM default.seller_app_prior GROUP BY ds"
    )
    assert_rows_equal(
        published_df, collect_rows(counts_df.filter("job = 'seller_app_prior'"))
    )


def test_threshold_change_reruns_only_affected_job(spark, feeds, out_dir):
    data_dir = feeds(
        source_day_monitor=[make_monitor_row("x", orders=10)],
        source_day_series=[make_series_row("x", "10")],
    )
    assert not any(
        row.row_count for row in jobs.daily_risk_run(spark, data_dir, out_dir).collect()
    )
    committed_files = data_files(out_dir)
    counts_df = jobs.daily_risk_run(
        spark, data_dir, out_dir, flow_levels=FlowThresholds(orders=10)
    )
    assert_rows_equal(
        counts_df.filter("row_count > 0"), [("order_flow_report", "20141027", 1)]
    )
    assert {file.parents[1].name for file in data_files(out_dir) ^ committed_files} == {
        "order_flow_report"
    }


@pytest.mark.parametrize(
    "days", [{"business_day": "20141032"}, {"location_day": "2014-12-26"}], ids=str
)
def test_rejects_invalid_day_before_writing(spark, empty, out_dir, days):
    with pytest.raises(ValueError, match="day"):
        jobs.daily_risk_run(spark, empty, out_dir, **days)
    assert not Path(out_dir).exists()


def test_rejects_missing_column_before_writing(spark, feeds, out_dir):
    data_dir = feeds()
    (series_file,) = Path(data_dir, "source_day_series.parquet").iterdir()
    pq.write_table(pa.table({"src_ip": ["x"], "event_date": ["20141027"]}), series_file)
    with pytest.raises(
        ValueError, match="source_day_series lacks the columns order_id_cnt_uv"
    ):
        jobs.daily_risk_run(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()
