"""Test that incremental merges match a full rebuild despite out-of-order batches, reruns and interruptions."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leaktrace import jobs
from leaktrace.plans.location.loading import location_log_table, read_quarantined_lines
from leaktrace.sources.feeds import feed_path, read_feed
from leaktrace.sources.files import SharedPath
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeds import append_feed_file, make_order_event
from tests.hostile import generate_fuzz_rows
from tests.statements import SQL_BY_JOB

# Job -> (input feed, day column, late-arriving days delivered after all the others).
MERGE_JOBS = {
    jobs.source_series_upsert: ("order_events", "ds", ("20141022", "20141030")),
    jobs.source_seller_registry_merge: ("order_events", "ds", ("20141022", "20141030")),
    jobs.prior_incremental_refresh: ("case_calls", "ds", ("20141018", "20141024")),
    jobs.device_current_city_upsert: (
        "device_locations",
        "event_day",
        ("20141224", "20141230"),
    ),
}


@pytest.mark.parametrize("job", MERGE_JOBS, ids=lambda job: job.__name__)
def test_merge_handles_late_data_and_failure_before_recording_progress(
    spark, job, feeds, hostile, out_dir, stopped_at
):
    feed, day_column, late_days = MERGE_JOBS[job]
    job(
        spark,
        feeds(
            **{
                feed: [
                    row
                    for row in generate_fuzz_rows(1)[feed]
                    if row[day_column] not in late_days
                ]
            }
        ),
        out_dir,
    )
    with stopped_at(SharedPath, "write_note", lambda path, _: "merged" in str(path)):
        job(spark, hostile, out_dir)
    job(spark, hostile, out_dir)
    assert_matches_sql(job(spark, hostile, out_dir), SQL_BY_JOB[job], hostile)


@pytest.mark.parametrize("job", MERGE_JOBS, ids=lambda job: job.__name__)
def test_merge_includes_rows_appended_to_processed_day(
    spark, job, feeds, hostile, out_dir
):
    feed, _, _ = MERGE_JOBS[job]
    rows = generate_fuzz_rows(1)[feed]
    full_load_options = {"first_load_until": "99991231"}
    data_dir = feeds(**{feed: rows[::2]})
    job(spark, data_dir, out_dir, **full_load_options)
    append_feed_file(data_dir, feed, rows[1::2])
    job(spark, data_dir, out_dir, **full_load_options)
    files_before = set(Path(out_dir).rglob("part-*"))
    assert_matches_sql(
        job(spark, data_dir, out_dir, **full_load_options), SQL_BY_JOB[job], hostile
    )
    assert set(Path(out_dir).rglob("part-*")) == files_before


def test_small_batch_skips_merged_partitions_and_writes_only_changed_keys(
    spark, feeds, tmp_path, out_dir
):
    def append_events(events: list[dict]) -> None:
        events_df = read_feed(spark, feeds(order_events=events), "order_events")
        events_df.write.parquet(feed_path(tmp_path, "order_events"), "append", "ds")

    append_events(
        [
            *(make_order_event("x", owner) for owner in range(500)),
            make_order_event("x", 7, ds="20141028", user_id=0),
        ]
    )
    registry_df = jobs.source_seller_registry_merge(
        spark, str(tmp_path), out_dir, last_day="20141027"
    )
    assert registry_df.filter("ever_foreign").isEmpty()
    files_before = set(Path(out_dir).rglob("part-*"))
    # Corrupt the already merged partition so that the job fails if it rereads it.
    for file in tmp_path.glob("order_events.parquet/ds=20141027/part-*"):
        file.write_bytes(bytes(file.stat().st_size))

    registry_df = jobs.source_seller_registry_merge(spark, str(tmp_path), out_dir)
    assert_rows_equal(
        registry_df.filter("owner_id = 7"), [("x", 7, "20141027", "20141028", 2, True)]
    )
    files_after = set(Path(out_dir).rglob("part-*"))
    assert (
        registry_df.count() == 500
        and files_before < files_after
        and sum(pq.read_metadata(f).num_rows for f in files_after - files_before) == 2
    )


def test_prior_refresh_does_not_require_already_merged_days(
    spark, feeds, hostile, out_dir
):
    calls = generate_fuzz_rows(1)["case_calls"]
    history_dir = feeds(case_calls=[row for row in calls if row["ds"] < "20141025"])
    jobs.prior_incremental_refresh(
        spark, history_dir, out_dir, first_load_until="20141024"
    )
    last_day_dir = feeds(case_calls=[row for row in calls if row["ds"] == "20141025"])
    refreshed_df = jobs.prior_incremental_refresh(spark, last_day_dir, out_dir)
    assert_matches_sql(
        refreshed_df, SQL_BY_JOB[jobs.prior_incremental_refresh], hostile
    )


def test_overlapping_batches_load_each_line_once(spark, feeds, hostile, out_dir):
    jobs.location_log_load(
        spark, feeds(location_dump=generate_fuzz_rows(1)["location_dump"][::2]), out_dir
    )
    lines_df = jobs.location_log_load(spark, hostile, out_dir)
    log_df = location_log_table(spark, out_dir).read()
    assert_rows_equal(
        log_df, collect_rows(lines_df.filter("status = 'loaded'"), *log_df.columns)
    )
    expected_quarantined = collect_rows(
        lines_df.filter("status != 'loaded'"), "line_id", "status"
    )
    assert_rows_equal(
        read_quarantined_lines(spark, out_dir).select("line_id", "status"),
        expected_quarantined,
    )
