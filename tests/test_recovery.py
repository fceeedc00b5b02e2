"""Test that jobs that write tables, rank rows or iterate return the same results after losing shuffle output."""

from __future__ import annotations

from leaktrace import jobs
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffles
from tests.statements import SQL_BY_JOB


def test_jobs_recover_from_lost_shuffle_output(spark, hostile, configure, many_tasks):
    configure({"spark.sql.shuffle.partitions": "13"})
    with losing_shuffles(spark):
        for job in (
            jobs.order_flow_backfill,
            jobs.app_suspicion_ranking,
            jobs.source_account_rings,
        ):
            assert_matches_sql(job(spark, hostile), SQL_BY_JOB[job], hostile)
