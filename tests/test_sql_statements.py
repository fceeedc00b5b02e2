"""Every job that SQL can state returns what its statement does, on sample, hostile and empty feeds."""

from __future__ import annotations

from functools import partial

import pytest

from leaktrace.session import run_concurrently
from tests.compare import assert_matches_sql
from tests.statements import SQL_BY_JOB


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_statement(spark, job, sample, hostile, empty):
    def compare(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
        except Exception as failure:
            failure.add_note(f"on the feeds in {data_dir}")
            raise

    run_concurrently(
        spark, [partial(compare, data_dir) for data_dir in (sample, hostile, empty)]
    )
