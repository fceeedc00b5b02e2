"""Test that row numbering and sorting are deterministic across partition counts and shuffle output loss."""

from __future__ import annotations

import pytest

from leaktrace.llm import jobs
from tests.compare import assert_rows_equal, collect_rows
from tests.losses import losing_shuffles


@pytest.mark.parametrize(
    "chosen",
    [
        (
            jobs.source_mix,
            jobs.document_shards,
            jobs.exact_duplicate_groups,
            jobs.embedding_neighbours,
        ),
        (jobs.deduplicated_lines,),
        (jobs.near_duplicate_groups,),
    ],
    ids=["short jobs", "line dedup", "near duplicates"],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, configure, chosen
):
    data_dir = str(sample_dir / "sf0.001")
    expected_by_job = {job: collect_rows(job(spark, data_dir)) for job in chosen}
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with losing_shuffles(spark):
        for job, expected in expected_by_job.items():
            assert_rows_equal(job(spark, data_dir), expected)
