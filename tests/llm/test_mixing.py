"""Test that source mixing meets its targets with full epochs followed by quality-weighted sampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from leaktrace.llm.mixing import Mixture, mix_documents, build_mix_plan
from tests.compare import collect_rows
from tests.llm.corpus import make_edge_case_rows, prose, words_of


def test_redistributes_excess_until_no_source_exceeds_capacity(documents, many_tasks):
    # "B" is allocated 5/13 of 2,300 words but capped at 300. "a" then gets 2/8 of 2,000 but is capped at 450.
    doc_counts = {"B": 10, "a": 15, "é": 105, None: 100}
    rows = [
        (1000 * n + i, prose(i, 10), name)
        for n, (name, count) in enumerate(doc_counts.items())
        for i in range(count)
    ]
    plan = build_mix_plan(documents(rows), Mixture((5, 2, 1))).collect()
    targets = {"B": 300, "a": 450, "é": 1550 / 6, None: 1550 * 5 / 6}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, copies in (("B", {3}), ("a", {3}), ("é", {0, 1}), (None, {1, 2})):
        source_rows = [row for row in plan if row.source == source]
        assert {row.copies for row in source_rows} == copies and source_rows[
            0
        ].source_size == 10 * doc_counts[source]
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 5


def test_samples_documents_in_proportion_to_quality(documents):
    rows = [(i, "word", "web" if i < 9000 else "unwanted") for i in range(10_000)]
    quality = when(col("doc_id") % 3 == 0, 4.0).when(col("doc_id") % 3 == 1, 1.0)
    plan_df = build_mix_plan(documents(rows), Mixture({"web": 1}, share=0.05), quality)
    sampled_ids = [
        doc_id for (doc_id,) in collect_rows(plan_df.filter("copies = 1"), "doc_id")
    ]
    tier_counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == 500 and max(sampled_ids) < 9000
    assert 3 < tier_counts[0] / tier_counts[1] < 5 and tier_counts[2] == 0


def test_mix_matches_plan_for_edge_cases_regardless_of_partitioning(documents):
    rows = [*make_edge_case_rows(), (1, None, "wordless")]
    mixture = Mixture((5, 2, 1))
    plan = collect_rows(
        build_mix_plan(documents(rows), mixture), "doc_id", "size", "copies"
    )
    assert Counter(row[:2] for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    mixed_df = mix_documents(documents(rows[::-1]).repartition(5), mixture)
    assert mixed_df.columns == documents([]).columns
    assert Counter(collect_rows(mixed_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, _, n in plan for _ in range(n)
    )
    assert (1, 0, 0) in plan and plan.count((906, 40, 3)) == 2


def test_empty_input_and_invalid_weights(documents):
    assert build_mix_plan(documents([]), Mixture()).count() == 0
    with pytest.raises(ValueError, match="weights"):
        Mixture((1, -1))
