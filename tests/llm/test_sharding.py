"""Test that jump consistent hashing matches the published algorithm and shard slots are contiguous."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from leaktrace.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import by_id, make_edge_case_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_unsigned_reference_implementation(frame):
    rng = random.Random(1)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    hashed_df = frame([(key,) for key in keys], "key long").select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    )
    assert_rows_equal(
        hashed_df,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments = collect_rows(
        spark.range(25_000).select(shard_for_key("id", 24), shard_for_key("id", 25))
    )
    assert all(after in (before, 24) for before, after in assignments)
    assert all(
        850 < count < 1150
        for count in Counter(after for _, after in assignments).values()
    )


def test_slots_are_contiguous_from_zero_in_key_order_including_edge_cases(
    documents, many_tasks
):
    rows = (
        [(doc_id, "text") for doc_id in range(200)]
        + [(7, "hot key")] * 100
        + make_edge_case_rows()
    )
    sharded_df = assign_shards(documents(rows), 3)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    actual = collect_rows(sharded_df, "shard", "slot", "doc_id", "key")
    assert Counter(row[2:] for row in actual) == Counter(
        (row[0], "extra") for row in rows
    )
    for shard in range(3):
        slots, ids = zip(
            *sorted(row[1:3] for row in actual if row[0] == shard), strict=True
        )
        assert list(slots) == list(range(len(slots))) and list(ids) == sorted(
            ids, key=by_id
        )


def test_writes_rows_to_assigned_shards(spark, documents, out_dir):
    docs_df = documents(make_edge_case_rows())
    write_shards(docs_df, out_dir, 4)
    stored_df = spark.read.parquet(out_dir).select("doc_id", "text", "shard")
    assert_rows_equal(
        stored_df,
        collect_rows(docs_df.select("doc_id", "text", shard_for_key("doc_id", 4))),
    )


def test_empty_input_and_invalid_shard_count(documents):
    assert assign_shards(documents([]), 3).count() == 0
    with pytest.raises(ValueError, match="shards"):
        shard_for_key("doc_id", 0)
