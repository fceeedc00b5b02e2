"""Test that order risk features match the reference SQL and that intermediate tables stay small."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from leaktrace import jobs
from leaktrace.plans.models import order_risk
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import get_checkpoint_root
from tests.compare import assert_rows_equal, query, collect_rows
from tests.feeds import make_case_call, make_order_event

DAYS = ["20141019", "20141025"]
EVIDENCE_SQL = """
WITH reads AS (SELECT DISTINCT * FROM order_events WHERE ds <= '{day}' AND order_id IS NOT NULL),
orders AS (
    SELECT order_id, min(ds) AS first_ds, count(*) AS n_reads, count(*) FILTER (user_id <> owner_id) AS n_foreign,
           date_diff('day', strptime(min(ds), '%Y%m%d'), strptime('{day}', '%Y%m%d')) AS age,
           coalesce(order_id IN (SELECT order_id FROM case_calls WHERE ds <= '{day}'), false)::int AS cases
    FROM reads GROUP BY order_id),
weighted AS (SELECT *, pow(0.5, age / 5) AS weight, avg(cases) OVER (PARTITION BY age) AS usual FROM orders),
involved AS (
    SELECT order_id, 'seller' AS witness, owner_id, NULL AS dst_addr FROM reads
    UNION SELECT order_id, 'reader', NULL, dst_addr FROM reads
    UNION SELECT order_id, 'pairing', owner_id, dst_addr FROM reads),
records AS (
    SELECT *, (sum(weight * cases) OVER who + 1) / (sum(weight * usual) OVER who + 1) AS excess
    FROM involved JOIN weighted USING (order_id) WINDOW who AS (PARTITION BY witness, owner_id, dst_addr))
SELECT order_id, first_ds, age, n_reads, n_foreign, max(excess) FILTER (witness = 'seller'),
       max(excess) FILTER (witness = 'reader'), max(excess) FILTER (witness = 'pairing')
FROM records WHERE cases = 0 GROUP BY ALL
"""


def build_order_links(spark, data_dir: str):
    events_df, calls_df = (
        read_feed(spark, data_dir, name) for name in ("order_events", "case_calls")
    )
    return order_risk.materialize_order_links(events_df, calls_df, DAYS)


def test_intermediate_tables_have_low_write_amplification(spark, feeds):
    events = [
        make_order_event(
            f"reader{(order + offset) % 40}",
            order % 7,
            order,
            f"201410{10 + order % 9}",
        )
        for order in range(200)
        for offset in range(10)
    ]
    calls = [
        make_case_call(order % 7, "app", order, f"201410{18 + order % 7}")
        for order in range(0, 200, 5)
    ]
    checkpoint_root = Path(get_checkpoint_root(spark))
    files_before = set(checkpoint_root.glob("*/scratch-*/*.parquet"))
    assert (
        jobs.order_case_risk(
            spark, feeds(order_events=events, case_calls=calls)
        ).count()
        == 160
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(checkpoint_root.glob("*/scratch-*/*.parquet")) - files_before
    )
    assert 0 < rows_written < 1.2 * len(events)


@pytest.mark.parametrize(
    "crowded_rows", [1_000, 6, 0], ids=["none_crowded", "some_crowded", "all_crowded"]
)
def test_features_are_point_in_time_and_count_each_order_once(
    spark, feeds, monkeypatch, crowded_rows
):
    monkeypatch.setattr(order_risk, "CROWDED_ROWS", crowded_rows)
    choice = random.Random(1).choice
    orders = [None, *range(120)]
    sellers = [None, *range(4)]
    readers = [None, "", "a", "A", "b"]
    days = [f"201410{day}" for day in range(14, 29)]
    events = [
        make_order_event(
            choice(readers),
            choice(sellers),
            choice(orders),
            choice(days),
            user_id=choice(sellers),
        )
        for _ in range(800)
    ]
    calls = [
        make_case_call(1, "app", order, choice(days))
        for order in [None, 999, *(choice(orders) for _ in range(60))]
    ]
    data_dir = feeds(order_events=events + events[::7], case_calls=calls + calls[::3])
    links_df = build_order_links(spark, data_dir)
    for day in DAYS:
        assert_rows_equal(
            order_risk.open_orders(links_df, day),
            query(data_dir, EVIDENCE_SQL.format(day=day)),
        )


def test_skewed_order_is_distributed_across_tasks(
    spark, feeds, monkeypatch, configure, many_tasks
):
    monkeypatch.setattr(order_risk, "CROWDED_ROWS", 100)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    links_df = build_order_links(
        spark,
        feeds(
            order_events=[
                make_order_event(f"reader{n}", 1, 1, "20141018") for n in range(2_000)
            ]
        ),
    )
    rows_per_file = [
        row_count
        for (row_count,) in collect_rows(
            links_df.groupBy(col("_metadata.file_name")).count(), "count"
        )
    ]
    assert sum(rows_per_file) == 2_000 and max(rows_per_file) < 1_000
