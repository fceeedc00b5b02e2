"""Sessionize pulls by source IP.

The state holds the sessions and the distinct IDs counted in each. A batch adds only IDs that are new to their
session, so the cost of extending a session depends on the batch size, even for a gateway's unbounded session.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, zeroifnull

from leaktrace.functions.times import seconds_between, interval_since_epoch, time_bucket
from leaktrace.operators.joins import skew_join
from leaktrace.plans.flow.pulls import filter_web_pulls
from leaktrace.session import run_concurrently
from leaktrace.settings import WEB_CHANNEL, Channel
from leaktrace.sources.feeds import stream_feed
from leaktrace.sources.merged_table import KeyedTable, MergedState, StagedChanges
from leaktrace.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from leaktrace.sources.workspace import (
    materialize,
    materialize_with_metric,
    resolve_output_dir,
)
from leaktrace.streaming.runner import AVAILABLE_NOW, Pace, run_stream

SESSION_KEYS = ("src_ip", "session")
_SESSION_FIELDS = (
    ("src_ip", STRING, "address that pulled orders"),
    (
        "session",
        LONG,
        "name of the session: the second at which it was first seen to start",
    ),
)

SESSIONS = KeyedTable(
    "sessions",
    build_schema(
        *_SESSION_FIELDS,
        ("session_start", TIMESTAMP_NTZ, "first pull"),
        ("session_end", TIMESTAMP_NTZ, "last pull so far"),
        ("pulls", LONG, "distinct log records"),
        ("orders", LONG, "distinct orders"),
        ("owners", LONG, "distinct sellers"),
    ),
    SESSION_KEYS,
)

# One table per distinct-count column of a session, named after that column and holding the IDs counted so far.
COUNTED_ID_TABLES = [
    KeyedTable(
        count_col,
        build_schema((id_col, LONG, "a counted id"), *_SESSION_FIELDS),
        (id_col, *SESSION_KEYS),
    )
    for count_col, id_col in (
        ("pulls", "event_id"),
        ("orders", "order_id"),
        ("owners", "owner_id"),
    )
]


def _assign_merged_sessions(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign a session ID to each interval. When stored sessions merge, keep the ID of the one with the most pulls."""
    time_window = Window.partitionBy("src_ip").orderBy("session_start", "slot")
    max_previous_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = seconds_between(max_previous_end, "session_start") <= gap_seconds
    largest_session_id = F.max(struct("pulls", "earlier")).over(
        Window.partitionBy("src_ip", "opening")
    )["earlier"]
    return (
        intervals.withColumn(
            "opening", when(is_within_gap, None).otherwise(col("session_start"))
        )
        .withColumn("opening", F.max("opening").over(time_window))
        .withColumn(
            "session",
            coalesce(largest_session_id, interval_since_epoch("opening").cast("long")),
        )
    )


def _stage_id_changes(
    state: MergedState, table: KeyedTable, pulls: DataFrame, ended: DataFrame | None
) -> StagedChanges:
    """Stage inserts for IDs new to their session, and deletes for IDs of the ``ended`` sessions merged into others."""
    candidate_ids = pulls.select(*table.keys).filter(col(table.keys[0]).isNotNull())
    removed_ids = candidate_ids.limit(0)
    if ended is not None:
        removed_ids = state.lookup(table, ended.select(*SESSION_KEYS))
        reassigned_ids = skew_join(removed_ids, ended, SESSION_KEYS).withColumn(
            "session", col("successor")
        )
        candidate_ids = candidate_ids.unionByName(reassigned_ids.select(*table.keys))
    ids = candidate_ids.withColumn("removed", lit(False)).unionByName(
        removed_ids.withColumn("removed", lit(True))
    )
    ids = ids.unionByName(state.lookup(table, candidate_ids), allowMissingColumns=True)
    is_counted = col("removed").isNull()
    # A single sort drops duplicates and already counted IDs, and leaves the remaining rows in storage order.
    row_number = F.row_number().over(
        Window.partitionBy(*table.keys).orderBy(is_counted.desc())
    )
    return state.stage(
        table,
        ids.withColumn("place", row_number).filter((col("place") == 1) & ~is_counted),
    )


def extend_sessions(state: MergedState, gap_seconds: int, batch: DataFrame) -> None:
    """Merge a batch of pulls into sessions, where consecutive pulls are at most ``gap_seconds`` apart.

    Pulls in the same ``gap_seconds`` time bucket always share a session, so only each bucket's min and max timestamps
    are sorted with the stored sessions. This sorts a few dozen rows per source IP and day instead of every pull.
    """
    pulls = materialize(
        batch.withColumn("slot", time_bucket("event_time", gap_seconds))
    )
    bounds = F.min("event_time").alias("session_start"), F.max("event_time").alias(
        "session_end"
    )
    buckets = pulls.groupBy("src_ip", "slot").agg(*bounds)
    earliest_starts = buckets.groupBy("src_ip").agg(
        F.min("session_start").alias("since")
    )
    stored_sessions = skew_join(
        state.lookup(SESSIONS, pulls.select("src_ip")), earliest_starts, ["src_ip"]
    )
    candidate_sessions = stored_sessions.filter(
        seconds_between("session_end", "since") <= gap_seconds
    ).drop("since")
    intervals = buckets.unionByName(
        candidate_sessions.withColumnRenamed("session", "earlier"),
        allowMissingColumns=True,
    )
    is_superseded = col("earlier") != col("session")
    intervals, merge_count = materialize_with_metric(
        _assign_merged_sessions(intervals, gap_seconds), count_if(is_superseded)
    )

    superseded = intervals.filter(is_superseded).selectExpr(
        "src_ip", "earlier AS session", "session AS successor"
    )
    sessionized_pulls = materialize(
        skew_join(
            pulls, intervals.select(*SESSION_KEYS, "slot"), ["src_ip", "slot"]
        ).drop("slot", "event_time")
    )
    staging_tasks = [
        partial(
            _stage_id_changes,
            state,
            table,
            sessionized_pulls,
            superseded if merge_count else None,
        )
        for table in COUNTED_ID_TABLES
    ]
    changes = dict(
        zip(
            COUNTED_ID_TABLES, run_concurrently(state.spark, staging_tasks), strict=True
        )
    )

    partial_counts = intervals.withColumns(
        {
            table.name: when(~is_superseded, col(table.name))
            for table in COUNTED_ID_TABLES
        }
    )
    for table, id_changes in changes.items():
        increments = id_changes.rows.filter(~col("removed")).select(
            *SESSION_KEYS, lit(1).alias(table.name)
        )
        partial_counts = partial_counts.unionByName(
            increments, allowMissingColumns=True
        )
    sessions = partial_counts.groupBy(*SESSION_KEYS).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(
            zeroifnull(F.sum(table.name)).alias(table.name)
            for table in COUNTED_ID_TABLES
        ),
        lit(False).alias("removed"),
    )
    if merge_count:
        sessions = sessions.unionByName(
            superseded.select(*SESSION_KEYS, lit(True).alias("removed")),
            allowMissingColumns=True,
        )
    state.merge({SESSIONS: sessions, **changes})


def stream_source_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = 30 * 60,
    channel: Channel = WEB_CHANNEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sessions per source IP to distinguish scraping bursts from ordinary visits.

    Open sessions are also stored, and a late pull can merge two sessions. Returns the stored sessions.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    state = MergedState(spark, f"{out_dir}/source_sessions")
    pulls = filter_web_pulls(
        stream_feed(spark, data_dir, "order_events", pace.files_per_batch), channel
    )
    timestamped_pulls = pulls.filter(col("event_time").isNotNull())
    timestamped_pulls = timestamped_pulls.select(
        "src_ip", "event_time", "event_id", "order_id", "owner_id"
    )
    process_batch = partial(extend_sessions, state, gap_seconds)
    run_stream(
        timestamped_pulls,
        out_dir,
        "source_sessions",
        process_batch,
        pace,
        gap_seconds=gap_seconds,
        channel=channel,
    )
    return state.read(SESSIONS).drop("session")
