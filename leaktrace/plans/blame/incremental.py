"""Incremental updates to the priors without rescanning the case history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from leaktrace.days import RunDays
from leaktrace.operators.shares import SHARE_TYPE, with_group_share
from leaktrace.plans.blame.calls import SELLER_APP_KEYS, filter_valid_calls
from leaktrace.settings import CALLS_INITIAL_LOAD_CUTOFF, RUN_DAYS
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.merged_table import KeyedTable, MergedState
from leaktrace.sources.progress import merge_changed_partitions
from leaktrace.sources.schemas import LONG, STRING, build_schema
from leaktrace.sources.workspace import materialize, resolve_output_dir

RUNNING_PRIOR_SCHEMA = build_schema(
    ("seller_id", LONG, "seller with case orders"),
    ("appkey", STRING, "app that read them"),
    ("app_orders", LONG, "distinct case orders of the seller that the app read"),
    ("seller_total", LONG, "sum of those counts over the seller's apps"),
    ("prior", SHARE_TYPE, "their quotient"),
)

COUNTED_CALLS_SCHEMA = build_schema(
    ("seller_id", LONG, "seller of the order"),
    ("appkey", STRING, "app that read it"),
    ("order_id", LONG, "the order"),
)

RUNNING_PRIOR = KeyedTable("prior", RUNNING_PRIOR_SCHEMA, tuple(SELLER_APP_KEYS))
# Order ids mostly increase over time, so a lookup can prune most of this table using the batch's id range.
COUNTED_CALLS = KeyedTable(
    "counted_calls", COUNTED_CALLS_SCHEMA, ("order_id", *SELLER_APP_KEYS)
)


def refresh_prior(state: MergedState, case_calls: DataFrame) -> None:
    """Upsert the priors of the sellers in a batch of calls, skipping calls that were already counted."""
    batch_calls = filter_valid_calls(case_calls).select(*COUNTED_CALLS.keys).distinct()
    new_calls = materialize(
        batch_calls.join(
            state.lookup(COUNTED_CALLS, batch_calls), batch_calls.columns, "left_anti"
        )
    )
    counts = (
        state.lookup(RUNNING_PRIOR, new_calls.select("seller_id"))
        .select(*SELLER_APP_KEYS, "app_orders")
        .unionByName(new_calls.select(*SELLER_APP_KEYS, lit(1).alias("app_orders")))
        .groupBy(*SELLER_APP_KEYS)
        .agg(F.sum("app_orders").alias("app_orders"))
    )
    priors = with_group_share(
        counts, ["seller_id"], "app_orders", "prior"
    ).withColumnRenamed("total", "seller_total")
    state.merge({RUNNING_PRIOR: priors, COUNTED_CALLS: new_calls})


def prior_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_until: str = CALLS_INITIAL_LOAD_CUTOFF,
    days: RunDays = RUN_DAYS,
) -> DataFrame:
    """Update the stored priors through the base day, one partition at a time; the result matches a full recompute.

    Partitions up to ``first_load_until`` form a single initial load. A partition merged by an earlier run is
    reprocessed only if it has since received new rows.
    """
    state = MergedState(spark, f"{resolve_output_dir(spark, out_dir)}/running_prior")
    feed = read_feed(spark, data_dir, "case_calls")
    merge_changed_partitions(
        feed,
        "ds",
        partial(refresh_prior, state),
        state.path,
        {},
        first_load_until,
        days.base,
    )
    return state.read(RUNNING_PRIOR)
