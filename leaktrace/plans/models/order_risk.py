"""Predicting which orders will be reported in fraud cases, so that their buyers can be warned in advance."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from leaktrace.days import RunDays, parse_day, shift_day
from leaktrace.functions.times import day_to_int, earliest_day, int_to_date
from leaktrace.operators.joins import skew_join, with_membership, with_totals
from leaktrace.operators.learning import LogisticModel
from leaktrace.session import run_concurrently
from leaktrace.settings import RUN_DAYS
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
)

# Grouping keys for an order's case history features: by seller, by reader, and by seller-reader pair.
RISK_GROUP_KEYS = {
    "seller": ("owner_id",),
    "reader": ("reader_id",),
    "pairing": ("owner_id", "reader_id"),
}
# Smoothing pseudocount added to both the observed and the expected cases of each group.
PRIOR_CASES = 1.0
# Leaks start and stop, so an order's weight in the case history decays exponentially with its age.
HALF_LIFE_DAYS = 5
# Ages below this are one-hot encoded, as risk varies from day to day at first and smoothly afterwards.
RECENT_ORDER_DAYS = 4
# Cases are rare, so the default regularization would shrink all predictions towards the mean.
REG_PARAM = 2e-5
# Orders with more log rows than this are treated as skewed and spread across tasks. This does not affect results.
CROWDED_ROWS = 100_000


def risk_features() -> dict[str, Column]:
    """Return the model's feature expressions over the output of :func:`open_orders`."""
    age = col("age")
    features = {
        f"age_{days}": (age == days).cast("double") for days in range(RECENT_ORDER_DAYS)
    }
    features |= {
        "days_open": least(age, lit(30)),
        "log_reads": F.log("reads"),
        "log_foreign": log1p("foreign"),
    }
    for group in RISK_GROUP_KEYS:
        log_ratio = zeroifnull(F.log(group))
        features |= {
            f"{group}_excess": log_ratio,
            f"{group}_above": greatest(log_ratio, lit(0)),
        }
    return features


def _aggregate_links(log: DataFrame, days: Collection[str]) -> DataFrame:
    """Deduplicate reads and case listings and aggregate them by order, seller and reader.

    A listing has no reader and produces a row with a null ``since``.
    """
    counts = []
    for day in days:
        is_known = col("read_on") <= int(day)
        counts += [
            count_if(is_known).alias(f"reads_{day}"),
            count_if(is_known & log.foreign).alias(f"foreign_{day}"),
        ]
    grouped = log.distinct().groupBy("order_id", *RISK_GROUP_KEYS["pairing"])
    return grouped.agg(
        F.min("read_on").alias("since"), F.min("listed_on").alias("listed_on"), *counts
    )


def _with_window_totals(
    rows: DataFrame, keys: list[str], **totals: Column
) -> DataFrame:
    return rows.withColumns(
        {name: total.over(Window.partitionBy(*keys)) for name, total in totals.items()}
    )


def _with_order_attributes(
    ties: DataFrame, add_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Add the order's ``first_day`` and ``case_day`` and the ``first_of_*`` flags to each link.

    ``add_totals`` adds a group's aggregates to its rows.
    """
    was_read = col("since").isNotNull()
    sort_key = when(was_read, struct("since", *RISK_GROUP_KEYS["pairing"]))
    ties = add_totals(
        ties, ["order_id", *RISK_GROUP_KEYS["seller"]], first_of_seller=F.min(sort_key)
    )
    ties = add_totals(
        ties, ["order_id", *RISK_GROUP_KEYS["reader"]], first_of_reader=F.min(sort_key)
    )
    ties = add_totals(
        ties,
        ["order_id"],
        first_of_order=F.min(sort_key),
        first_day=F.min("since"),
        case_day=F.min("listed_on"),
    )
    flags = {
        name: col(name) == sort_key
        for name in ("first_of_seller", "first_of_reader", "first_of_order")
    }
    return ties.filter(was_read).withColumns(flags).drop("listed_on")


def materialize_order_links(
    events: DataFrame, calls: DataFrame, days: Collection[str]
) -> DataFrame:
    """Materialize one link per order, seller and reader, for :func:`open_orders` to query as of any of ``days``.

    Each link holds its first read day (``since``), its cumulative read counts as of each day, and its order's
    ``first_day`` and ``case_day``. An order's earliest link is flagged overall, per seller and per reader, so that
    on any day the order is counted once in each group.
    """
    in_scope = (col("ds") <= max(days)) & col("order_id").isNotNull()
    reads = events.filter(in_scope).select(
        "event_id",
        "order_id",
        "owner_id",
        xxhash64("dst_addr").alias("reader_id"),
        day_to_int("ds").alias("read_on"),
        (col("user_id") != col("owner_id")).alias("foreign"),
    )
    listings = (
        calls.filter(in_scope)
        .groupBy("order_id")
        .agg(F.min(day_to_int("ds")).alias("listed_on"))
    )
    log = reads.unionByName(listings, allowMissingColumns=True)
    skewed_orders, skewed_count = materialize_with_count(
        reads.groupBy("order_id")
        .count()
        .filter(col("count") > CROWDED_ROWS)
        .select("order_id")
    )
    unskewed_log = (
        skew_join(log, skewed_orders, ["order_id"], "left_anti")
        if skewed_count
        else log
    )
    # Every grouping and window here is keyed by order_id, so they all reuse this one shuffle.
    links = _with_order_attributes(
        _aggregate_links(unskewed_log.repartition("order_id"), days),
        _with_window_totals,
    )
    if skewed_count:
        skewed_links = materialize(
            _aggregate_links(
                skew_join(log, skewed_orders, ["order_id"], "left_semi"), days
            )
        )
        links = links.unionByName(_with_order_attributes(skewed_links, with_totals))
    return materialize(links)


def open_orders(ties: DataFrame, day: str) -> DataFrame:
    """Return the orders not reported by the end of ``day``, using only data available at that time.

    ``ties`` is the output of :func:`materialize_order_links`. Each risk group's column holds the order's highest
    ratio of observed to expected cases, where the expectation is based on orders of the same ages.
    """
    age = datediff(lit(parse_day(day)), int_to_date("first_day"))
    is_case = coalesce(col("case_day") <= int(day), lit(False))
    cases = is_case.cast("double")
    weight = F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    known_links = ties.filter(col("since") <= int(day))
    base_rates = (
        known_links.filter("first_of_order")
        .groupBy("first_day")
        .agg(age.alias("age"), avg(cases).alias("usual"))
    )
    enriched = skew_join(known_links, materialize(base_rates), ["first_day"])
    case_ratio = (F.sum(weight * cases) + PRIOR_CASES) / (
        F.sum(weight * col("usual")) + PRIOR_CASES
    )

    # Join the reader and seller ratios to the pair ratios first, so the much larger link table is joined only once.
    ratios = enriched.groupBy(*RISK_GROUP_KEYS["pairing"]).agg(
        case_ratio.alias("pairing")
    )
    for group in ("reader", "seller"):
        group_ratios = (
            enriched.filter(f"first_of_{group}")
            .groupBy(*RISK_GROUP_KEYS[group])
            .agg(case_ratio.alias(group))
        )
        ratios = skew_join(ratios, group_ratios, RISK_GROUP_KEYS[group])
    orders = skew_join(
        known_links.filter(~is_case), ratios, RISK_GROUP_KEYS["pairing"]
    ).groupBy("order_id")
    return orders.agg(
        earliest_day("first_day").alias("first_ds"),
        F.max(age).alias("age"),
        *(F.sum(f"{metric}_{day}").alias(metric) for metric in ("reads", "foreign")),
        *(F.max(group).alias(group) for group in RISK_GROUP_KEYS),
    )


def order_risk_model(spark: SparkSession, out_dir: str) -> LogisticModel:
    """Return the persisted model that predicts whether an open order will be reported."""
    return LogisticModel(spark, f"{out_dir}/order_risk_model")


def order_case_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: RunDays = RUN_DAYS,
    horizon_days: int = 6,
    refit: bool = True,
) -> DataFrame:
    """Predict the probability that each order still open on the base day is reported within ``horizon_days``.

    The model is trained on the orders that were open ``horizon_days`` earlier, whose outcomes are now known.
    Scoring always uses the persisted model; if ``refit`` is false, the model from an earlier run is reused.
    """
    events = read_feed(spark, data_dir, "order_events")
    calls = read_feed(spark, data_dir, "case_calls")
    model = order_risk_model(spark, resolve_output_dir(spark, out_dir))
    training_day = shift_day(days.base, -horizon_days)
    links = materialize_order_links(events, calls, sorted({training_day, days.base}))

    def fit() -> None:
        training_orders = open_orders(links, training_day)
        examples = with_membership(
            training_orders,
            calls.filter(col("ds") <= days.base),
            ["order_id"],
            "reported",
        )
        model.fit(
            materialize(examples).withColumns(risk_features()),
            list(risk_features()),
            "reported",
            REG_PARAM,
        )

    current_orders, *_ = run_concurrently(
        spark, [partial(open_orders, links, days.base), *([fit] if refit else [])]
    )
    return current_orders.withColumns(risk_features()).select(
        "order_id", "first_ds", model.probability().alias("risk")
    )
