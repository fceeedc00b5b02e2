"""Test the models for holdout accuracy, temporal data leakage and robustness to edge-case feeds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from leaktrace import jobs
from leaktrace.days import parse_day, expand_days
from leaktrace.plans.models.behaviour import CLUSTER_FEATURES
from leaktrace.plans.models.sql import (
    DAILY_COUNTS,
    OPEN_CANDIDATES,
    OPEN_ORDERS,
    SOURCE_LABELS,
    SOURCE_PROFILES,
    TRAINING_MEDIANS,
)
from leaktrace.plans.sql import PULLS_CTE
from tests.compare import assert_rows_equal, query, collect_rows
from tests.feeds import make_timestamp, make_series_row, make_order_event
from tests.hostile import generate_fuzz_rows

NEXT_WEEK = expand_days(["20141025"], 0, 6)


@pytest.fixture(params=["hostile", "empty"])
def odd_feeds(request) -> str:
    return request.getfixturevalue(request.param)


def evaluate_roc_auc(scores_df, data_dir: str) -> float:
    labels = pd.DataFrame(
        query(data_dir, SOURCE_LABELS), columns=["src_ip", "ds", "abusive"]
    )
    labelled = scores_df.toArrow().to_pandas().merge(labels)
    return compute_auc_from_ranks(labelled.score, labelled.abusive)


def compute_auc_from_ranks(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    assert min(n_positive, n_negative) >= 100
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_order_risk_meets_calibration_and_auc_thresholds(spark, large_sample):
    labels = pd.DataFrame(
        query(large_sample, OPEN_ORDERS), columns=["order_id", "first_ds", "later_case"]
    )
    labelled = (
        jobs.order_case_risk(spark, large_sample).toArrow().to_pandas().merge(labels)
    )
    latest_orders = labelled[labelled.first_ds == "20141025"]
    assert len(labelled) == len(labels) and labelled.risk.sum() == pytest.approx(
        labelled.later_case.sum(), rel=0.3
    )
    assert (
        compute_auc_from_ranks(labelled.risk, labelled.later_case) >= 0.95
        and compute_auc_from_ranks(latest_orders.risk, latest_orders.later_case) >= 0.83
    )


def test_order_risk_scores_every_open_order_and_reuses_saved_model(
    spark, odd_feeds, out_dir
):
    risks = collect_rows(jobs.order_case_risk(spark, odd_feeds, out_dir))
    assert_rows_equal(
        [row[:2] for row in risks], [row[:2] for row in query(odd_feeds, OPEN_ORDERS)]
    )
    assert all(0 <= risk <= 1 for _, _, risk in risks)
    assert_rows_equal(
        jobs.order_case_risk(spark, odd_feeds, out_dir, refit=False), risks
    )


def test_classifier_meets_holdout_auc_threshold(spark, large_sample):
    assert (
        evaluate_roc_auc(
            jobs.abusive_source_classifier(spark, large_sample), large_sample
        )
        >= 0.93
    )


def test_classifier_scores_every_holdout_source_day(spark, odd_feeds):
    scores = collect_rows(jobs.abusive_source_classifier(spark, odd_feeds))
    expected = query(
        odd_feeds,
        f"WITH {PULLS_CTE} SELECT DISTINCT src_ip, ds FROM pulls WHERE ds >= '20141025'",
    )
    assert_rows_equal([row[:2] for row in scores], expected)
    assert all(0 <= score <= 1 for _, _, score in scores)


def test_classifier_returns_neutral_score_without_labels(spark, feeds):
    scores_df = jobs.abusive_source_classifier(
        spark, feeds(order_events=[make_order_event("x", None, None, event_time=None)])
    )
    assert_rows_equal(scores_df, [("x", "20141027", 0.5)])


@pytest.mark.parametrize("harmless", [0, 3])
def test_classifier_handles_small_perfectly_separable_training_set(
    spark, feeds, harmless
):
    days = ("20141010", "20141027")
    pulls = [
        make_order_event(f"bad{i}", owner, owner, ds, user_id=0)
        for i in range(3)
        for owner in range(9 + i)
        for ds in days
    ]
    pulls += [make_order_event(f"good{i}", i, ds=ds) for i in range(3) for ds in days]
    labels = [(f"bad{i}", True) for i in range(3)] + [
        (f"good{i}", False) for i in range(harmless)
    ]
    verdicts = [
        {"review_id": i, "src_ip": ip, "ds": days[0], "abusive": is_abusive}
        for i, (ip, is_abusive) in enumerate(labels)
    ]
    scores_df = jobs.abusive_source_classifier(
        spark, feeds(order_events=pulls, source_verdicts=verdicts)
    )
    scores = dict(collect_rows(scores_df, "src_ip", "score"))
    assert 0 <= scores["good0"] < scores["bad0"] <= 1


def test_classifier_has_no_temporal_leakage_and_reuses_saved_model(
    spark, feeds, hostile, out_dir
):
    rows = generate_fuzz_rows(seed=1)
    cutoffs = {
        "order_events": "20141027",
        "source_day_monitor": "20141027",
        "source_verdicts": "20141024",
    }
    truncated_feeds = {
        feed: [row for row in rows[feed] if row["ds"] <= day]
        for feed, day in cutoffs.items()
    }
    expected = collect_rows(
        jobs.abusive_source_classifier(spark, hostile, out_dir).where(
            "ds <= '20141027'"
        )
    )
    assert_rows_equal(
        jobs.abusive_source_classifier(spark, feeds(**truncated_feeds)), expected
    )
    unlabelled_dir = feeds(**{**truncated_feeds, "source_verdicts": []})
    assert_rows_equal(
        jobs.abusive_source_classifier(spark, unlabelled_dir, out_dir, refit=False),
        expected,
    )


def test_anomaly_scores_detect_scrapers_without_labels(spark, large_sample):
    assert (
        evaluate_roc_auc(jobs.source_anomaly_scores(spark, large_sample), large_sample)
        >= 0.9
    )


def test_anomaly_scores_cover_both_feeds(spark, odd_feeds):
    scores = collect_rows(
        jobs.source_anomaly_scores(spark, odd_feeds), "src_ip", "ds", "score"
    )
    monitor_sql = "SELECT src_ip, ds FROM source_day_monitor WHERE src_ip IS NOT NULL"
    expected = query(
        odd_feeds, f"WITH {PULLS_CTE} SELECT src_ip, ds FROM pulls UNION {monitor_sql}"
    )
    assert_rows_equal([row[:2] for row in scores], expected)
    assert all(0 <= score < math.inf for _, _, score in scores)


def test_anomaly_scores_report_main_factor(spark, feeds):
    pulls = [
        make_order_event(f"office{i}", i, order)
        for i in range(60)
        for order in range(5 + i % 9)
    ]
    pulls += [
        make_order_event(
            "owl", 99, order, event_time=make_timestamp("20141027", "03:00:00")
        )
        for order in range(9)
    ]
    top_anomaly = (
        jobs.source_anomaly_scores(spark, feeds(order_events=pulls))
        .orderBy("score", ascending=False)
        .first()
    )
    assert (top_anomaly.src_ip, top_anomaly.main_factor) == ("owl", "night_share")


def test_ranker_meets_holdout_top1_accuracy_threshold(spark, large_sample):
    ranks = jobs.leak_app_ranker(spark, large_sample).toArrow().to_pandas()
    verdicts = query(large_sample, "SELECT seller_id, appkey FROM case_verdicts")
    best_ranks = (
        ranks.merge(pd.DataFrame(verdicts, columns=["seller_id", "appkey"]))
        .groupby("seller_id")
        .min()
    )
    assert len(best_ranks) >= 300 and (best_ranks.suspect_rank == 1).mean() >= 0.78


def test_ranker_ranks_all_candidates_of_open_sellers(spark, odd_feeds):
    ranks = jobs.leak_app_ranker(spark, odd_feeds).toArrow().to_pandas()
    assert_rows_equal(
        zip(ranks.seller_id, ranks.appkey, strict=True),
        query(odd_feeds, OPEN_CANDIDATES),
    )
    for _, apps in ranks.sort_values(
        ["probability", "appkey"], ascending=[False, True]
    ).groupby("seller_id"):
        assert apps.probability.sum() == pytest.approx(1)
        assert apps.suspect_rank.tolist() == list(range(1, len(apps) + 1))


def test_ranker_ignores_verdicts_after_training_cutoff(spark, feeds, hostile):
    rows = generate_fuzz_rows(seed=1)
    training_verdicts = [
        verdict
        for verdict in rows["case_verdicts"]
        if verdict["closed_ds"] <= "20141029"
    ]
    actual_df = jobs.leak_app_ranker(
        spark, feeds(case_calls=rows["case_calls"], case_verdicts=training_verdicts)
    )
    assert_rows_equal(actual_df, collect_rows(jobs.leak_app_ranker(spark, hostile)))


def test_clusters_converge_with_low_inertia(spark, sample):
    sources = jobs.source_behaviour_clusters(spark, sample).toArrow().to_pandas()
    features = sources[list(CLUSTER_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(sources.cluster_id).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (squared_distances.argmin(axis=1) == sources.cluster_id).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(sources)), sources.cluster_id].sum()
        <= 0.35 * (scaled.to_numpy() ** 2).sum()
    )


def test_cluster_source_profiles_match_sql(spark, odd_feeds):
    assert_rows_equal(
        jobs.source_behaviour_clusters(spark, odd_feeds).drop("cluster_id"),
        query(odd_feeds, SOURCE_PROFILES),
    )


def test_identical_sources_form_one_cluster(spark, feeds):
    pulls = [
        make_order_event(source, 1, order) for source in "xyz" for order in range(5)
    ]
    assert (
        collect_rows(
            jobs.source_behaviour_clusters(spark, feeds(order_events=pulls)),
            "cluster_id",
        )
        == [(0,)] * 3
    )


def test_forecast_outperforms_median_baseline_on_holdout_week(spark, sample):
    forecasts = {
        row[:2]: row[2]
        for row in collect_rows(jobs.source_volume_forecast(spark, sample))
    }
    medians = dict(query(sample, TRAINING_MEDIANS))
    counts = query(sample, DAILY_COUNTS)
    holdout = [
        (n, forecasts[ip, day], medians[ip])
        for ip, day, n in counts
        if (ip, day) in forecasts
    ]
    actual, forecast, median = np.log1p(holdout).T
    assert (
        len(medians) >= 100
        and abs(forecast - actual).mean() <= 0.8 * abs(median - actual).mean()
    )


def test_forecast_covers_full_week_for_each_regular_source(spark, odd_feeds):
    forecasts = collect_rows(jobs.source_volume_forecast(spark, odd_feeds))
    expected = [
        (ip, day) for ip, _ in query(odd_feeds, TRAINING_MEDIANS) for day in NEXT_WEEK
    ]
    assert_rows_equal([row[:2] for row in forecasts], expected)
    assert all(0 <= forecast < math.inf for _, _, forecast in forecasts)


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_rows(spark, feeds):
    def get_seasonal_volume(day: str) -> int:
        return 60 if parse_day(day).weekday() >= 5 else 100

    series = [
        make_series_row("x", str(get_seasonal_volume(day)), day)
        for day in expand_days(["20141024"], -20, 0)
    ]
    series += [make_series_row("x", "9999", day) for day in NEXT_WEEK]
    forecasts_df = jobs.source_volume_forecast(spark, feeds(source_day_series=series))
    assert_rows_equal(
        forecasts_df, [("x", day, float(get_seasonal_volume(day))) for day in NEXT_WEEK]
    )
