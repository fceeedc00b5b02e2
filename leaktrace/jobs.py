"""Job registry. Each job is called as ``job(spark, data_dir)`` and returns a DataFrame."""

from leaktrace.plans.apps.alert import (
    app_alert_backfill,
    app_alert_changes,
    app_alert_reasons,
    app_case_alert,
    app_growth_flags,
    app_level_flags,
    app_share_growth_full,
)
from leaktrace.plans.apps.snapshots import (
    app_day_report_build,
    app_leak_onset,
    app_report_snapshot_diff,
)
from leaktrace.plans.blame.by_seller import (
    posterior_by_seller_id,
    posterior_daily_chain,
    posterior_walk_forward,
)
from leaktrace.plans.blame.daily import (
    seller_app_orders,
    seller_app_posterior,
    seller_app_prior,
    seller_app_weights,
    seller_call_totals,
    seller_case_shares,
)
from leaktrace.plans.blame.estimates import (
    call_delay_quantiles,
    seller_app_prior_estimate,
)
from leaktrace.plans.blame.incremental import prior_incremental_refresh
from leaktrace.plans.blame.nicks import seller_nick_history
from leaktrace.plans.blame.overlap import (
    app_pair_overlap,
    case_cover_apps,
    leak_share_em,
)
from leaktrace.plans.blame.smoothing import prior_smoothing_fit
from leaktrace.plans.blame.suspects import (
    alerted_app_sellers,
    app_suspicion_ranking,
    new_app_spread,
    posterior_backtest,
)
from leaktrace.plans.cases.evidence import case_evidence_export
from leaktrace.plans.cases.nowcast import case_count_nowcast
from leaktrace.plans.cases.screening import seller_leak_screening
from leaktrace.plans.daily_run import daily_risk_run
from leaktrace.plans.flow.backtest import flow_level_sweep, flow_rule_backtest
from leaktrace.plans.flow.cases import (
    case_order_last_pull,
    reported_source_exposure,
    source_case_rate,
)
from leaktrace.plans.flow.estimates import (
    heavy_order_readers,
    source_weekly_reach_estimate,
)
from leaktrace.plans.flow.incidents import source_alert_episodes, source_robust_outliers
from leaktrace.plans.flow.incremental import (
    source_seller_registry_merge,
    source_series_upsert,
)
from leaktrace.plans.flow.monitor import (
    account_flow_alert,
    source_monitor_build,
    subnet_flow_rollup,
)
from leaktrace.plans.flow.new_sellers import (
    new_source_seller_pairs,
    seller_new_source_alert,
    source_new_owner_counts,
    source_seller_turnover,
)
from leaktrace.plans.flow.report import (
    order_flow_backfill,
    order_flow_from_events,
    order_flow_report,
    source_growth_vs_baseline,
    source_new_owner_ratios,
    source_trailing_peak,
)
from leaktrace.plans.location.cities import (
    city_device_distribution,
    city_move_flows,
    device_home_city,
)
from leaktrace.plans.location.current_city import device_current_city_upsert
from leaktrace.plans.location.export import device_city_export
from leaktrace.plans.location.loading import location_log_load
from leaktrace.plans.models.app_ranker import leak_app_ranker
from leaktrace.plans.models.behaviour import source_behaviour_clusters
from leaktrace.plans.models.forecast import source_volume_forecast
from leaktrace.plans.models.order_risk import order_case_risk
from leaktrace.plans.models.source_scores import (
    abusive_source_classifier,
    source_anomaly_scores,
)
from leaktrace.plans.networks.campaigns import case_campaign_communities
from leaktrace.plans.networks.sources import (
    abuse_risk_propagation,
    lookalike_sources,
    source_account_rings,
    source_seller_dense_core,
)
from leaktrace.plans.quality.feeds import (
    case_key_conflicts,
    feed_volume_check,
    flow_feed_reconciliation,
    late_arrival_profile,
)
from leaktrace.plans.quality.reports import app_report_validation
from leaktrace.plans.upkeep import catalog_table_publish, event_log_compaction
from leaktrace.streaming.cases import stream_case_pull_match, stream_seller_top_suspect
from leaktrace.streaming.landing import stream_device_city_pairs, stream_event_landing
from leaktrace.streaming.sessions import stream_source_sessions
from leaktrace.streaming.source_alerts import (
    stream_baseline_breach,
    stream_new_seller_alerts,
    stream_source_level_alerts,
)
from leaktrace.streaming.windows import stream_app_share_windows

__all__ = [
    "abuse_risk_propagation",
    "abusive_source_classifier",
    "account_flow_alert",
    "alerted_app_sellers",
    "app_alert_backfill",
    "app_alert_changes",
    "app_alert_reasons",
    "app_case_alert",
    "app_day_report_build",
    "app_growth_flags",
    "app_leak_onset",
    "app_level_flags",
    "app_pair_overlap",
    "app_report_snapshot_diff",
    "app_report_validation",
    "app_share_growth_full",
    "app_suspicion_ranking",
    "call_delay_quantiles",
    "case_campaign_communities",
    "case_count_nowcast",
    "case_cover_apps",
    "case_evidence_export",
    "case_key_conflicts",
    "case_order_last_pull",
    "catalog_table_publish",
    "city_device_distribution",
    "city_move_flows",
    "daily_risk_run",
    "device_city_export",
    "device_current_city_upsert",
    "device_home_city",
    "event_log_compaction",
    "feed_volume_check",
    "flow_feed_reconciliation",
    "flow_level_sweep",
    "flow_rule_backtest",
    "heavy_order_readers",
    "late_arrival_profile",
    "leak_app_ranker",
    "leak_share_em",
    "location_log_load",
    "lookalike_sources",
    "new_app_spread",
    "new_source_seller_pairs",
    "order_case_risk",
    "order_flow_backfill",
    "order_flow_from_events",
    "order_flow_report",
    "posterior_backtest",
    "posterior_by_seller_id",
    "posterior_daily_chain",
    "posterior_walk_forward",
    "prior_incremental_refresh",
    "prior_smoothing_fit",
    "reported_source_exposure",
    "seller_app_orders",
    "seller_app_posterior",
    "seller_app_prior",
    "seller_app_prior_estimate",
    "seller_app_weights",
    "seller_call_totals",
    "seller_case_shares",
    "seller_leak_screening",
    "seller_new_source_alert",
    "seller_nick_history",
    "source_account_rings",
    "source_alert_episodes",
    "source_anomaly_scores",
    "source_behaviour_clusters",
    "source_case_rate",
    "source_growth_vs_baseline",
    "source_monitor_build",
    "source_new_owner_counts",
    "source_new_owner_ratios",
    "source_robust_outliers",
    "source_seller_dense_core",
    "source_seller_registry_merge",
    "source_seller_turnover",
    "source_series_upsert",
    "source_trailing_peak",
    "source_volume_forecast",
    "source_weekly_reach_estimate",
    "stream_app_share_windows",
    "stream_baseline_breach",
    "stream_case_pull_match",
    "stream_device_city_pairs",
    "stream_event_landing",
    "stream_new_seller_alerts",
    "stream_seller_top_suspect",
    "stream_source_level_alerts",
    "stream_source_sessions",
    "subnet_flow_rollup",
]
