"""Map jobs to their reference SQL statements, where available."""

from leaktrace import jobs
from leaktrace.plans import daily_sql
from leaktrace.plans.apps import sql as apps
from leaktrace.plans.blame import sql as blame
from leaktrace.plans.cases import sql as cases
from leaktrace.plans.flow import sql as flow
from leaktrace.plans.location import sql as location
from leaktrace.plans.networks import sql as networks
from leaktrace.plans.quality import sql as quality
from leaktrace.streaming import sql as streaming

SQL_BY_JOB = {
    jobs.daily_risk_run: daily_sql.DAILY_ROW_COUNTS,
    jobs.catalog_table_publish: daily_sql.CATALOG_PARTITIONS,
    jobs.case_evidence_export: cases.CASE_EVIDENCE,
    jobs.seller_leak_screening: cases.SELLER_LEAK_SCREENING,
    jobs.case_count_nowcast: cases.CASE_COUNT_NOWCAST,
    jobs.device_city_export: location.DEVICE_CITY_EXPORT,
    jobs.location_log_load: location.LOCATION_LOG_LOAD,
    jobs.city_device_distribution: location.CITY_DEVICE_DISTRIBUTION,
    jobs.device_home_city: location.DEVICE_HOME_CITY,
    jobs.city_move_flows: location.CITY_MOVE_FLOWS,
    jobs.device_current_city_upsert: location.DEVICE_CURRENT_CITY,
    jobs.app_case_alert: apps.APP_CASE_ALERT,
    jobs.app_alert_backfill: apps.APP_ALERT_BACKFILL,
    jobs.app_alert_changes: apps.APP_ALERT_CHANGES,
    jobs.app_alert_reasons: apps.APP_ALERT_REASONS,
    jobs.app_level_flags: apps.APP_LEVEL_FLAGS,
    jobs.app_growth_flags: apps.APP_GROWTH_FLAGS,
    jobs.app_share_growth_full: apps.APP_SHARE_GROWTH_FULL,
    jobs.app_day_report_build: apps.APP_DAY_REPORT,
    jobs.app_report_snapshot_diff: apps.APP_REPORT_SNAPSHOT_DIFF,
    jobs.app_leak_onset: apps.APP_LEAK_ONSET,
    jobs.seller_app_orders: blame.SELLER_APP_ORDERS,
    jobs.seller_call_totals: blame.SELLER_CALL_TOTALS,
    jobs.seller_case_shares: blame.SELLER_CASE_SHARES,
    jobs.seller_app_prior: blame.SELLER_APP_PRIOR,
    jobs.seller_app_weights: blame.SELLER_APP_WEIGHTS,
    jobs.seller_app_posterior: blame.SELLER_APP_POSTERIOR,
    jobs.prior_incremental_refresh: blame.RUNNING_PRIOR,
    jobs.posterior_by_seller_id: blame.POSTERIOR_BY_SELLER_ID,
    jobs.posterior_walk_forward: blame.POSTERIOR_WALK_FORWARD,
    jobs.app_suspicion_ranking: blame.APP_SUSPICION_RANKING,
    jobs.alerted_app_sellers: blame.ALERTED_APP_SELLERS,
    jobs.new_app_spread: blame.NEW_APP_SPREAD,
    jobs.posterior_backtest: blame.POSTERIOR_BACKTEST,
    jobs.seller_nick_history: blame.SELLER_NICK_HISTORY,
    jobs.app_pair_overlap: blame.APP_PAIR_OVERLAP,
    jobs.prior_smoothing_fit: blame.SMOOTHED_PRIORS,
    jobs.source_account_rings: networks.ACCOUNT_RINGS,
    jobs.lookalike_sources: networks.LOOKALIKE_SOURCES,
    jobs.order_flow_report: flow.ORDER_FLOW_REPORT,
    jobs.order_flow_backfill: flow.ORDER_FLOW_BACKFILL,
    jobs.order_flow_from_events: flow.ORDER_FLOW_FROM_EVENTS,
    jobs.source_trailing_peak: flow.SOURCE_TRAILING_PEAK,
    jobs.source_growth_vs_baseline: flow.SOURCE_GROWTH_VS_BASELINE,
    jobs.source_new_owner_counts: flow.SOURCE_NEW_OWNER_COUNTS,
    jobs.source_new_owner_ratios: flow.SOURCE_NEW_OWNER_RATIOS,
    jobs.new_source_seller_pairs: flow.NEW_SOURCE_SELLER_PAIRS,
    jobs.source_seller_turnover: flow.SOURCE_SELLER_TURNOVER,
    jobs.seller_new_source_alert: flow.SELLER_NEW_SOURCE_ALERT,
    jobs.source_monitor_build: flow.SOURCE_MONITOR,
    jobs.subnet_flow_rollup: flow.SUBNET_FLOW_ROLLUP,
    jobs.source_alert_episodes: flow.SOURCE_ALERT_EPISODES,
    jobs.source_robust_outliers: flow.SOURCE_ROBUST_OUTLIERS,
    jobs.flow_rule_backtest: flow.FLOW_RULE_BACKTEST,
    jobs.flow_level_sweep: flow.FLOW_LEVEL_SWEEP,
    jobs.account_flow_alert: flow.ACCOUNT_FLOW_ALERT,
    jobs.source_case_rate: flow.SOURCE_CASE_RATE,
    jobs.case_order_last_pull: flow.CASE_ORDER_LAST_PULL,
    jobs.reported_source_exposure: flow.REPORTED_SOURCE_EXPOSURE,
    jobs.source_series_upsert: flow.SOURCE_ORDER_SERIES,
    jobs.source_seller_registry_merge: flow.SOURCE_SELLER_REGISTRY,
    jobs.app_report_validation: quality.APP_REPORT_VALIDATION,
    jobs.flow_feed_reconciliation: quality.FLOW_FEED_RECONCILIATION,
    jobs.case_key_conflicts: quality.CASE_KEY_CONFLICTS,
    jobs.late_arrival_profile: quality.LATE_ARRIVAL_PROFILE,
    jobs.feed_volume_check: quality.FEED_VOLUMES,
    jobs.stream_event_landing: streaming.EVENT_LANDING,
    jobs.stream_device_city_pairs: streaming.DEVICE_CITY_PAIRS,
    jobs.stream_source_level_alerts: streaming.SOURCE_LEVEL_ALERTS,
    jobs.stream_new_seller_alerts: streaming.NEW_SELLER_ALERTS,
    jobs.stream_baseline_breach: streaming.BASELINE_BREACHES,
    jobs.stream_source_sessions: streaming.SOURCE_SESSIONS,
    jobs.stream_app_share_windows: streaming.APP_WINDOW_ALERTS,
    jobs.stream_seller_top_suspect: streaming.SELLER_TOP_SUSPECTS,
    jobs.stream_case_pull_match: streaming.CASE_PULL_MATCHES,
}
