"""The runnable queries under test, with the columns that identify a row."""

from pulsemart.plans import alerts, analysis, arrivals, repair, reports, service, streams, summaries

ALERT_KEY = ["metric_date", "anomaly_type", "entity_id", "metric_name"]

QUERIES = {
    "daily_turnover": (reports.run_daily_turnover, ["date", "business_id"]),
    "monthly_turnover": (reports.run_monthly_turnover, ["month", "business_id"]),
    "daily_service_usage": (reports.run_daily_service_usage, ["date", "client_id", "service_id"]),
    "monthly_service_usage": (reports.run_monthly_service_usage, ["month", "client_id", "service_id"]),
    "daily_ux_events": (reports.run_daily_ux_events, ["date", "client_id", "funnel_id"]),
    "daily_sessions": (reports.run_daily_sessions, ["date", "client_id", "funnel_id"]),
    "daily_ux_tickets": (reports.run_daily_ux_tickets, ["date", "client_id"]),
    "daily_friction_stats": (reports.run_daily_friction_stats, ["date", "client_id", "funnel_id"]),
    "client_day_usage": (reports.run_client_day_usage, ["date", "client_id"]),
    "client_day_friction": (reports.run_client_day_friction, ["date", "client_id"]),
    "business_profile": (reports.run_business_profile, ["business_id"]),
    "service_profile": (reports.run_service_profile, ["client_id", "service_id"]),
    "friction_profile": (reports.run_friction_profile, ["client_id"]),
    "session_profile": (reports.run_session_profile, ["client_id"]),
    "friction_session_profile": (reports.run_friction_session_profile, ["client_id"]),
    "dim_businesses": (reports.run_dim_businesses, ["business_id"]),
    "dim_clients": (reports.run_dim_clients, ["client_id"]),
    "dim_services": (reports.run_dim_services, ["service_id"]),
    "dim_funnels": (reports.run_dim_funnels, ["funnel_id"]),
    "latest_client_version": (reports.run_latest_client_version, ["client_id"]),
    "turnover_baseline": (reports.run_turnover_baseline, ["business_id"]),
    "usage_baseline": (reports.run_usage_baseline, ["client_id"]),
    "friction_baseline": (reports.run_friction_baseline, ["client_id"]),
    "dedupe_transactions": (reports.run_dedupe_transactions, ["transaction_id"]),
    "dedupe_service_events": (reports.run_dedupe_service_events, ["event_id"]),
    "late_transactions": (reports.run_late_transactions, ["transaction_id", "loaded_at"]),
    "feed_health": (reports.run_feed_health, ["feed", "load_date"]),
    "turnover_enriched": (reports.run_turnover_enriched, ["date", "business_id"]),
    "service_usage_enriched": (reports.run_service_usage_enriched, ["date", "client_id", "service_id"]),
    "friction_enriched": (reports.run_friction_enriched, ["date", "client_id", "funnel_id"]),
    "rule_inflow_sum": (alerts.run_rule_inflow_sum, ALERT_KEY),
    "rule_tx_count": (alerts.run_rule_tx_count, ALERT_KEY),
    "rule_session_drop": (alerts.run_rule_session_drop, ALERT_KEY),
    "rule_services_drop": (alerts.run_rule_services_drop, ALERT_KEY),
    "rule_friction_spike": (alerts.run_rule_friction_spike, ALERT_KEY),
    "rule_success_rate_drop": (alerts.run_rule_success_rate_drop, ALERT_KEY),
    "rule_duration_rise": (alerts.run_rule_duration_rise, ALERT_KEY),
    "detect_all": (alerts.run_detect_all, ALERT_KEY),
    "alert_counts_by_type": (alerts.run_alert_counts_by_type, ["anomaly_type"]),
    "alert_counts_by_severity": (alerts.run_alert_counts_by_severity, ["severity"]),
    "detect_turnover": (alerts.run_detect_turnover, ALERT_KEY),
    "detect_service_usage": (alerts.run_detect_service_usage, ALERT_KEY),
    "detect_friction": (alerts.run_detect_friction, ALERT_KEY),
    "detect_range": (alerts.run_detect_range, ALERT_KEY),
    "alert_trend_daily": (alerts.run_alert_trend_daily, ["metric_date", "anomaly_type", "severity"]),
    "alert_append_once": (alerts.run_alert_append_once, ALERT_KEY),
    "alerts_enriched": (alerts.run_alerts_enriched, ALERT_KEY),
    "turnover_job": (service.run_turnover_job, ["date", "business_id"]),
    "service_usage_job": (service.run_service_usage_job, ["date", "client_id", "service_id"]),
    "friction_job": (service.run_friction_job, ["date", "client_id", "funnel_id"]),
    "dims_sync_job": (service.run_dims_sync_job, ["dim_table"]),
    "service_startup": (service.run_service_startup, ["table_name"]),
    "mart_cycle": (service.run_mart_cycle, ALERT_KEY),
    "refresh_late_rows": (service.run_refresh_late_rows, ["date", "business_id"]),
    "upsert_daily_turnover": (service.run_upsert_daily_turnover, ["date", "business_id"]),
    "business_baseline": (service.run_business_baseline, ["business_id", "baseline_period", "metric"]),
    "client_service_baseline": (
        service.run_client_service_baseline, ["client_id", "baseline_period", "metric"]),
    "client_friction_baseline": (
        service.run_client_friction_baseline, ["client_id", "baseline_period", "metric"]),
    "validate_transactions": (service.run_validate_transactions, ["transaction_id", "loaded_at", "reason"]),
    "validate_service_events": (service.run_validate_service_events, ["event_id", "loaded_at", "reason"]),
    "mart_repair_job": (repair.run_mart_repair_job, ["mart_name", "date"]),
    "alert_resolution_job": (alerts.run_alert_resolution_job, ALERT_KEY),
    "detect_own_rules": (alerts.run_detect_own_rules, ["rule_name", "entity_id", "metric_date"]),
    "silent_entities": (alerts.run_silent_entities, ["entity_type", "entity_id"]),
    "segment_turnover_history": (reports.run_segment_turnover_history, ["month", "segment", "region"]),
    "flat_history_alerts": (analysis.run_flat_history_alerts, ["metric_date", "entity_type", "entity_id", "metric_name"]),
    "seasonal_alerts": (analysis.run_seasonal_alerts, ["metric_date", "entity_type", "entity_id", "metric_name"]),
    "level_shifts": (analysis.run_level_shifts, ["entity_type", "entity_id", "metric_name"]),
    "threshold_backtest": (analysis.run_threshold_backtest, ["metric_name", "baseline_days", "min_days", "sigma"]),
    "alert_drivers": (analysis.run_alert_drivers, [*ALERT_KEY, "part_id"]),
    "monthly_arrivals_job": (arrivals.run_monthly_arrivals_job, ["run_date", "mart_name", "month"]),
    "counterparty_retention": (summaries.run_counterparty_retention, ["business_id"]),
    "stream_unique_transactions": (streams.run_stream_unique_transactions, ["transaction_id"]),
    "stream_turnover_mart": (streams.run_stream_turnover_mart, ["date", "business_id"]),
    "stream_service_usage_mart": (
        streams.run_stream_service_usage_mart, ["date", "client_id", "service_id"]),
    "stream_friction_mart": (streams.run_stream_friction_mart, ["date", "client_id", "funnel_id"]),
}
