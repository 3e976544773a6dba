"""Map each deterministic query to the reference SQL that defines its expected result."""

from riskframe.queries import (
    checks,
    checks_sql,
    files,
    files_sql,
    merchants,
    merchants_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    users,
    users_sql,
)

EXACT_QUERIES = {
    checks.check_outcome_job: checks_sql.CHECK_OUTCOMES,
    checks.merge_check_results: checks_sql.MERGED_CHECK_FLAGS,
    checks.block_and_alert_job: checks_sql.BLOCK_DECISIONS,
    checks.user_velocity_check: checks_sql.USER_VELOCITY,
    checks.location_jump_check: checks_sql.LOCATION_JUMPS,
    checks.repeat_charge_check: checks_sql.REPEAT_CHARGES,
    checks.split_payment_check: checks_sql.SPLIT_PAYMENTS,
    checks.amount_outlier_check: checks_sql.AMOUNT_OUTLIERS,
    checks.device_burst_check: checks_sql.DEVICE_BURSTS,
    users.user_risk_refresh_job: users_sql.REFRESHED_SCORE_STATS,
    users.activity_screen_job: users_sql.ACTIVITY_COUNTS,
    users.api_user_records: users_sql.USER_RECORDS,
    users.user_detail_fields: users_sql.USER_DETAILS,
    users.post_counts_by_user: users_sql.POST_COUNTS,
    users.suspicious_users: users_sql.SUSPICIOUS_USERS,
    users.top_risk_users: users_sql.TOP_RISK_USERS,
    users.user_status_report: users_sql.STATUS_REPORT,
    users.user_status_transitions: users_sql.STATUS_TRANSITIONS,
    quality.quality_gate_job: quality_sql.GATE_SUMMARY,
    quality.daily_quality_gate: quality_sql.DAILY_VERDICTS,
    quality.ledger_quarantine_rows: quality_sql.QUARANTINED_ENTRIES,
    quality.ledger_constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.quality_check_results: quality_sql.CHECK_RESULTS,
    quality.quality_issue_report: quality_sql.NUMBERED_ISSUES,
    quality.ledger_id_token_filter: quality_sql.TAGGED_ENTRIES,
    quality.ledger_column_profile: quality_sql.COLUMN_PROFILE,
    files.employee_merge_job: files_sql.MERGED_EMPLOYEES,
    files.employee_change_history: files_sql.EMPLOYEE_VERSIONS,
    files.employee_csv_scan: files_sql.DISTINCT_EMPLOYEE_RECORDS,
    files.landing_high_risk_records: files_sql.LARGE_LANDED_PAYMENTS,
    files.landing_layout_audit: files_sql.HEADER_LAYOUTS,
    files.sales_revenue_job: files_sql.SALES_TOTALS,
    files.product_revenue_ranking: files_sql.PRODUCT_RANKING,
    merchants.merchant_expected_fraud_job: merchants_sql.EXPECTED_FRAUD,
    merchants.blacklist_table_hits: merchants_sql.BANNED_MERCHANT_HITS,
    merchants.merchant_risk_scorecard: merchants_sql.SCORECARD,
    merchants.tier_dashboard_cube: merchants_sql.TIER_CUBE,
    merchants.common_point_of_purchase: merchants_sql.VICTIMS_PER_MERCHANT_WEEK,
    merchants.merchant_volume_spikes: merchants_sql.VOLUME_SPIKES,
    merchants.merchant_fraud_rate_as_of: merchants_sql.FRAUD_RATE_ON_ARRIVAL,
    monitoring.source_metrics_job: monitoring_sql.SOURCE_METRICS,
    monitoring.source_metrics_report: monitoring_sql.METRIC_LINES,
    monitoring.weekly_score_drift: monitoring_sql.WEEKLY_DRIFT,
    monitoring.rule_backtest: monitoring_sql.RULE_BACKTEST,
    monitoring.score_threshold_sweep: monitoring_sql.THRESHOLD_SWEEP,
    monitoring.api_retry_yield: monitoring_sql.RETRY_YIELD,
    monitoring.check_answer_latency: monitoring_sql.CHECK_LATENCY,
    monitoring.fraud_verdict_maturity: monitoring_sql.VERDICT_MATURITY,
    streams.landing_file_watch_job: streams_sql.FILE_REPORTS,
    streams.stream_landing_ingest_once: streams_sql.INGESTED_RECORDS,
    streams.stream_tiered_screening: streams_sql.BATCH_TIER_SUMMARIES,
    streams.stream_high_risk_upsert: streams_sql.LATEST_HIGH_RISK_VERSIONS,
    streams.stream_merchant_velocity: streams_sql.MERCHANT_HOURS,
    streams.stream_user_sliding_spend: streams_sql.SPEND_ALERTS,
    streams.stream_user_sessions: streams_sql.USER_SESSIONS,
    streams.stream_check_timeouts: streams_sql.CHECK_DECISIONS,
    streams.stream_blocked_user_alerts: streams_sql.BLOCKED_USER_ALERTS,
    streams.stream_quality_monitor: streams_sql.HOURLY_QUALITY,
    streams.stream_new_device_alerts: streams_sql.NEW_DEVICE_ALERTS,
    network.shared_device_rings: network_sql.DEVICE_RINGS,
    network.hops_to_confirmed_fraud: network_sql.HOPS_TO_FRAUD,
    network.fraud_risk_propagation: network_sql.PROPAGATED_RISK,
    models.risk_score_calibration: models_sql.CALIBRATED_SCORES,
}
