"""DuckDB SQL reference queries for the final results of ``riskframe.queries.streams``."""

from riskframe.queries.common_sql import (
    FEED,
    EXCEEDS_VELOCITY_LIMIT,
    MESSAGES,
    rounded_mean,
)
from riskframe.queries.files_sql import LANDED_LINES

_ON_TIME_MESSAGES = (
    f"(SELECT * FROM {MESSAGES} WHERE received_at <= paid_at + INTERVAL 3600 SECONDS)"
)

FILE_REPORTS = f"""
    SELECT file_id, file_name, if(failed, 'failed', 'processed') AS outcome, if(failed, NULL, n) AS total,
           if(failed, NULL, large) AS high_risk
    FROM (SELECT file_id, file_name, bool_or(NOT readable) AS failed, count(*) FILTER (record_no > 0) AS n,
                 count(*) FILTER (record_no > 0 AND amount > 5000) AS large
          FROM landing_files LEFT JOIN {LANDED_LINES} USING (file_id) GROUP BY ALL)"""

INGESTED_RECORDS = f"""
    SELECT * EXCLUDE (readable) FROM {LANDED_LINES}
    WHERE readable AND record_no > 0
      AND file_id IN (SELECT min(file_id) FROM landing_files GROUP BY file_name, csv_text)"""

BATCH_TIER_SUMMARIES = f"""
    WITH kept AS (
        SELECT * FROM {FEED} WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch_id, transaction_id ORDER BY message_id DESC) = 1),
    checked AS (SELECT batch_id, tier AS risk_tier, cents, blacklisted OR {EXCEEDS_VELOCITY_LIMIT} AS is_flagged FROM kept),
    grid AS (SELECT DISTINCT batch_id, unnest(['HIGH', 'MEDIUM', 'LOW']) AS risk_tier FROM kept)
    SELECT batch_id, risk_tier, count(cents) AS total, count(*) FILTER (is_flagged) AS flagged,
           {rounded_mean("cents")} AS avg_risk
    FROM grid LEFT JOIN checked USING (batch_id, risk_tier) GROUP BY batch_id, risk_tier"""

LATEST_HIGH_RISK_VERSIONS = f"""
    SELECT transaction_id, message_id, amount, merchant, txn_time, score AS risk_score
    FROM {FEED} WHERE transaction_id IS NOT NULL AND score > 40
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1"""

MERCHANT_HOURS = f"""
    SELECT merchant, date_trunc('hour', paid_at) AS window_start, count(*) AS messages,
           coalesce(sum(amount), 0)::BIGINT AS total_amount, count(*) > 3 AS velocity_flag
    FROM {_ON_TIME_MESSAGES} WHERE merchant IS NOT NULL GROUP BY ALL"""

SPEND_ALERTS = f"""
    SELECT user_id, time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(back) AS window_start,
           count(*) AS messages, sum(amount)::BIGINT AS total_amount
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {MESSAGES} WHERE user_id IS NOT NULL AND amount > 0)
    GROUP BY ALL HAVING messages >= 2 AND total_amount >= 10000"""

USER_SESSIONS = f"""
    WITH marked AS (
        SELECT *, paid_at > lag(paid_at) OVER (PARTITION BY user_id ORDER BY paid_at) + INTERVAL 1800 SECONDS
                      AS after_pause
        FROM {_ON_TIME_MESSAGES} WHERE user_id IS NOT NULL)
    SELECT user_id, min(paid_at) AS session_start, max(paid_at) AS session_end, count(*) AS messages,
           coalesce(sum(amount), 0)::BIGINT AS total_amount, count(DISTINCT merchant) AS merchant_count
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY paid_at) AS pauses
          FROM marked)
    GROUP BY user_id, pauses"""

CHECK_DECISIONS = f"""
    SELECT message_id, m.transaction_id, count(DISTINCT check_name)::INT AS answered,
           CASE WHEN count(result_id) > count(*) FILTER (outcome = 'pass') THEN 'alert'
                WHEN answered = 3 THEN 'cleared' ELSE 'timed_out' END AS decision
    FROM {MESSAGES} m
    LEFT JOIN (SELECT * FROM check_results WHERE check_name IN ('amount', 'location', 'velocity')) a
      ON a.transaction_id = m.transaction_id
     AND checked_at BETWEEN received_at AND received_at + INTERVAL 120 SECONDS
    WHERE m.transaction_id IS NOT NULL AND amount > 5000 GROUP BY message_id, m.transaction_id"""

BLOCKED_USER_ALERTS = f"""
    SELECT message_id, transaction_id, m.user_id, amount, risk_score AS user_risk
    FROM {MESSAGES} m JOIN user_risk_store s ON s.user_id = 'API_USER_' || m.user_id[5:]
    WHERE starts_with(m.user_id, 'USER') AND status = 'blocked'"""

HOURLY_QUALITY = """
    SELECT date_trunc('hour', booked_at) AS hour_start, count(*) AS row_count,
           count(*) FILTER (user_id IS NULL OR risk_score IS NULL OR amount IS NULL) AS incomplete,
           count(*) FILTER (amount < 0 OR risk_score < 0 OR risk_score > 1
                            OR status NOT IN ('approved', 'flagged', 'blocked')) AS invalid,
           incomplete + invalid = 0 AS passed
    FROM ledger_entries GROUP BY hour_start"""

NEW_DEVICE_ALERTS = """
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY message_id) - 1 AS known_devices
    FROM (SELECT user_id, device_id, message_id, transaction_id FROM card_transactions
          WHERE user_id IS NOT NULL AND device_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY user_id, device_id ORDER BY message_id) = 1)
    QUALIFY known_devices > 0"""
