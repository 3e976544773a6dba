"""DuckDB SQL reference queries for ``riskframe.queries.payments``."""

from riskframe.queries.common_sql import (
    FEED,
    EXCEEDS_VELOCITY_LIMIT,
    MESSAGES,
    TRANSACTIONS,
    rounded_mean,
)

_ACCEPTED = f"""(
    SELECT * FROM {FEED}
    WHERE amount IS NOT NULL AND length(transaction_id) <= 50
      AND coalesce(length(merchant), 0) <= 100 AND coalesce(length(txn_time), 0) <= 50)"""

_ROUTE = """CASE WHEN amount < 1000 THEN 'auto_approve' WHEN amount < 10000 THEN 'manual_review'
                 WHEN amount >= 10000 THEN 'enhanced_verification' END"""

TIER_SUMMARY = f"""
    WITH kept AS (
        SELECT * FROM {_ACCEPTED}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1),
    checked AS (SELECT tier, cents, blacklisted OR {EXCEEDS_VELOCITY_LIMIT} AS is_flagged FROM kept)
    SELECT risk_tier, count(cents) AS total, count(*) FILTER (is_flagged) AS flagged,
           {rounded_mean("cents")} AS avg_risk
    FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) tiers(risk_tier) LEFT JOIN checked ON tier = risk_tier
    GROUP BY risk_tier"""

HIGH_RISK_SUMMARY = f"""
    WITH per_batch AS (
        SELECT * FROM {_ACCEPTED}
        QUALIFY row_number() OVER (PARTITION BY batch_id, transaction_id ORDER BY message_id DESC) = 1),
    merged AS (SELECT arg_max(cents, batch_id) AS cents FROM per_batch WHERE score > 40 GROUP BY transaction_id)
    SELECT count(*) AS total_cnt, {rounded_mean("cents")} AS avg_risk,
           (max(cents) * 0.01)::DECIMAL(10,2) AS max_risk
    FROM merged"""

SUMMARIES_AFTER_EACH_RUN = f"""
    WITH runs(run_no, first_day, last_day) AS (
        VALUES (1, DATE '0001-01-01', DATE '2025-03-23'), (2, DATE '2025-03-17', DATE '2025-04-13'),
               (3, DATE '2025-04-07', DATE '9999-12-31')),
    offered AS (
        SELECT run_no AS offered_in, transaction_id, cents
        FROM {_ACCEPTED} JOIN runs ON received_day BETWEEN first_day AND last_day
        QUALIFY row_number() OVER (PARTITION BY run_no, transaction_id ORDER BY message_id DESC) = 1),
    stored AS (
        SELECT run_no, arg_max(cents, offered_in) AS cents
        FROM runs LEFT JOIN offered ON offered_in <= run_no AND cents > 4000 GROUP BY run_no, transaction_id)
    SELECT run_no, count(cents) AS total_cnt, {rounded_mean("cents")} AS avg_risk,
           (max(cents) * 0.01)::DECIMAL(10,2) AS max_risk
    FROM stored GROUP BY run_no"""

FIRST_THEN_LATEST_HIGH_RISK = f"""
    SELECT transaction_id, amount, merchant, txn_time, score AS risk_score, true AS is_high_risk
    FROM (SELECT * FROM {_ACCEPTED} WINDOW versions AS (PARTITION BY transaction_id)
          QUALIFY message_id IN (min(message_id) OVER versions, max(message_id) OVER versions))
    WHERE score > 40 QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1"""

AMOUNT_ROUTES = (
    f"SELECT transaction_id, user_id, amount, {_ROUTE} AS route FROM {TRANSACTIONS}"
)

THRESHOLD_ALERTS = """
    SELECT transaction_id, message_id, amount, received_at::DATE AS run_date,
           'desk@alerts.example' AS recipient
    FROM card_transactions WHERE amount > 5000 AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1"""

CHECK_HITS_PER_BATCH = f"""
    SELECT batch_id, count(*) AS transactions, count(*) FILTER (is_busy) AS velocity_hits,
           count(*) FILTER (blacklisted) AS blacklist_hits, count(*) FILTER (score > 40) AS high_risk,
           velocity_hits + blacklist_hits AS total_flagged
    FROM (SELECT *, {EXCEEDS_VELOCITY_LIMIT} AS is_busy FROM {TRANSACTIONS} WHERE amount IS NOT NULL)
    GROUP BY batch_id"""

SCORED_TRANSACTIONS = f"""
    SELECT transaction_id, amount, merchant, txn_time, score AS risk_score, score > 40 AS is_high_risk
    FROM {TRANSACTIONS}"""

LATEST_VERSIONS = f"""
    SELECT transaction_id, message_id, batch_id, user_id, amount, merchant, txn_time, device_id, country,
           received_at
    FROM {TRANSACTIONS}"""

SCREENED_TRANSACTIONS = f"""
    SELECT transaction_id, batch_id, amount, merchant, score AS risk_score, score > 40 AS is_high_risk,
           tier AS risk_tier, {EXCEEDS_VELOCITY_LIMIT} AS velocity_flag, blacklisted AS merchant_blacklisted,
           blacklisted OR {EXCEEDS_VELOCITY_LIMIT} AS final_fraud_flag
    FROM {TRANSACTIONS}"""

BATCH_ROUTES = f"""
    SELECT batch_id, count(score) AS scored, avg(score) AS mean_risk,
           CASE WHEN sum(cents - 5000) > 0 THEN 'process_high_risk'
                WHEN sum(cents - 2500) > 0 THEN 'process_medium_risk'
                WHEN count(score) > 0 THEN 'process_low_risk' END AS route
    FROM {MESSAGES} GROUP BY batch_id"""

STALE_HIGH_RISK_ROWS = f"""
    WITH newest AS (
        SELECT * FROM {FEED} WHERE amount IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id, score > 40 ORDER BY message_id DESC) = 1)
    SELECT transaction_id, stale.message_id AS stale_message_id, stale.score AS stale_score,
           latest.message_id AS latest_message_id, latest.score AS latest_score
    FROM newest stale JOIN newest latest USING (transaction_id)
    WHERE stale.score > 40 AND stale.message_id < latest.message_id"""

DAILY_WORKLIST = f"""
    SELECT received_day, route,
           row_number() OVER (PARTITION BY received_day, route ORDER BY cents DESC, transaction_id)::INT
               AS position,
           transaction_id, amount, score AS risk_score
    FROM (SELECT *, {_ROUTE} AS route FROM {TRANSACTIONS} WHERE amount >= 1000)
    QUALIFY position <= 10"""

MESSAGE_LABELS = f"""
    SELECT message_id, batch_id,
           printf('TXN_%03d', row_number() OVER (PARTITION BY batch_id ORDER BY message_id)) AS batch_ref,
           strftime(received_at, '%Y-%m-%d %H:%M:%S') AS date_time_text,
           strftime(received_at, '%Y-%m-%d') AS date_text, strftime(received_at, '%H:%M:%S') AS time_text,
           strftime(received_at, '%A') AS weekday_name,
           strftime(received_at, '%Y-%m-%dT%H:%M:%S+00:00') AS run_stamp
    FROM {MESSAGES}"""

DELIVERIES_PER_DAY = f"""
    SELECT received_day, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
           count(DISTINCT message_id) FILTER (transaction_id IS NOT NULL AND message_id > opened_by)
               AS corrections,
           count(DISTINCT message_id) FILTER (paid_at IS NULL) AS no_time,
           count(DISTINCT message_id) FILTER (received_at > paid_at + INTERVAL 1 HOUR) AS late,
           count(DISTINCT message_id) FILTER (received_at < paid_at) AS early
    FROM (SELECT *, min(message_id) OVER (PARTITION BY transaction_id) AS opened_by FROM {FEED})
    GROUP BY received_day"""
