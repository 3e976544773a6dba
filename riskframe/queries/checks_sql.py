"""DuckDB reference queries for ``riskframe.queries.checks``."""

from riskframe.queries.common_sql import IS_LATEST_USER_RECORD, TRANSACTIONS, USERS

_LATEST_CHECK_RESULTS = """(
    SELECT * FROM check_results WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, check_name ORDER BY result_id DESC) = 1)"""

_TIMESTAMPED_TRANSACTIONS = (
    f"(SELECT * FROM {TRANSACTIONS} WHERE user_id IS NOT NULL AND paid_at IS NOT NULL)"
)

CHECK_OUTCOMES = f"""
    SELECT transaction_id, len(passed)::INT AS passed_count,
           [name FOR name IN ['amount', 'location', 'velocity'] IF NOT list_contains(passed, name)]
               AS failed_checks,
           len(passed) > 0 AS report, len(passed) < 3 AS alert
    FROM (SELECT transaction_id, coalesce(list(check_name) FILTER (outcome = 'pass'), []) AS passed
          FROM {_LATEST_CHECK_RESULTS} WHERE check_name IN ('amount', 'location', 'velocity')
          GROUP BY transaction_id)"""

MERGED_CHECK_FLAGS = f"""
    SELECT v.result_id, transaction_id,
           CASE v.outcome WHEN 'fail' THEN true WHEN 'pass' THEN false END AS velocity_flag,
           CASE m.outcome WHEN 'fail' THEN true WHEN 'pass' THEN false END AS merchant_blacklisted,
           velocity_flag OR merchant_blacklisted AS final_fraud_flag
    FROM check_results v JOIN {_LATEST_CHECK_RESULTS} m USING (transaction_id)
    WHERE v.check_name = 'velocity' AND m.check_name = 'merchant'"""

BLOCK_DECISIONS = f"""
    SELECT transaction_id, user_id, amount > 5000 AS amount_failed,
           lower(country) <> lower(home_country) AS location_failed,
           NOT list_contains(devices, device_id) AS device_failed,
           coalesce(amount_failed OR location_failed OR device_failed, false) AS blocked
    FROM {TRANSACTIONS} LEFT JOIN (SELECT * FROM {USERS} QUALIFY {IS_LATEST_USER_RECORD}) ON user_id = 'USER' || id"""

USER_VELOCITY = f"""
    SELECT transaction_id, user_id, paid_at, count(*) OVER recent AS recent_count,
           coalesce(sum(amount) OVER recent, 0)::BIGINT AS recent_amount, recent_count > 3 AS velocity_flag
    FROM {_TIMESTAMPED_TRANSACTIONS}
    WINDOW recent AS (PARTITION BY user_id ORDER BY paid_at
                      RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW)"""

LOCATION_JUMPS = f"""
    SELECT transaction_id, user_id, lag(transaction_id) OVER own AS previous_id,
           lag(upper(country)) OVER own AS from_country, upper(country) AS to_country,
           date_diff('second', lag(paid_at) OVER own, paid_at) AS gap_seconds
    FROM {_TIMESTAMPED_TRANSACTIONS} WHERE country IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY paid_at, message_id)
    QUALIFY from_country <> to_country AND gap_seconds <= 3600"""

REPEAT_CHARGES = f"""
    SELECT transaction_id, lag(transaction_id) OVER same AS previous_id, user_id, merchant, amount,
           date_diff('second', lag(paid_at) OVER same, paid_at) AS gap_seconds
    FROM {_TIMESTAMPED_TRANSACTIONS} WHERE merchant IS NOT NULL AND amount > 0
    WINDOW same AS (PARTITION BY user_id, merchant, amount ORDER BY paid_at, message_id)
    QUALIFY gap_seconds <= 60"""

SPLIT_PAYMENTS = f"""
    SELECT user_id, merchant, paid_at::DATE AS paid_day, count(*) AS payments,
           sum(amount)::BIGINT AS total_amount, max(amount) AS largest_amount,
           date_diff('second', min(paid_at), max(paid_at)) AS span_seconds
    FROM {_TIMESTAMPED_TRANSACTIONS} WHERE merchant IS NOT NULL AND amount BETWEEN 1 AND 5000
    GROUP BY ALL HAVING total_amount > 5000"""

AMOUNT_OUTLIERS = f"""
    SELECT transaction_id, user_id, amount, count(*) OVER history AS history_count,
           avg(amount) OVER history AS history_mean,
           (amount - history_mean) / stddev_samp(amount) OVER history AS z_score
    FROM {_TIMESTAMPED_TRANSACTIONS} WHERE amount > 0
    WINDOW history AS (PARTITION BY user_id ORDER BY paid_at, message_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY history_count >= 5 AND min(amount) OVER history < max(amount) OVER history AND z_score > 3"""

DEVICE_BURSTS = f"""
    SELECT device_id, date_trunc('hour', paid_at) AS hour_start, count(DISTINCT user_id) AS users,
           count(*) AS payments, coalesce(sum(amount), 0)::BIGINT AS total_amount
    FROM {_TIMESTAMPED_TRANSACTIONS} WHERE device_id IS NOT NULL GROUP BY ALL HAVING users >= 3"""
