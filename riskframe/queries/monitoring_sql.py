"""DuckDB SQL reference queries for the exact results of ``riskframe.queries.monitoring``."""

from riskframe.queries.common_sql import EXCEEDS_VELOCITY_LIMIT, TRANSACTIONS

_SCORED = f"(SELECT * FROM {TRANSACTIONS} WHERE amount IS NOT NULL)"

SOURCE_METRICS = """
    SELECT *, flagged_transactions / nullif(total_transactions, 0) * 100 AS fraud_rate,
           total_transactions / nullif(active_users, 0) AS transactions_per_user
    FROM (SELECT (SELECT count(DISTINCT transaction_id) FROM card_transactions) AS total_transactions,
                 (SELECT count(DISTINCT transaction_id) FROM check_results WHERE outcome = 'fail')
                     AS flagged_transactions,
                 (SELECT count(*) FROM user_risk_store WHERE activity_count > 0) AS active_users)"""

METRIC_LINES = f"""
    SELECT unnest([1, 2, 3, 4]) AS line_no,
           unnest(['Total Transactions: ' || total_transactions,
                   'Fraud Rate: ' || coalesce(fraud_rate::DECIMAL(20,2) || '%', 'n/a'),
                   'Active Users: ' || active_users,
                   'Transactions per User: ' || coalesce(transactions_per_user::DECIMAL(20,2)::VARCHAR, 'n/a')])
               AS line
    FROM ({SOURCE_METRICS})"""

WEEKLY_DRIFT = f"""
    WITH binned AS (
        SELECT date_trunc('week', received_at)::DATE AS week_start, least(greatest(cents, 0) // 1000, 10) AS bin
        FROM {_SCORED}),
    grid AS (SELECT week_start, count(*) AS transactions, unnest(range(11)) AS bin FROM binned GROUP BY 1),
    shares AS (
        SELECT week_start, bin, transactions, (count(binned.bin) + 0.5) / (transactions + 5.5) AS p
        FROM grid LEFT JOIN binned USING (week_start, bin) GROUP BY week_start, bin, transactions)
    SELECT week_start, transactions, sum((p - q) * ln(p / q)) AS psi
    FROM (SELECT *, first_value(p) OVER (PARTITION BY bin ORDER BY week_start) AS q FROM shares)
    GROUP BY ALL"""

RULE_BACKTEST = f"""
    WITH fired AS (
        SELECT transaction_id, score > 40 AS high_risk, score > 50 AS high_tier,
               amount > 5000 AS over_threshold, blacklisted AS blacklist, {EXCEEDS_VELOCITY_LIMIT} AS velocity,
               blacklisted OR {EXCEEDS_VELOCITY_LIMIT} AS final_flag
        FROM {_SCORED}),
    judged AS (SELECT * FROM fired JOIN fraud_labels USING (transaction_id))
    """ + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) FILTER ({rule} AND is_fraud) AS true_pos,
               count(*) FILTER ({rule} AND NOT is_fraud) AS false_pos,
               count(*) FILTER (NOT {rule} AND is_fraud) AS false_neg,
               count(*) FILTER (NOT {rule} AND NOT is_fraud) AS true_neg,
               avg(is_fraud::INT) FILTER ({rule}) AS precision, avg({rule}::INT) FILTER (is_fraud) AS recall
        FROM judged"""
    for rule in [
        "high_risk",
        "high_tier",
        "over_threshold",
        "blacklist",
        "velocity",
        "final_flag",
    ]
)

THRESHOLD_SWEEP = f"""
    SELECT DISTINCT (cents * 0.01)::DECIMAL(12,2) AS cutoff, count(*) OVER above AS alerts,
           count(*) FILTER (is_fraud) OVER above AS caught,
           coalesce(sum(amount) FILTER (is_fraud) OVER above, 0)::BIGINT AS caught_amount,
           caught / nullif(alerts, 0) AS precision,
           caught / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS recall
    FROM {_SCORED} JOIN fraud_labels USING (transaction_id)
    WINDOW above AS (ORDER BY cents RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""

RETRY_YIELD = """
    SELECT endpoint, retries, count(*) AS urls
    FROM (SELECT endpoint, list_position(list(http_status ORDER BY response_id), 200)::BIGINT - 1 AS retries
          FROM api_responses GROUP BY endpoint, url)
    GROUP BY ALL"""

_ARRIVALS = """(
    SELECT transaction_id, min(received_at) AS arrived_at FROM card_transactions
    WHERE transaction_id IS NOT NULL GROUP BY ALL)"""

CHECK_LATENCY = f"""
    SELECT check_name, count(*) AS answered, count(*) FILTER (waited <= 30) AS within_30s,
           count(*) FILTER (waited <= 60) AS within_60s, count(*) FILTER (waited <= 120) AS within_120s,
           count(*) FILTER (waited <= 600) AS within_600s, count(*) FILTER (waited <= 3600) AS within_3600s
    FROM (SELECT check_name, min(epoch(checked_at - arrived_at)) AS waited
          FROM check_results JOIN {_ARRIVALS} USING (transaction_id) GROUP BY check_name, transaction_id)
    GROUP BY check_name"""

VERDICT_MATURITY = f"""
    SELECT week_start, count(*) AS transactions, count(days) AS confirmed,
           count(*) FILTER (days <= 1) AS within_1d, count(*) FILTER (days <= 7) AS within_7d,
           count(*) FILTER (days <= 14) AS within_14d, count(*) FILTER (days <= 28) AS within_28d
    FROM (SELECT date_trunc('week', arrived_at)::DATE AS week_start,
                 if(is_fraud, epoch(decided_at - arrived_at) / 86400, NULL) AS days
          FROM {_ARRIVALS} LEFT JOIN fraud_labels USING (transaction_id))
    GROUP BY week_start"""
