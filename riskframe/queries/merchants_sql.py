"""DuckDB reference queries for ``riskframe.queries.merchants``."""

from riskframe.queries.common_sql import TRANSACTIONS

_MERCHANTS_BY_NAME = """(
    SELECT * FROM merchants
    QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY blacklisted_from NULLS LAST, merchant_id) = 1)"""

EXPECTED_FRAUD = """
    SELECT grouping(merchant_id) = 1 AS is_total, merchant_id, coalesce(sum(n), 0)::BIGINT AS txn_count,
           (txn_count * 0.05)::DECIMAL(20,2) AS expected_fraud
    FROM (SELECT merchant_id, count(DISTINCT transaction_id) AS n
          FROM merchants LEFT JOIN ledger_entries USING (merchant_id) GROUP BY merchant_id)
    GROUP BY ROLLUP (merchant_id)"""

BANNED_MERCHANT_HITS = f"""
    SELECT transaction_id, merchant_id, amount, received_at, blacklisted_from
    FROM {TRANSACTIONS} JOIN {_MERCHANTS_BY_NAME} USING (merchant) WHERE blacklisted_from <= received_at"""

SCORECARD = f"""
    SELECT merchant_id, count(transaction_id) AS transactions, count(DISTINCT user_id) AS users,
           coalesce(sum(amount), 0)::BIGINT AS total_amount, median(amount) AS median_amount,
           count(*) FILTER (score > 40) AS high_risk, count(is_fraud) AS labelled,
           count(*) FILTER (is_fraud) AS confirmed, confirmed / nullif(labelled, 0) AS fraud_rate
    FROM merchants LEFT JOIN {TRANSACTIONS} USING (merchant) LEFT JOIN fraud_labels USING (transaction_id)
    GROUP BY merchant_id"""

TIER_CUBE = f"""
    SELECT grouping(received_day, category, tier)::INT AS rolled_up, received_day, category,
           tier AS risk_tier, count(*) AS transactions, coalesce(sum(amount), 0)::BIGINT AS total_amount,
           count(DISTINCT user_id) AS users
    FROM {TRANSACTIONS} LEFT JOIN {_MERCHANTS_BY_NAME} USING (merchant)
    GROUP BY CUBE (received_day, category, tier) HAVING count(*) > 0"""

VOLUME_SPIKES = f"""
    WITH daily AS (SELECT merchant, received_day, count(*) AS transactions FROM {TRANSACTIONS} GROUP BY ALL)
    SELECT today.merchant, today.received_day, today.transactions,
           coalesce(sum(earlier.transactions), 0)::BIGINT AS prior_week
    FROM daily today LEFT JOIN daily earlier
      ON earlier.merchant = today.merchant AND today.received_day - earlier.received_day BETWEEN 1 AND 7
    WHERE today.merchant IS NOT NULL AND today.received_day >= (SELECT min(received_day) + 7 FROM daily)
    GROUP BY ALL HAVING today.transactions > 3 AND 7 * today.transactions > 3 * prior_week"""

FRAUD_RATE_ON_ARRIVAL = f"""
    WITH payments AS {TRANSACTIONS},
    known AS (
        SELECT DISTINCT merchant, decided_at, count(*) OVER so_far AS labels,
               count(*) FILTER (is_fraud) OVER so_far AS fraud
        FROM payments JOIN fraud_labels USING (transaction_id)
        WINDOW so_far AS (PARTITION BY merchant ORDER BY decided_at))
    SELECT transaction_id, p.merchant, coalesce(labels, 0) AS known_labels, coalesce(fraud, 0) AS known_fraud,
           coalesce(fraud / labels, 0.05) AS fraud_rate
    FROM payments p ASOF LEFT JOIN known k ON p.merchant = k.merchant AND received_at > decided_at
    WHERE p.merchant IS NOT NULL"""

VICTIMS_PER_MERCHANT_WEEK = f"""
    WITH dated AS (
        SELECT *, min(received_at) FILTER (is_fraud) OVER (PARTITION BY user_id) AS onset
        FROM {TRANSACTIONS} LEFT JOIN fraud_labels USING (transaction_id) WHERE user_id IS NOT NULL),
    visits AS (
        SELECT merchant, date_trunc('week', received_at)::DATE AS week_start, user_id,
               if(onset <= received_at + INTERVAL 336 HOUR, user_id, NULL) AS victim
        FROM dated WHERE merchant IS NOT NULL AND coalesce(onset > received_at, true)),
    weeks AS (SELECT week_start, count(DISTINCT victim) / count(DISTINCT user_id) AS usual FROM visits GROUP BY ALL)
    SELECT merchant, week_start, count(DISTINCT user_id) AS users, count(DISTINCT victim) AS victims,
           victims / users / nullif(usual, 0) AS lift
    FROM visits JOIN weeks USING (week_start) GROUP BY merchant, week_start, usual"""
