"""DuckDB reference queries for ``riskframe.queries.ledger``."""

from riskframe.queries.common_sql import FIRST_ENTRIES, TRANSACTIONS, rounded_mean

_IS_COMPLETE = (
    "transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL"
)

CONSTRAINED_LEDGER = """
    SELECT transaction_id, user_id, amount::DECIMAL(10,2) AS amount, merchant_id, risk_score, status
    FROM ledger_entries
    WHERE length(transaction_id) <= 50 AND length(user_id) <= 50 AND abs(amount) < 100000000
      AND coalesce(length(merchant_id), 0) <= 50 AND coalesce(length(status), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entry_id) = 1"""

STATUS_BREAKDOWN = f"""
    SELECT status, count(*) AS transactions, {rounded_mean("risk_score * 100")} AS avg_risk,
           count(*) FILTER (risk_score > 0.8) AS high_risk, count(*) FILTER (amount > 5000) AS high_value
    FROM ({CONSTRAINED_LEDGER}) GROUP BY status"""

DAILY_REPORTS = """
    WITH offered AS (
        SELECT report_day, risk_score,
               if(delivered_at <= report_day + INTERVAL '30:00:30', 'external', 'none') AS data_source
        FROM external_reports
        UNION ALL
        SELECT booked_at::DATE, risk_score, 'internal' FROM ledger_entries WHERE booked_at IS NOT NULL)
    SELECT report_day, data_source, count(*) FILTER (data_source <> 'none') AS transactions,
           count(*) FILTER (data_source <> 'none' AND risk_score > 0.8) AS high_risk
    FROM offered GROUP BY report_day, data_source
    QUALIFY data_source = min(data_source) OVER (PARTITION BY report_day)"""

# All columns of the appended entries except the surrogate key, whose values are unspecified.
APPENDED_ENTRIES = f"""
    SELECT entry_id, transaction_id, user_id, amount,
           if(booked_at < '2025-04-01', TIMESTAMP '2025-04-01', TIMESTAMP '2025-04-28') AS created_at
    FROM ledger_entries WHERE {_IS_COMPLETE}"""

FIRST_OCCURRENCES = """
    SELECT transaction_id, origin, user_id, amount, risk_score, status
    FROM (SELECT *, 'ledger' AS origin FROM ledger_entries
          UNION ALL BY NAME SELECT *, 'external' AS origin FROM external_reports)
    WHERE transaction_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY entry_id NULLS LAST, delivered_at, amount NULLS LAST, risk_score NULLS LAST,
                 status NULLS LAST)"""

COMPLETE_ENTRIES = (
    f"SELECT * EXCLUDE (booked_at) FROM ledger_entries WHERE {_IS_COMPLETE}"
)

HIGH_RISK_ENTRIES = """
    SELECT row_number() OVER (ORDER BY risk_score DESC, transaction_id NULLS LAST, entry_id) AS position,
           entry_id, transaction_id, amount, risk_score, status
    FROM ledger_entries WHERE risk_score > 0.80"""

HIGH_VALUE_ENTRIES = """
    SELECT row_number() OVER (ORDER BY amount DESC, transaction_id NULLS LAST, entry_id) AS position,
           entry_id, transaction_id, amount, user_id, risk_score,
           format('{}: ${:,}.{} by {} (Risk: {})', coalesce(transaction_id, 'None'), floor(amount)::BIGINT,
                  right(amount::VARCHAR, 2), coalesce(user_id, 'None'), coalesce(risk_score::VARCHAR, 'None'))
               AS line
    FROM ledger_entries WHERE amount > 5000"""

RECONCILIATION_MISMATCHES = f"""
    WITH last_word AS (
        SELECT * FROM external_reports WHERE transaction_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY delivered_at DESC, amount DESC NULLS LAST, status DESC NULLS LAST))
    SELECT transaction_id,
           CASE WHEN entry_id IS NULL THEN 'only_external' WHEN delivered_at IS NULL THEN 'only_ledger'
                WHEN l.amount IS DISTINCT FROM e.amount THEN 'amount_differs'
                WHEN l.status IS DISTINCT FROM e.status THEN 'status_differs' END AS finding,
           l.amount AS ledger_amount, e.amount AS external_amount,
           l.status AS ledger_status, e.status AS external_status
    FROM {FIRST_ENTRIES} l FULL JOIN last_word e USING (transaction_id)
    WHERE finding <> 'only_ledger'
       OR finding = 'only_ledger' AND booked_at::DATE IN (SELECT report_day FROM external_reports)"""

_BOOKING_MATCHES = """(
    l.user_id IS NOT DISTINCT FROM t.user_id
    AND coalesce(abs(l.amount::DECIMAL(18,2) - t.amount) < 1, l.amount IS NOT DISTINCT FROM t.amount))"""

BOOKING_MISMATCHES = f"""
    SELECT transaction_id, entry_id, l.user_id AS ledger_user, l.amount AS ledger_amount,
           message_id, t.user_id AS feed_user, t.amount AS feed_amount,
           CASE WHEN message_id IS NULL
                THEN if(regexp_matches(lower(transaction_id), '_valid_|_invalid_'), 'tagged_id', 'not_in_feed')
                WHEN {_BOOKING_MATCHES} THEN NULL
                WHEN transaction_id IN (SELECT transaction_id FROM {FIRST_ENTRIES} l
                                        JOIN card_transactions t USING (transaction_id) WHERE {_BOOKING_MATCHES})
                THEN 'corrected_later'
                WHEN l.user_id IS DISTINCT FROM t.user_id THEN 'user_differs'
                ELSE 'amount_differs' END AS finding
    FROM {FIRST_ENTRIES} l LEFT JOIN {TRANSACTIONS} t USING (transaction_id) WHERE finding IS NOT NULL"""
