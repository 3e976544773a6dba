"""DuckDB SQL reference queries for ``riskframe.queries.quality``."""

_RULE_COUNTS = """
    count(*) AS row_count, count(*) - count(user_id) AS null_user, count(*) - count(risk_score) AS null_score,
    count(*) - count(amount) AS null_amount, count(*) FILTER (amount < 0) AS negative_amount,
    count(*) FILTER (risk_score < 0 OR risk_score > 1) AS bad_score,
    count(*) FILTER (status NOT IN ('approved', 'flagged', 'blocked')) AS bad_status,
    count(*) - count(DISTINCT transaction_id) AS duplicate_ids"""

_ALL_COUNTS = "[null_user, null_score, null_amount, negative_amount, bad_score, bad_status, duplicate_ids]"
_VERDICT = f"if(list_sum({_ALL_COUNTS}) = 0, 'quality_passed', 'quality_failed')"

_FINDINGS = f"""(
    SELECT *, 'Found ' || n || ' ' || what AS issue
    FROM (SELECT unnest(range(7)) AS place, unnest({_ALL_COUNTS}) AS n,
                 unnest(['completeness', 'completeness', 'completeness', 'validity', 'validity', 'validity',
                         'uniqueness']) AS check_name,
                 unnest(['transactions with NULL user_id', 'transactions with NULL risk_score',
                         'transactions with NULL amount', 'transactions with negative amounts',
                         'transactions with risk_score outside 0-1 range', 'transactions with invalid status',
                         'duplicate transaction IDs']) AS what
          FROM (SELECT {_RULE_COUNTS} FROM ledger_entries)))"""

GATE_SUMMARY = f"""
    WITH loaded AS (
        SELECT * FROM ledger_entries
        WHERE length(transaction_id) <= 50 AND coalesce(length(user_id), 0) <= 50
          AND coalesce(length(status), 0) <= 20 AND coalesce(abs(amount), 0) < 100000000
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entry_id) = 1)
    SELECT row_count AS loaded_rows, null_user + null_score + null_amount = 0 AS completeness_passed,
           negative_amount + bad_score + bad_status = 0 AS validity_passed,
           duplicate_ids = 0 AS uniqueness_passed, list_sum({_ALL_COUNTS})::BIGINT AS violations,
           len([n FOR n IN {_ALL_COUNTS} IF n > 0])::INT AS issue_count, {_VERDICT} AS verdict
    FROM (SELECT {_RULE_COUNTS} FROM loaded)"""

DAILY_VERDICTS = f"""
    SELECT *, {_VERDICT} AS verdict
    FROM (SELECT booked_at::DATE AS booked_day, {_RULE_COUNTS} FROM ledger_entries GROUP BY booked_day)"""

QUARANTINED_ENTRIES = """
    SELECT entry_id, transaction_id, [reason FOR reason IN found IF reason IS NOT NULL] AS reasons
    FROM (SELECT *, [if(user_id IS NULL, 'null_user', NULL), if(risk_score IS NULL, 'null_score', NULL),
                     if(amount IS NULL, 'null_amount', NULL), if(amount < 0, 'negative_amount', NULL),
                     if(risk_score < 0 OR risk_score > 1, 'bad_score', NULL),
                     if(status NOT IN ('approved', 'flagged', 'blocked'), 'bad_status', NULL),
                     CASE WHEN transaction_id IS NULL THEN 'null_id'
                          WHEN entry_id > min(entry_id) OVER (PARTITION BY transaction_id)
                          THEN 'duplicate_id' END] AS found
          FROM ledger_entries)
    WHERE list_count(found) > 0"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, '{column}' AS column_name, {count_expr} AS violations FROM ledger_entries"
    for rule, column, count_expr in [
        ("not_null", "transaction_id", "count(*) - count(transaction_id)"),
        ("not_null", "user_id", "count(*) - count(user_id)"),
        ("not_null", "amount", "count(*) - count(amount)"),
        (
            "unique",
            "transaction_id",
            "count(transaction_id) - count(DISTINCT transaction_id)",
        ),
        (
            "max_length",
            "transaction_id",
            "count(*) FILTER (length(transaction_id) > 50)",
        ),
        ("max_length", "user_id", "count(*) FILTER (length(user_id) > 50)"),
        ("max_length", "merchant_id", "count(*) FILTER (length(merchant_id) > 50)"),
        ("max_length", "status", "count(*) FILTER (length(status) > 20)"),
        ("numeric_range", "amount", "count(*) FILTER (abs(amount) >= 100000000)"),
    ]
)

CHECK_RESULTS = f"""
    SELECT check_name, sum(n) = 0 AS passed, coalesce(list(issue ORDER BY place) FILTER (n > 0), []) AS issues
    FROM {_FINDINGS} GROUP BY check_name"""

NUMBERED_ISSUES = f"""
    SELECT row_number() OVER (ORDER BY place)::INT AS issue_no, check_name, n AS violations, issue
    FROM {_FINDINGS} WHERE n > 0"""

TAGGED_ENTRIES = """
    SELECT entry_id, transaction_id, user_id, amount, risk_score, status
    FROM ledger_entries WHERE transaction_id LIKE '%VALID%'"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count(value) AS null_count,
               count(DISTINCT value) AS distinct_count, coalesce(max(copies), 0) AS top_count,
               if({is_text}, count(*) FILTER (value::VARCHAR = ''), NULL) AS empty_count,
               if({is_text}, max(length(value::VARCHAR)), NULL)::INT AS max_length
        FROM (SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS copies
              FROM ledger_entries)"""
    for is_text, columns in [
        (True, ["transaction_id", "user_id", "merchant_id", "status"]),
        (False, ["entry_id", "amount", "risk_score", "booked_at"]),
    ]
    for column in columns
)
