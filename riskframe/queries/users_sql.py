"""DuckDB SQL reference queries for ``riskframe.queries.users``."""

from riskframe.queries.common_sql import (
    IS_LATEST_USER_RECORD,
    POSTS,
    USERS,
    json_text,
    rounded_mean,
)

POST_COUNTS = (
    f"SELECT author AS user_id, count(*) AS post_count FROM {POSTS} GROUP BY author"
)

_ACTIVE_USERS = f"""(
    SELECT listed.*, coalesce(post_count, 0) AS n
    FROM {USERS} listed LEFT JOIN ({POST_COUNTS}) ON id IS NOT DISTINCT FROM user_id)"""

_RISK_SCORES = f"""(
    SELECT *, least(least(n::DOUBLE / 15, 0.6) + behavioral_risk, 0.99) AS score,
           try_cast(round(try_cast(score AS DECIMAL(18,10)), 2) AS DECIMAL(3,2)) AS new_score,
           CASE WHEN score >= 0.8 THEN 'blocked' WHEN score >= 0.5 THEN 'flagged' ELSE 'approved' END
               AS new_status
    FROM {_ACTIVE_USERS} WHERE id IS NOT NULL AND behavioral_risk IS NOT NULL)"""

_LATEST_RISK_SCORES = f"(SELECT * FROM {_RISK_SCORES} QUALIFY {IS_LATEST_USER_RECORD})"

_STORED_USERS = (
    "(SELECT * FROM user_risk_store QUALIFY id = min(id) OVER (PARTITION BY user_id))"
)

_SCORE_STATS = f"""
    count(*) AS users, {rounded_mean("risk_score * 100")} AS avg_risk,
    min(risk_score)::DECIMAL(10,2) AS min_risk, max(risk_score)::DECIMAL(10,2) AS max_risk"""


def _merged_users(risk_scores_sql: str) -> str:
    """Build the query for the merged table, omitting the surrogate key, which is unspecified for new users."""
    return f"""
        SELECT user_id,
               if(id IS NULL, first_username, username) AS username,
               if(id IS NULL, first_email, email) AS email,
               coalesce(n::INT, activity_count) AS activity_count,
               coalesce(new_score, risk_score) AS risk_score,
               coalesce(new_status, status) AS status,
               if(id IS NULL, first_company, company) AS company,
               if(id IS NULL, TIMESTAMP '2025-04-28', created_at) AS created_at,
               if(n IS NULL, updated_at, TIMESTAMP '2025-04-28') AS updated_at
        FROM {_STORED_USERS} FULL JOIN (
            SELECT 'API_USER_' || id AS user_id, n, new_score, new_status,
                   first_value(coalesce(username, 'unknown')) OVER listings AS first_username,
                   first_value(coalesce(email, 'unknown')) OVER listings AS first_email,
                   first_value(coalesce(company_name, 'Unknown')) OVER listings AS first_company
            FROM {risk_scores_sql} WHERE new_score IS NOT NULL
            WINDOW listings AS (PARTITION BY id ORDER BY response_id, pos)
            QUALIFY {IS_LATEST_USER_RECORD}) USING (user_id)"""


UPSERTED_USERS = _merged_users(_RISK_SCORES)

REFRESHED_USERS = _merged_users(_LATEST_RISK_SCORES)

REFRESHED_SCORE_STATS = (
    f"SELECT status, {_SCORE_STATS} FROM ({REFRESHED_USERS}) GROUP BY status"
)

ACTIVITY_COUNTS = f"""
    SELECT count(*) AS users, (SELECT count(*) FROM {POSTS}) AS posts, count(*) FILTER (n > 10) AS suspicious,
           count(*) FILTER (n > 10 AND place <= 5) AS suspicious_first_five
    FROM (SELECT n, row_number() OVER (ORDER BY response_id, pos) AS place FROM {_ACTIVE_USERS})"""

USER_RECORDS = (
    f"SELECT response_id, pos, id, name, username, email, company_name FROM {USERS}"
)

USER_DETAILS = f"""
    SELECT response_id, coalesce(json_type(document) = 'OBJECT', false) AS well_formed,
           {json_text("document", "$.name")} AS name, {json_text("document", "$.email")} AS email,
           {json_text("document", "$.company.name")} AS company_name
    FROM (SELECT response_id, try_cast(body AS JSON) AS document FROM api_responses
          WHERE endpoint = '/users/{{id}}' AND http_status = 200)"""

SUSPICIOUS_USERS = f"""
    SELECT id AS user_id, name, least(n::DOUBLE / 20, 0.99) AS risk_score,
           n || ' posts (high activity)' AS reason
    FROM {_ACTIVE_USERS} WHERE n > 10 QUALIFY {IS_LATEST_USER_RECORD}"""

TOP_RISK_USERS = """
    SELECT row_number() OVER (ORDER BY risk_score DESC, user_id)::INT AS position,
           user_id, username, email, risk_score, status, activity_count
    FROM user_risk_store WHERE risk_score > 0.70 QUALIFY position <= 10"""

STATUS_REPORT = f"""
    SELECT *,
           if(is_total, 'TOTAL USERS: ' || users || ' | AVERAGE RISK: ' || avg_risk,
              format('{{:<10}} | Count: {{:>3}}', upper(status), users)
                  || ' | Avg: ' || avg_risk || ' | Range: ' || min_risk || '-' || max_risk) AS line
    FROM (SELECT grouping(status) = 1 AS is_total, status, {_SCORE_STATS}
          FROM user_risk_store GROUP BY ROLLUP (status))"""

STATUS_TRANSITIONS = f"""
    SELECT CASE WHEN id IS NULL THEN 'new_only' WHEN n IS NULL THEN 'stored_only' ELSE 'both' END AS presence,
           status AS old_status, new_status, count(*) AS users
    FROM {_STORED_USERS}
    FULL JOIN (SELECT 'API_USER_' || id AS user_id, n, new_status FROM {_LATEST_RISK_SCORES}) USING (user_id)
    GROUP BY ALL"""
