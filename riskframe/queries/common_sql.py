"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

MERCHANT_POINTS = "(CASE WHEN merchant IN ('Apple', 'Amazon') THEN 10 ELSE 5 END)"

FEED = f"""(
    SELECT *,
           amount::DOUBLE / 100 + {MERCHANT_POINTS} AS score,
           amount::BIGINT + 100 * {MERCHANT_POINTS} AS cents,
           CASE WHEN cents > 5000 THEN 'HIGH' WHEN cents > 2500 THEN 'MEDIUM'
                WHEN cents IS NOT NULL THEN 'LOW' END AS tier,
           coalesce(merchant IN ('Shell', 'Starbucks'), false) AS blacklisted,
           received_at::DATE AS received_day,
           CASE WHEN strftime(try_cast(txn_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = txn_time
                THEN try_cast(txn_time AS TIMESTAMP) END AS paid_at
    FROM card_transactions)"""

MESSAGES = f"(SELECT DISTINCT * FROM {FEED})"

TRANSACTIONS = f"""(
    SELECT * FROM {FEED} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1)"""

FIRST_ENTRIES = """(
    SELECT * FROM ledger_entries WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entry_id) = 1)"""

EXCEEDS_VELOCITY_LIMIT = "count(*) OVER (PARTITION BY batch_id, merchant) > 3"


def rounded_mean(cents: str) -> str:
    """Build SQL for the mean of a value in hundredths, rounded half away from zero using integer arithmetic."""
    total = f"sum(({cents})::BIGINT)"
    count = f"count({cents})"
    return f"((sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::BIGINT * 0.01)::DECIMAL(10,2)"


def json_text(document: str, path: str) -> str:
    """Build SQL that extracts the string at a JSON path, or null if the value is not a string."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def _json_number(path: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return f"CASE WHEN json_type(item, '{path}') IN ({json_types}) THEN try_cast(item ->> '{path}' AS {sql_type}) END"


def _response_objects(endpoint: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT response_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
            FROM (SELECT response_id, json_extract(try_cast(body AS JSON), '$[*]') AS items
                  FROM api_responses WHERE endpoint = '{endpoint}' AND http_status = 200))
        WHERE json_type(item) = 'OBJECT')"""


USERS = f"""(
    SELECT response_id, pos, {_json_number("$.id", "BIGINT")} AS id,
           {json_text("item", "$.name")} AS name,
           {json_text("item", "$.username")} AS username,
           {json_text("item", "$.email")} AS email,
           {json_text("item", "$.company.name")} AS company_name,
           {json_text("item", "$.address.country")} AS home_country,
           CASE WHEN json_type(item, '$.devices') = 'ARRAY' THEN item ->> '$.devices[*]' END AS devices,
           {_json_number("$.behavioralRisk", "DOUBLE")} AS behavioral_risk
    FROM {_response_objects("/users")})"""

POSTS = f"""(SELECT {_json_number("$.userId", "BIGINT")} AS author FROM {_response_objects("/posts")})"""

IS_LATEST_USER_RECORD = (
    "row_number() OVER (PARTITION BY id ORDER BY response_id DESC, pos DESC) = 1"
)
