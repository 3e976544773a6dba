"""Explicit schemas for the input tables and the user service's JSON payloads. Schemas are never inferred."""

TABLES = {
    "card_transactions": """
        message_id BIGINT, batch_id BIGINT, transaction_id STRING, user_id STRING, amount INT,
        merchant STRING, txn_time STRING, device_id STRING, country STRING, received_at TIMESTAMP_NTZ""",
    "ledger_entries": """
        entry_id BIGINT, transaction_id STRING, user_id STRING, amount DECIMAL(12,2), merchant_id STRING,
        risk_score DECIMAL(3,2), status STRING, booked_at TIMESTAMP_NTZ""",
    "external_reports": """
        report_day DATE, transaction_id STRING, amount DECIMAL(12,2), risk_score DECIMAL(3,2),
        status STRING, delivered_at TIMESTAMP_NTZ""",
    "check_results": """
        result_id BIGINT, transaction_id STRING, check_name STRING, outcome STRING,
        checked_at TIMESTAMP_NTZ""",
    "fraud_labels": "transaction_id STRING, is_fraud BOOLEAN, decided_at TIMESTAMP_NTZ",
    "merchants": "merchant_id STRING, merchant STRING, category STRING, blacklisted_from TIMESTAMP_NTZ",
    "api_responses": """
        response_id BIGINT, endpoint STRING, url STRING, http_status INT, body STRING,
        fetched_at TIMESTAMP_NTZ""",
    "user_risk_store": """
        id BIGINT, user_id STRING, username STRING, email STRING, activity_count INT,
        risk_score DECIMAL(3,2), status STRING, company STRING, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ""",
    "employees": """
        serial_number BIGINT, company_name STRING, employee_markme STRING, description STRING,
        leave_days INT""",
    "employee_files": "file_id BIGINT, fetched_at TIMESTAMP_NTZ, csv_text STRING",
    "landing_files": "file_id BIGINT, file_name STRING, arrived_at TIMESTAMP_NTZ, csv_text STRING",
    "product_sales": "sale_id BIGINT, product STRING, amount INT, quantity INT",
}

USER_JSON = """
    id BIGINT, name STRING, username STRING, email STRING, address STRUCT<country: STRING>,
    company STRUCT<name: STRING>, devices ARRAY<STRING>, behavioralRisk DOUBLE"""

POST_JSON = "userId BIGINT"
