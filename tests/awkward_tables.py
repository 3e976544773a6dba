"""Generate edge-case copies of the sample tables with hot keys, nulls, duplicate rows and malformed text.

All text added here, malformed or not, is synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.schemas import TABLES
from tests.support import add_input_file

# Falls in New York's daylight saving time gap, to catch any use of the session time zone.
FIXED_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

NULLABLE_COLUMNS = {
    "card_transactions": [
        "transaction_id",
        "user_id",
        "amount",
        "merchant",
        "txn_time",
        "device_id",
        "country",
    ],
    "ledger_entries": [
        "transaction_id",
        "user_id",
        "amount",
        "merchant_id",
        "risk_score",
        "status",
        "booked_at",
    ],
    "external_reports": ["transaction_id", "amount", "risk_score", "status"],
    "check_results": ["transaction_id", "outcome"],
    "user_risk_store": [
        "username",
        "email",
        "activity_count",
        "risk_score",
        "status",
        "company",
        "created_at",
    ],
    "employees": ["company_name", "employee_markme", "description", "leave_days"],
    "product_sales": ["product", "amount", "quantity"],
}

# Each (fraction, overrides) entry assigns the same values to roughly that fraction of a table's rows.
SKEWED_VALUES = {
    "card_transactions": [
        (0.33, {"user_id": "USER1002"}),
        (0.33, {"merchant": "Amazon"}),
        (0.33, {"batch_id": 7}),
        (0.03, {"device_id": "USER1002"}),
        (0.10, {"transaction_id": "TXN_HOT", "received_at": FIXED_TIMESTAMP}),
        (
            0.15,
            {
                "user_id": "USER1002",
                "merchant": "Shell",
                "amount": 4000,
                "txn_time": "2025-03-09 02:30:00",
            },
        ),
        (0.01, {"amount": 2**31 - 1}),
        (0.01, {"amount": -(2**31)}),
        (0.01, {"user_id": "", "merchant": "", "country": ""}),
        (0.01, {"merchant": ' a\\"b,\r\nc\r'}),
        (0.01, {"merchant": "😀" * 100}),
        (0.01, {"txn_time": "2025-03-09 02:30:00\n"}),
        (0.01, {"txn_time": "2025-3-9 02:30:00"}),
    ],
    "ledger_entries": [
        (0.33, {"transaction_id": "TXN_HOT"}),
        (0.33, {"risk_score": Decimal("0.95"), "amount": Decimal("1234567.50")}),
        (0.20, {"booked_at": FIXED_TIMESTAMP}),
        (0.05, {"risk_score": Decimal("-0.05"), "status": "x'); DROP TABLE t;--"}),
        (0.02, {"transaction_id": "😀" * 50}),
        (0.02, {"transaction_id": "￮"}),
        (0.02, {"amount": Decimal("-100000000.00")}),
    ],
    "external_reports": [
        (0.33, {"transaction_id": "TXN_HOT", "delivered_at": FIXED_TIMESTAMP})
    ],
    "check_results": [
        (
            0.10,
            {
                "transaction_id": "TXN_HOT",
                "checked_at": FIXED_TIMESTAMP + timedelta(seconds=120),
                "outcome": "pass",
            },
        ),
        (
            0.20,
            {
                "transaction_id": "TXN_HOT",
                "checked_at": FIXED_TIMESTAMP + timedelta(seconds=120, microseconds=1),
            },
        ),
    ],
    "user_risk_store": [
        (0.1, {"status": "held for a second look"}),
        (0.2, {"status": "blocked"}),
    ],
    "product_sales": [
        (0.33, {"product": " "}),
        (0.33, {"quantity": 0}),
        (0.02, {"amount": 2**31 - 1}),
    ],
}

RESPONSE_BODIES = [
    '[{"id": 1002, "name": 5, "email": "", "company": "x", "devices": [], "behavioralRisk": 0.125}]',
    '[1, null, "{}", {"id": "7"}, [{"id": 8}], {"id": 1.5, "userId": 1.5}, {"ID": 3, "userId": "3"}]',
    '[{"id": 1003, "behavioralRisk": "0.1", "devices": "DEV1", "address": {"country": 1}, "userId": 1003}]',
    '[{"id": 99, "behavioralRisk": 0, "username": "a"}, {"id": 99, "behavioralRisk": 4e-1, "username": "b"}]',
    '[{"id": 99999999999999999999, "name": "caf\\u00e9\\n", "nested": {"userId": 1002}}]',
    '{"name": " a ", "email": 1, "company": {"name": "b"}}',
    '{"name": "a"} {"name": "b"}',
    '[{"id": 5, "userId": 5}] trailing',
    '[{"id": 5, "userId": 5}]]',
    '[{"id": 5, "userId": 5}], 1',
    '[{"id": 5, "userId": 5}, {"id":',
    "[{'id': 5}]",
    " [ ] ",
    "{}",
    "null",
    " ",
]

EMPLOYEE_FILES = [
    "",
    "only a header",
    'h\n1,,"","a,""b""\r\nc",\n1,,"","a,""b""\r\nc",\n+1,,"","a,""b""\r\nc",',
    "h\r\n1,Late Co,x,y,-3\r\n",
    "h\n2,a,b,c,1\n\n",
    "h\n2,a,b,c,1,\n",
    "h\n2,a,b,c,2147483648\n",
    'h\n2,a,b,c,""\n',
    "h\n2,a,b,c,1.0\n",
    'h\n2,a"b,c,d,1\n',
    'h\n2,"a"b,c,d,1\n',
    'h\n2,"a,b,c,1\n',
    "h\n,a,b,c,1\n",
    'h\n2,a,b,,1\n2,a,b,"",1\n',
    *[f"h\n3,Busy Co,name,note,{number // 3 % 4}\n" for number in range(120)],
]

PAYMENT_FILES = [
    "",
    "\r\n",
    "amount",
    '\n\namount,transaction_id\r\n\r\n 5.0001e3 ,A,extra\r\n5000\r\n+6000.,\r\n.5,""\r\n',
    'amount,merchant,"amount"\nx," a\nb ",7000',
    "Amount\n9000\n",
    "transaction_id,amount\nA\n",
    'amount\n""\n',
    "amount\nNaN\n",
    "amount\n1_000\n",
    "amount\n7000d\n",
    'amount,merchant\n7000,"open\n',
    '"a,b",amount\n1,8000\n',
    '"a,b",amount\n1,8000\n',
]


def write_edge_case_tables(source_dir, data_dir):
    """Inject edge cases into the sample tables and write each as two files in random row order."""
    rng = random.Random(7)
    for table in TABLES:
        original = pq.read_table(f"{source_dir}/{table}.parquet")
        rows = original.to_pylist()
        if table == "card_transactions":
            rows = list({row["message_id"]: row for row in rows}.values())
        for row in rows:
            for fraction, overrides in SKEWED_VALUES.get(table, []):
                row.update(overrides if rng.random() < fraction else {})
            row.update(
                {
                    column: None
                    for column in NULLABLE_COLUMNS.get(table, [])
                    if rng.random() < 0.04
                }
            )
        if table in ("card_transactions", "external_reports", "product_sales"):
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
        rows += _extra_rows(table)
        rng.shuffle(rows)
        for half in (rows[::2], rows[1::2]):
            add_input_file(data_dir, table, pa.Table.from_pylist(half, original.schema))


def _extra_rows(table):
    if table == "merchants":
        return [
            dict(
                merchant_id=f"TWIN{n}",
                merchant="Amazon",
                category="twin",
                blacklisted_from=FIXED_TIMESTAMP,
            )
            for n in "12"
        ]
    if table == "api_responses":
        responses = [
            (endpoint, body)
            for endpoint in ("/users", "/posts", "/users/{id}")
            for body in RESPONSE_BODIES
        ]
        return [
            dict(
                response_id=10**12 + n,
                endpoint=endpoint,
                url=endpoint,
                http_status=200,
                body=body,
                fetched_at=FIXED_TIMESTAMP,
            )
            for n, (endpoint, body) in enumerate(responses)
        ]
    csv_texts = {"employee_files": EMPLOYEE_FILES, "landing_files": PAYMENT_FILES}.get(
        table, []
    )
    return [
        dict(
            file_id=n,
            file_name="same.csv",
            fetched_at=FIXED_TIMESTAMP,
            arrived_at=FIXED_TIMESTAMP,
            csv_text=text,
        )
        for n, text in enumerate(csv_texts)
    ]
