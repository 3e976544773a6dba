"""DuckDB reference queries for ``riskframe.queries.files``."""

_TOKEN = r'("(?:[^"]|"")*"|[^",\n]*?)(,|\r?\n)'


def _csv_lines(table: str) -> str:
    """Build SQL that splits CSV lines into fields. Quoting is valid if field/delimiter tokens cover the whole file."""
    return rf"""(
        WITH ended AS (
            SELECT file_id, if(ends_with(csv_text, chr(10)), csv_text, csv_text || chr(10)) AS text
            FROM {table}),
        split AS (SELECT *, regexp_extract_all(text, '{_TOKEN}') AS tokens FROM ended),
        tokens AS (
            SELECT file_id, array_to_string(tokens, '') = text AS well_quoted,
                   generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM split),
        placed AS (
            SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
                   count(*) FILTER (ends_with(token, chr(10))) OVER (
                       PARTITION BY file_id ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
            FROM tokens)
        SELECT file_id, well_quoted, line_no,
               list(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, '')) ORDER BY place) AS fields
        FROM placed GROUP BY file_id, well_quoted, line_no)"""


def _parse_integer(text: str, sql_type: str) -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {sql_type}), NULL)"


def _field_by_name(name: str) -> str:
    return f"fields[len(header) + 1 - list_position(list_reverse(header), '{name}')]"


_EMPLOYEE_VALUES = (
    "serial_number, company_name, employee_markme, description, leave_days"
)

DISTINCT_EMPLOYEE_RECORDS = f"""
    SELECT file_id, min(line_no)::INT AS record_no, {_EMPLOYEE_VALUES}, count(*)::INT AS copies
    FROM (SELECT file_id, line_no, {_parse_integer("fields[1]", "BIGINT")} AS serial_number,
                 fields[2] AS company_name, fields[3] AS employee_markme, fields[4] AS description,
                 {_parse_integer("fields[5]", "INT")} AS leave_days
          FROM {_csv_lines("employee_files")} WHERE well_quoted AND line_no > 0
          QUALIFY bool_and(len(fields) = 5 AND (fields[1] IS NULL) = (serial_number IS NULL)
                           AND (fields[5] IS NULL) = (leave_days IS NULL)) OVER (PARTITION BY file_id))
    GROUP BY ALL"""

_EMPLOYEE_STATES = f"""(
    SELECT file_id, {_EMPLOYEE_VALUES} FROM ({DISTINCT_EMPLOYEE_RECORDS})
    QUALIFY count(*) OVER (PARTITION BY file_id) = count(DISTINCT serial_number) OVER (PARTITION BY file_id)
    UNION ALL SELECT NULL, {_EMPLOYEE_VALUES} FROM employees)"""

MERGED_EMPLOYEES = f"""
    SELECT serial_number, first_value(company_name) OVER states AS company_name,
           employee_markme, description, leave_days
    FROM {_EMPLOYEE_STATES}
    WINDOW states AS (PARTITION BY serial_number ORDER BY file_id NULLS FIRST)
    QUALIFY lead(file_id) OVER states IS NULL"""

DOWNLOAD_CHANGE_COUNTS = f"""
    WITH counted AS (
        SELECT file_id, count(*) FILTER (is_first) AS new, count(*) FILTER (NOT is_first) AS known
        FROM (SELECT file_id, row_number() OVER (PARTITION BY serial_number ORDER BY file_id NULLS FIRST) = 1
                  AS is_first FROM {_EMPLOYEE_STATES})
        GROUP BY file_id),
    bare AS (
        SELECT file_id, bool_and(well_quoted AND line_no = 0) AS has_no_records
        FROM {_csv_lines("employee_files")} GROUP BY file_id)
    SELECT file_id, if(new IS NOT NULL OR has_no_records, 'merged', 'rejected') AS outcome,
           if(has_no_records, 0, new) AS inserted, if(has_no_records, 0, known) AS updated
    FROM employee_files LEFT JOIN counted USING (file_id) LEFT JOIN bare USING (file_id)"""

EMPLOYEE_VERSIONS = f"""
    SELECT serial_number, (row_number() OVER versions)::INT AS version_no, employee_markme, description,
           leave_days, file_id AS from_file_id, lead(file_id) OVER versions AS to_file_id
    FROM (SELECT *, to_json([employee_markme, description, leave_days::VARCHAR])::VARCHAR AS state
          FROM {_EMPLOYEE_STATES}
          QUALIFY state IS DISTINCT FROM
                  lag(state) OVER (PARTITION BY serial_number ORDER BY file_id NULLS FIRST))
    WINDOW versions AS (PARTITION BY serial_number ORDER BY file_id NULLS FIRST)"""

# Header (record 0) and data records of each landing file, with a flag for whether the whole file is parseable.
LANDED_LINES = rf"""(
    SELECT file_id, record_no, nullif({_field_by_name("transaction_id")}, '') AS transaction_id,
           nullif({_field_by_name("merchant")}, '') AS merchant,
           nullif({_field_by_name("timestamp")}, '') AS txn_time,
           CASE WHEN list_position(header, 'amount') IS NULL THEN 0
                WHEN regexp_full_match({_field_by_name("amount")}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast({_field_by_name("amount")} AS DOUBLE) END AS amount,
           bool_and(well_quoted AND (record_no = 0 OR amount IS NOT NULL)) OVER (PARTITION BY file_id)
               AS readable
    FROM (SELECT *, first_value(fields) OVER lines AS header, (row_number() OVER lines - 1)::INT AS record_no
          FROM {_csv_lines("landing_files")} WHERE len(fields) > 1 OR fields[1] IS NOT NULL OR NOT well_quoted
          WINDOW lines AS (PARTITION BY file_id ORDER BY line_no)))"""

LARGE_LANDED_PAYMENTS = f"""
    SELECT file_id, record_no, transaction_id, merchant, amount
    FROM {LANDED_LINES} WHERE readable AND record_no > 0 AND amount > 5000"""

HEADER_LAYOUTS = r"""
    SELECT header, files, if(header = '', 0, len(names))::INT AS field_count,
           (len(names) + 1 - list_position(list_reverse(names), 'amount'))::INT AS amount_position,
           first_seen, last_seen
    FROM (SELECT *, [trim(name, '"') FOR name IN
                     regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS names
          FROM (SELECT regexp_replace(split_part(csv_text, chr(10), 1), '\r$', '') AS header,
                       count(*) AS files, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
                FROM landing_files GROUP BY header))"""

_CLEAN_SALES = (
    "(SELECT * FROM product_sales WHERE length(product) > 0 AND amount IS NOT NULL)"
)

SALES_TOTALS = f"""
    SELECT (SELECT count(*) FROM product_sales) AS extracted, count(*) AS loaded,
           coalesce(sum(amount::BIGINT * quantity), 0)::BIGINT AS total_revenue
    FROM {_CLEAN_SALES}"""

PRODUCT_RANKING = f"""
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
    FROM (SELECT product, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
                 coalesce(sum(amount::BIGINT * quantity), 0)::BIGINT AS revenue
          FROM {_CLEAN_SALES} GROUP BY product)"""
