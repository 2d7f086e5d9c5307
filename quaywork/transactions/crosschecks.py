"""DuckDB reference queries that give the expected results of the transaction jobs in tests."""

from quaywork.transactions.records import TRANSACTION_COLUMNS

# Parse each non-empty line of each file into a list of values; the header has record_no 0.
_PARSED_LINES_SQL = r"""
WITH tokens AS (
    SELECT file_path, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT file_path,
                 regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                                    '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,|\r?\n)') AS found
          FROM txn_files)),
fields AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)\z', '') AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_path ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line) - 1 AS record_no,
       list(if(field[1] = '"', replace(field[2:-2], '""', '"'), field) ORDER BY place) AS items
FROM fields GROUP BY file_path, line HAVING list(field) <> ['']
"""

_COLUMN_PROJECTIONS = ", ".join(
    f"nullif(body.items[len(head.items) + 1 - list_position(list_reverse(head.items), '{name}')], "
    f"'') AS {name}"
    for name in TRANSACTION_COLUMNS
)

TRANSACTION_RECORDS = f"""
WITH lines AS ({_PARSED_LINES_SQL})
SELECT file_path, body.record_no, {_COLUMN_PROJECTIONS}
FROM lines AS body JOIN lines AS head USING (file_path)
WHERE head.record_no = 0 AND body.record_no > 0
"""

VALID_TRANSACTIONS = rf"""
SELECT * REPLACE (try_cast(booked_at AS TIMESTAMP) AS booked_at,
                  try_cast(amount AS DECIMAL(14, 2)) AS amount)
FROM ({TRANSACTION_RECORDS})
WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
  AND strftime(try_strptime(booked_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = booked_at
  AND booked_at >= '0001' AND regexp_full_match(amount, ' *[+-]?[0-9]{{1,12}}(\.[0-9]{{1,2}})? *')
"""

_EXPECTED_COLUMNS = list(TRANSACTION_COLUMNS)

HEADER_DRIFT = f"""
WITH lines AS ({_PARSED_LINES_SQL}),
files AS (
    SELECT txn_files.file_path, coalesce(head.items, []) AS names,
           count(body.items) AS record_count,
           count(*) FILTER (len(body.items) < len(head.items)) AS short_records,
           count(*) FILTER (len(body.items) > len(head.items)) AS long_records
    FROM txn_files
    LEFT JOIN lines AS head ON head.file_path = txn_files.file_path AND head.record_no = 0
    LEFT JOIN lines AS body ON body.file_path = txn_files.file_path AND body.record_no > 0
    GROUP BY ALL)
SELECT file_path,
       CASE WHEN names = [] THEN 'empty' WHEN names = {_EXPECTED_COLUMNS} THEN 'exact'
            WHEN list_unique(names) < len(names) THEN 'repeated'
            WHEN list_sort(names) = {sorted(_EXPECTED_COLUMNS)} THEN 'reordered'
            ELSE 'different' END AS status,
       coalesce(array_to_string([name FOR name IN {sorted(_EXPECTED_COLUMNS)} IF name NOT IN names], ','),
                '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN list_sort(list_distinct(names))
                                 IF name NOT IN {_EXPECTED_COLUMNS}], ','), '') AS extra_columns,
       record_count, short_records, long_records
FROM files
"""

ACCOUNT_BALANCES = f"""
WITH days AS (
    SELECT account_id, currency, booked_at::DATE AS booked_date, count(*) AS txn_count,
           sum(amount)::DECIMAL(24, 2) AS net_amount
    FROM (SELECT DISTINCT txn_id, account_id, currency, booked_at, amount
          FROM ({VALID_TRANSACTIONS}))
    GROUP BY ALL)
SELECT days.*, sum(past.net_amount)::DECIMAL(24, 2) AS balance,
       sum(past.net_amount) FILTER (days.booked_date - past.booked_date <= 6)::DECIMAL(24, 2)
           AS week_amount,
       max(past.booked_date) FILTER (past.booked_date < days.booked_date) AS previous_date
FROM days JOIN days AS past
  ON past.account_id = days.account_id AND past.currency IS NOT DISTINCT FROM days.currency
 AND past.booked_date <= days.booked_date
GROUP BY ALL
"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PREDICATES = {
    "bigint": r"regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL",
    "double": (
        r"regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        "AND isfinite(try_cast(value AS DOUBLE))"
    ),
    "boolean": "lower(value) IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')",
    "date": f"regexp_full_match(value, '{_DATE_PATTERN}') AND year(try_cast(value AS DATE)) > 0",
    "timestamp_ntz": (
        rf"regexp_full_match(value, '{_DATE_PATTERN}[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?') "
        "AND year(try_cast(value AS TIMESTAMP)) > 0"
    ),
    "string": "true",
}
_TYPE_MISMATCHES_SQL = " UNION ALL ".join(
    f"SELECT column_name, count(value) AS value_count, '{type_name}' AS suggested_type, "
    f"count(value) - count(value) FILTER ({predicate}) AS misfit_count, {priority} AS place "
    "FROM cells GROUP BY column_name"
    for priority, (type_name, predicate) in enumerate(_TYPE_PREDICATES.items())
)

SUGGESTED_TYPES = f"""
WITH lines AS ({_PARSED_LINES_SQL}),
cells AS (
    SELECT unnest(head.items) AS column_name, nullif(trim(unnest(body.items), ' '), '') AS value
    FROM lines AS body JOIN lines AS head USING (file_path)
    WHERE head.record_no = 0 AND body.record_no > 0)
SELECT * EXCLUDE (place) FROM ({_TYPE_MISMATCHES_SQL})
WHERE column_name IS NOT NULL AND misfit_count * 20 <= value_count
  AND (value_count > 0 OR suggested_type = 'string')
QUALIFY place = min(place) OVER (PARTITION BY column_name)
"""
