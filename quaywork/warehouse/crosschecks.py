"""DuckDB reference queries that give the expected results of the cross-table jobs in tests."""

# The columns of each table, in schema order.
_TABLE_COLUMNS = {
    "scenario_pnl": "jobid scenarioid migration_pl default_pl",
    "risk_runs": "jobid book_id run_date submitted_at rerun_of planned_scenarios",
    "policy_quotes": (
        "quote_id broker_id product quoted_at updated_at cover_start premium vehicle drivers "
        "addons remarks receipt purchased"
    ),
    "feed_messages": "message_id sub_name published_at event_at publisher payload",
}

ALL_RESULTS = "SELECT * FROM scenario_pnl"

COLUMN_STATS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no,
           count(*) AS row_count, count(*) - count({name}) AS null_count
    FROM {table}
    """
    for table, names in _TABLE_COLUMNS.items()
    for position, name in enumerate(names.split(), start=1)
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_count,
           max(length({name}::VARCHAR)) FILTER (typeof({name}) = 'VARCHAR')::INT AS max_chars
    FROM {table}
    """
    for table in ("scenario_pnl", "policy_quotes")
    for name in _TABLE_COLUMNS[table].split()
    if name not in ("vehicle", "drivers", "addons")
)

HOT_KEYS = " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, {key} AS key_value, count(*) AS approx_rows,
           (SELECT count({key}) FROM {table}) AS total_rows
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING approx_rows * 100 >= total_rows
    """ for table, key in (("scenario_pnl", "jobid"), ("feed_messages", "publisher")))

ARCHIVE_CONTROL = """
SELECT jobid,
       count(*) FILTER (run_date IS NULL OR run_date >= '2021-01-08') AS live_rows,
       count(*) FILTER (run_date < '2021-01-08') AS archived_rows,
       count(*) FILTER (run_date >= '2021-01-05' AND run_date < '2021-01-08') AS moved_rows,
       sum(migration_pl) FILTER (run_date < '2021-01-08' AND isfinite(migration_pl)) AS archived_sum
FROM scenario_pnl LEFT JOIN risk_runs USING (jobid) GROUP BY jobid
"""

_SUMMARY_SQL_TEMPLATE = """(
SELECT {{'broker_id': broker_id, 'product': product, 'cover_start': cover_start}} AS key,
       count(*) AS n, coalesce(sum(premium), 0)::DECIMAL(22, 2) AS total
FROM (SELECT DISTINCT ON (quote_id) * FROM {}) GROUP BY key)"""

MERGED_SUMMARY = f"""
SELECT unnest(key),
       CASE WHEN old.n IS NULL THEN 'inserted' WHEN new.n IS NULL THEN 'deleted'
            WHEN (old.n, old.total) <> (new.n, new.total) THEN 'updated' ELSE 'kept' END AS action,
       new.n AS quote_count, new.total AS premium_sum
FROM {_SUMMARY_SQL_TEMPLATE.format("policy_quotes_mirror")} AS old
FULL JOIN {_SUMMARY_SQL_TEMPLATE.format("policy_quotes")} AS new USING (key)
"""

QUOTE_EXTRACT = """
SELECT quote_id, trim(product, ' ') AS product,
       timezone('America/New_York', timezone('UTC', quoted_at))::DATE AS local_date,
       last_day(local_date) AS month_end, format('{:,.2f}', premium) AS premium_text,
       median(premium::DOUBLE) OVER (PARTITION BY trim(product, ' ')) AS median_premium,
       to_json([entry[3] FOR entry IN list_sort([
           (d.age, d.claims IS NOT NULL, d) FOR d IN coalesce(drivers, []) IF d.age IS NOT NULL
       ])])::VARCHAR AS drivers_json
FROM (SELECT DISTINCT ON (quote_id) * FROM policy_quotes)
"""
