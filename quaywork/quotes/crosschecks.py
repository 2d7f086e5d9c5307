"""Reference DuckDB SQL queries that define the expected output of the quote jobs in tests."""

_COMPARED_COLUMNS = (
    "broker_id product quoted_at updated_at cover_start premium vehicle drivers addons remarks "
    "receipt purchased"
).split()

COPIED_QUOTES = """
SELECT quote_id, broker_id, product, quoted_at, updated_at, cover_start, premium,
       vehicle.body AS vehicle_body, vehicle.built AS vehicle_built,
       vehicle.worth AS vehicle_worth, len(drivers)::INT AS driver_count,
       len(addons)::INT AS addon_count, remarks, hex(receipt) AS receipt_hex, purchased
FROM policy_quotes
"""

RELOADED_QUOTES = f"""
SELECT quote_id, quoted_at, cover_start, premium, remarks, vehicle_worth, driver_count,
       addon_count, receipt_hex
FROM ({COPIED_QUOTES})
"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in _COMPARED_COLUMNS
)

MIRROR_DIFFERENCES = f"""
SELECT quote_id, status, source_rows, mirror_rows,
       if(status = 'changed', differing, NULL) AS changed_columns
FROM (SELECT quote_id, coalesce(a.n, 0) AS source_rows, coalesce(b.n, 0) AS mirror_rows,
             concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS differing,
             CASE WHEN b.n IS NULL THEN 'missing' WHEN a.n IS NULL THEN 'extra'
                  WHEN differing <> '' THEN 'changed' WHEN a.n <> b.n THEN 'count_differs'
             END AS status
      FROM (SELECT *, count(*) AS n FROM policy_quotes GROUP BY ALL) AS a
      FULL JOIN (SELECT *, count(*) AS n FROM policy_quotes_mirror GROUP BY ALL) AS b
      USING (quote_id))
WHERE status IS NOT NULL
"""

SYNCHRONIZED_MIRROR = """
SELECT quote_id, action, winner.updated_at, winner.premium, winner.purchased
FROM (SELECT quote_id,
             CASE WHEN b.quoted_at IS NULL THEN 'inserted' WHEN a.quoted_at IS NULL THEN 'deleted'
                  WHEN coalesce(a.updated_at, a.quoted_at) > coalesce(b.updated_at, b.quoted_at)
                  THEN 'updated' ELSE 'kept' END AS action,
             if(action = 'kept', b, a) AS winner
      FROM (SELECT DISTINCT * FROM policy_quotes) AS a
      FULL JOIN (SELECT DISTINCT * FROM policy_quotes_mirror) AS b USING (quote_id))
"""

CHANGED_DAYS = """
WITH differing AS (
    (FROM policy_quotes EXCEPT ALL FROM policy_quotes_mirror)
    UNION ALL (FROM policy_quotes_mirror EXCEPT ALL FROM policy_quotes))
SELECT quoted_at::DATE AS quote_date, count(*) FILTER (side = 'source') AS source_rows,
       CASE WHEN source_rows = 0 THEN 'emptied' WHEN bool_or(side = 'differing') THEN 'copied'
            ELSE 'unchanged' END AS action
FROM (SELECT quoted_at, 'source' AS side FROM policy_quotes
      UNION ALL SELECT quoted_at, 'mirror' FROM policy_quotes_mirror
      UNION ALL SELECT quoted_at, 'differing' FROM differing)
GROUP BY quote_date
"""

QUOTE_VERSIONS = " UNION ALL ".join(
    f"SELECT quote_id, {valid_from} AS valid_from, {valid_to}::INT AS valid_to, "
    f"updated_at, premium, purchased FROM ({subquery})"
    for valid_from, valid_to, subquery in [
        (1, "NULL", "FROM policy_quotes_mirror INTERSECT FROM policy_quotes"),
        (1, 2, "FROM policy_quotes_mirror EXCEPT FROM policy_quotes"),
        (2, "NULL", "FROM policy_quotes EXCEPT FROM policy_quotes_mirror"),
    ]
)

HIGH_COST_QUOTES = """
SELECT broker_id, product, count(*) AS quote_count, count(*) FILTER (purchased) AS purchased_count,
       sum(premium)::DECIMAL(22, 2) AS premium_sum, max(premium) AS premium_max
FROM (SELECT DISTINCT * FROM policy_quotes WHERE premium >= 1000) GROUP BY ALL
"""

PREMIUM_HISTORY = " UNION ALL ".join(f"""
    SELECT quoted_at::DATE AS quote_date, product, count(*) AS row_count,
           sum(premium)::DECIMAL(22, 2) AS premium_sum
    FROM {table} GROUP BY ALL
    """ for table in ("policy_quotes_mirror", "policy_quotes"))

QUOTE_ITEMS = """
SELECT quote_id, 'driver' AS kind, generate_subscripts(drivers, 1)::INT AS item_no,
       unnest(drivers).age AS age, unnest(drivers).claims AS claims, NULL AS addon
FROM policy_quotes
UNION ALL
SELECT quote_id, 'addon', generate_subscripts(addons, 1)::INT, NULL, NULL, unnest(addons)
FROM policy_quotes
"""
