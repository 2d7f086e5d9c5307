"""Reference DuckDB SQL queries that define the expected output of the risk jobs in tests."""

_INTEGER = "[+-]?[0-9]+"
_AMOUNT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'


def typed_fields_sql(subquery: str) -> str:
    """Build SQL that adds typed result columns and `bad_column` to rows with a `fields` list."""

    def when_invalid(position: int, pattern: str, column: str) -> str:
        text = f"trim(fields[{position}], ' ')"
        is_valid = f"regexp_full_match({text}, '{pattern}') AND isfinite({column})"
        return f"WHEN {text} <> '' AND NOT coalesce({is_valid}, false) THEN '{column}'"

    return f"""
    SELECT *, CASE {when_invalid(2, _INTEGER, "scenarioid")} {when_invalid(3, _AMOUNT, "migration_pl")}
                   {when_invalid(4, _AMOUNT, "default_pl")} END AS bad_column
    FROM (SELECT *, fields[1] AS jobid, try_cast(fields[2] AS BIGINT) AS scenarioid,
                 try_cast(fields[3] AS DOUBLE) AS migration_pl,
                 try_cast(fields[4] AS DOUBLE) AS default_pl
          FROM ({subquery}))
    """


def valid_rows_sql(table: str, *, distinct: bool = True) -> str:
    """Build SQL that selects results with non-null keys and finite amounts, adding `total_pl`."""
    return f"""
    SELECT {"DISTINCT" if distinct else ""} jobid, scenarioid, migration_pl, default_pl,
           migration_pl + default_pl AS total_pl
    FROM {table}
    WHERE jobid IS NOT NULL AND scenarioid IS NOT NULL
      AND isfinite(migration_pl) AND isfinite(default_pl)
    """


def tail_risk_sql(table: str) -> str:
    """Build SQL for each job's value at risk and expected shortfall in a result table."""
    return f"""
    SELECT jobid, n AS result_count, count(*) AS tail_count, max(total_pl) AS var_pl,
           avg(total_pl) AS shortfall_pl, min(total_pl) AS worst_pl
    FROM (SELECT *, count(*) OVER (PARTITION BY jobid) AS n,
                 row_number() OVER (PARTITION BY jobid ORDER BY total_pl) AS place
          FROM ({valid_rows_sql(table)}))
    WHERE place <= ceil(n / 100)
    GROUP BY jobid, n
    """


PLAIN_LINES = typed_fields_sql(
    "SELECT *, string_split(line_text, ',') AS fields FROM pnl_lines"
)

_CSV_FIELDS = f"""
SELECT *, regexp_full_match(line_text, '{",".join([_CSV_FIELD] * 4)}') AS well_formed,
       [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] AS fields
FROM pnl_lines
"""

CSV_LINES = f"""
SELECT *, CASE WHEN line_text = '' THEN 'skipped'
               WHEN well_formed AND bad_column IS NULL THEN 'row' ELSE 'bad' END AS outcome
FROM ({typed_fields_sql(_CSV_FIELDS)})
"""

VALID_LINES = f"SELECT * FROM ({PLAIN_LINES}) WHERE bad_column IS NULL"

LANDED_RESULTS = (
    f"SELECT jobid, scenarioid, migration_pl, default_pl FROM ({VALID_LINES})"
)

_VALID_RESULTS = valid_rows_sql("scenario_pnl")
_WITH_BOOKS = "scenario_pnl LEFT JOIN risk_runs USING (jobid) LEFT JOIN risk_books USING (book_id)"
_FINITE_TOTAL = "sum(migration_pl + default_pl) FILTER (isfinite(migration_pl) AND isfinite(default_pl))"

SPLIT_LINES = f"""
SELECT file_name, drop_date, line_no, fields[1] AS jobid, fields[2] AS scenarioid,
       fields[3] AS migration_pl, fields[4] AS default_pl
FROM ({PLAIN_LINES})
"""

CAST_LINES = f"""
SELECT file_name, drop_date, line_no, jobid, scenarioid, migration_pl, default_pl, bad_column
FROM ({VALID_LINES})
UNION ALL BY NAME
SELECT file_name, drop_date, line_no, bad_column FROM ({PLAIN_LINES}) WHERE bad_column IS NOT NULL
"""

QUARANTINED_LINES = f"""
SELECT file_name, drop_date, line_no, line_text, reason,
       CASE reason WHEN 'bad_number' THEN bad_column
                   WHEN 'missing_key' THEN if(trim(jobid, ' ') = '', 'jobid', 'scenarioid')
       END AS bad_column
FROM (SELECT *, CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
                     WHEN len(fields) <> 4 THEN 'field_count'
                     WHEN bad_column IS NOT NULL THEN 'bad_number'
                     WHEN trim(jobid, ' ') = '' OR scenarioid IS NULL THEN 'missing_key'
                END AS reason
      FROM ({PLAIN_LINES}))
WHERE reason IS NOT NULL
"""

LOADER_MISMATCHES = f"""
SELECT * FROM (
    SELECT file_name, drop_date, line_no,
           if(plain.bad_column IS NULL, 'row', 'bad') AS split_outcome, outcome AS csv_outcome,
           if(plain.bad_column IS NULL, plain.jobid, NULL) AS split_jobid,
           if(outcome = 'row', quoted.jobid, NULL) AS csv_jobid
    FROM ({PLAIN_LINES}) AS plain
    JOIN ({CSV_LINES}) AS quoted USING (file_name, drop_date, line_no))
WHERE split_outcome <> csv_outcome OR split_jobid IS DISTINCT FROM csv_jobid
"""

RESENT_FILES = """
WITH files AS (
    SELECT file_name, drop_date, {'day': drop_date, 'name': file_name} AS this,
           count(*) AS line_count, list(line_text ORDER BY line_no) AS content
    FROM pnl_lines GROUP BY file_name, drop_date),
firsts AS (
    SELECT *, nullif(min(this) OVER (PARTITION BY content), this) AS same_content,
           nullif(min(this) OVER (PARTITION BY file_name), this) AS same_name
    FROM files)
SELECT file_name, drop_date, line_count,
       CASE WHEN same_content IS NOT NULL THEN 'duplicate'
            WHEN same_name IS NOT NULL THEN 'revised' ELSE 'new' END AS status,
       coalesce(same_content.name, same_name.name) AS first_name,
       coalesce(same_content.day, same_name.day) AS first_date
FROM firsts
"""

EXPORTED_RESULTS = "SELECT * REPLACE (nullif(jobid, '') AS jobid) FROM scenario_pnl"

MERGED_RESULTS = f"""
WITH winners AS (
    SELECT jobid, scenarioid, migration_pl, default_pl FROM ({VALID_LINES})
    WHERE jobid <> '' AND scenarioid IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY jobid, scenarioid
                                   ORDER BY drop_date DESC, file_name DESC, line_no DESC))
SELECT *, 'kept' AS action FROM scenario_pnl ANTI JOIN winners USING (jobid, scenarioid)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN scenario_pnl USING (jobid, scenarioid)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN scenario_pnl USING (jobid, scenarioid)
"""

RELOADED_JOBS = f"""
WITH old AS (
    SELECT jobid, count(*) AS n, sum(migration_pl) FILTER (isfinite(migration_pl)) AS total
    FROM scenario_pnl GROUP BY jobid),
landed AS (
    SELECT jobid, count(*) AS n, sum(migration_pl) AS total
    FROM (SELECT DISTINCT * FROM ({LANDED_RESULTS}) WHERE jobid <> '') GROUP BY jobid)
SELECT jobid,
       CASE WHEN landed.n IS NULL THEN 'kept' WHEN old.n IS NULL THEN 'added' ELSE 'replaced'
       END AS action,
       coalesce(old.n, 0) AS rows_before, coalesce(landed.n, old.n) AS rows_after,
       if(landed.n IS NULL, old.total, landed.total) AS migration_sum
FROM old FULL JOIN landed USING (jobid)
"""

DISTINCT_RESULTS = """
SELECT *, count(*) OVER (PARTITION BY jobid, scenarioid) AS key_versions
FROM (SELECT *, count(*) AS copies FROM scenario_pnl GROUP BY ALL)
"""

JOB_COMPLETENESS = """
SELECT jobid, planned_scenarios, coalesce(n, 0) AS row_count,
       coalesce(scenarios, 0) AS loaded_scenarios,
       CASE WHEN submitted_at IS NULL THEN 'unregistered' WHEN n IS NULL THEN 'not_loaded'
            WHEN planned_scenarios IS NULL THEN 'unplanned'
            WHEN scenarios < planned_scenarios THEN 'short'
            WHEN scenarios > planned_scenarios THEN 'over' ELSE 'complete' END AS status
FROM risk_runs
FULL JOIN (SELECT jobid, count(*) AS n, count(DISTINCT scenarioid) AS scenarios
           FROM scenario_pnl WHERE jobid IS NOT NULL GROUP BY jobid) USING (jobid)
"""

SCENARIO_GAPS = """
SELECT jobid, previous + 1 AS gap_start, scenarioid - 1 AS gap_end,
       scenarioid - previous - 1 AS missing_count
FROM (SELECT *, lag(scenarioid) OVER (PARTITION BY jobid ORDER BY scenarioid) AS previous
      FROM scenario_pnl WHERE jobid IS NOT NULL AND scenarioid IS NOT NULL)
WHERE scenarioid - previous > 1
"""

RERUN_FAMILIES = """
WITH RECURSIVE family AS (
    SELECT jobid, submitted_at, jobid AS root_jobid, 0 AS depth FROM risk_runs
    WHERE rerun_of IS NULL OR rerun_of NOT IN (SELECT jobid FROM risk_runs)
    UNION ALL
    SELECT runs.jobid, runs.submitted_at, root_jobid, depth + 1
    FROM family JOIN risk_runs AS runs ON runs.rerun_of = family.jobid)
SELECT jobid, root_jobid, depth, count(*) OVER (PARTITION BY root_jobid) AS family_size,
       1 = row_number() OVER (PARTITION BY root_jobid ORDER BY submitted_at DESC, jobid DESC)
           AS is_current
FROM family
UNION ALL
SELECT jobid, NULL, NULL, NULL, false FROM risk_runs ANTI JOIN family USING (jobid)
"""

BOOK_TOTALS = f"""
WITH RECURSIVE covers AS (
    SELECT book_id AS top, book_id FROM risk_books
    UNION
    SELECT top, books.book_id
    FROM covers JOIN risk_books AS books ON books.parent_book_id = covers.book_id)
SELECT top AS book_id, count(DISTINCT covers.book_id) AS book_count,
       count(DISTINCT risk_runs.jobid) AS job_count, count(scenario_pnl.jobid) AS row_count,
       {_FINITE_TOTAL} AS total_pl
FROM covers LEFT JOIN risk_runs USING (book_id) LEFT JOIN scenario_pnl USING (jobid)
GROUP BY top
"""

RUNS_WITH_BOOKS = """
SELECT jobid, book_id, book_name IS NOT NULL AS book_found, book_name, desk, loss_limit
FROM risk_runs LEFT JOIN risk_books USING (book_id)
"""

JOB_TAIL_RISK = tail_risk_sql("scenario_pnl")

JOB_STATISTICS = f"""
SELECT jobid, count(*) AS result_count, avg(total_pl) AS mean_pl,
       stddev_samp(total_pl) AS stddev_pl, median(total_pl) AS median_pl,
       count(*) FILTER (default_pl < 0) / count(*) AS default_share,
       CASE WHEN count(DISTINCT migration_pl) > 1 AND count(DISTINCT default_pl) > 1
            THEN corr(migration_pl, default_pl) END AS correlation
FROM ({_VALID_RESULTS}) GROUP BY jobid
"""

WORST_SCENARIOS = f"""
SELECT jobid,
       row_number() OVER (PARTITION BY jobid
                          ORDER BY total_pl, scenarioid, migration_pl, default_pl)::INT AS place,
       scenarioid, total_pl, credit_shock, rate_shock, equity_shock
FROM ({_VALID_RESULTS}) LEFT JOIN scenario_factors USING (scenarioid)
QUALIFY place <= 10
"""

DESK_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {desk} AS desk, {day} AS run_date, count(*) AS row_count,
           count(DISTINCT jobid) AS job_count,
           sum(migration_pl) FILTER (isfinite(migration_pl)) AS migration_sum,
           sum(default_pl) FILTER (isfinite(default_pl)) AS default_sum
    FROM {_WITH_BOOKS} GROUP BY ALL
    """
    for grain, desk, day in [
        ("desk_day", "desk", "run_date"),
        ("desk", "desk", "NULL"),
        ("day", "NULL", "run_date"),
        ("all", "NULL", "NULL"),
    ]
)

LIMIT_BREACHES = f"""
SELECT jobid, book_id, loss_limit, count(*) AS result_count,
       count(*) FILTER (-total_pl > loss_limit) AS breach_count,
       breach_count / result_count AS breach_share, max(-total_pl) - loss_limit AS worst_excess
FROM ({_VALID_RESULTS}) JOIN risk_runs USING (jobid) JOIN risk_books USING (book_id)
WHERE isfinite(loss_limit)
GROUP BY jobid, book_id, loss_limit HAVING breach_count > 0
"""

TAIL_CONTRIBUTIONS = f"""
WITH kept AS (
    SELECT * FROM ({_VALID_RESULTS}) JOIN risk_runs USING (jobid) LEFT JOIN risk_books USING (book_id)
    WHERE run_date IS NOT NULL AND rerun_of IS NULL),
tail AS (
    SELECT run_date, scenarioid,
           ceil(count(*) OVER (PARTITION BY run_date) / 100)::BIGINT AS tail_count
    FROM (SELECT run_date, scenarioid, round(sum(total_pl), 2) AS day_pl FROM kept GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY day_pl, scenarioid) <= tail_count)
SELECT run_date, desk, tail_count, sum(total_pl) / tail_count AS contribution_pl
FROM kept JOIN tail USING (run_date, scenarioid) GROUP BY run_date, desk, tail_count
"""

RERUN_CHANGES = f"""
WITH reruns AS (SELECT jobid, rerun_of FROM risk_runs WHERE rerun_of <> jobid),
pairs AS (
    SELECT reruns.jobid, rerun_of, min(total_pl) FILTER (usable.jobid = reruns.jobid) AS again,
           min(total_pl) FILTER (usable.jobid = rerun_of) AS earlier
    FROM reruns LEFT JOIN ({_VALID_RESULTS}) AS usable ON usable.jobid IN (reruns.jobid, rerun_of)
    GROUP BY reruns.jobid, rerun_of, scenarioid)
SELECT jobid, rerun_of, count(*) FILTER (again = earlier) AS same_count,
       count(*) FILTER (again <> earlier) AS changed_count,
       count(again) FILTER (earlier IS NULL) AS added_count,
       count(earlier) FILTER (again IS NULL) AS dropped_count,
       max(abs(again - earlier)) AS max_change
FROM pairs GROUP BY ALL
"""

FACTOR_COVERAGE = """
SELECT scenarioid,
       CASE WHEN factors.scenarioid IS NULL THEN 'no_factors'
            WHEN results.scenarioid IS NULL THEN 'unused'
            WHEN credit_shock IS NULL OR rate_shock IS NULL OR equity_shock IS NULL
            THEN 'null_factor' END AS problem,
       count(results.scenarioid) AS row_count, count(DISTINCT jobid) AS job_count
FROM scenario_pnl AS results FULL JOIN scenario_factors AS factors USING (scenarioid)
WHERE scenarioid IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT {step_no} AS step_no, '{step}' AS execstep, {label}::VARCHAR AS label,
           count(*) AS row_count, {_FINITE_TOTAL} AS total_pl
    FROM {_WITH_BOOKS} GROUP BY ALL
    """
    for step_no, step, label in [
        (1, "by_job", "jobid"),
        (2, "by_day", "run_date"),
        (3, "by_desk", "desk"),
    ]
)


def job_summary_sql(table: str) -> str:
    """Build SQL for each job's row count, scenario count and scenario range in a result table."""
    return f"""
    SELECT jobid, count(*) AS row_count, count(DISTINCT scenarioid) AS scenario_count,
           min(scenarioid) AS first_scenario, max(scenarioid) AS last_scenario
    FROM {table} GROUP BY jobid
    """


JOB_SUMMARY = job_summary_sql("scenario_pnl")
