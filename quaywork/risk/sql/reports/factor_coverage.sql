-- Scenarios with results but no usable market moves, and scenarios that no job used.
WITH used AS (
    SELECT scenarioid, count(*) AS row_count, count(DISTINCT jobid) AS job_count
    FROM risk.scenario_pnl
    WHERE scenarioid IS NOT NULL
    GROUP BY scenarioid
),

judged AS (
    SELECT
        scenarioid,
        CASE
            WHEN factors.scenarioid IS NULL THEN 'no_factors'
            WHEN used.scenarioid IS NULL THEN 'unused'
            WHEN credit_shock + rate_shock + equity_shock IS NULL THEN 'null_factor'
        END AS problem,
        coalesce(row_count, 0) AS row_count,
        coalesce(job_count, 0) AS job_count
    FROM used FULL JOIN risk.scenario_factors AS factors USING (scenarioid)
)

SELECT * FROM judged WHERE problem IS NOT NULL
