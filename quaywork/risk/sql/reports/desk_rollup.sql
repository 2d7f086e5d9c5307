-- Control totals by desk and day, with all subtotals.
-- A job has one desk and one day, so the results are summed per job before anything is joined.
WITH jobs AS (
    SELECT
        jobid,
        count(*) AS row_count,
        sum(migration_pl) FILTER (WHERE abs(migration_pl) < double('inf')) AS migration_sum,
        sum(default_pl) FILTER (WHERE abs(default_pl) < double('inf')) AS default_sum
    FROM risk.scenario_pnl
    GROUP BY jobid
)

SELECT
    CASE grouping_id(desk, run_date)
        WHEN 0 THEN 'desk_day' WHEN 1 THEN 'desk' WHEN 2 THEN 'day' ELSE 'all'
    END AS grain,
    desk,
    run_date,
    sum(row_count) AS row_count,
    count(jobid) AS job_count,
    sum(migration_sum) AS migration_sum,
    sum(default_sum) AS default_sum
FROM jobs LEFT JOIN job_books USING (jobid)
GROUP BY CUBE (desk, run_date)
UNION ALL
SELECT 'all', NULL, NULL, 0, 0, NULL, NULL WHERE NOT EXISTS (SELECT * FROM risk.scenario_pnl)
