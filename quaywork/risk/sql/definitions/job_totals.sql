-- Each job's row count and total. Joining these instead of the rows keeps a large job harmless.
CREATE OR REPLACE VIEW job_totals AS
SELECT
    jobid,
    count(*) AS row_count,
    sum(migration_pl + default_pl) FILTER (
        WHERE abs(migration_pl) < double('inf') AND abs(default_pl) < double('inf')
    ) AS total_pl
FROM risk.scenario_pnl
GROUP BY jobid
