-- Each job's ten worst results, with the market moves behind them.
-- Spark applies the limit inside every task before the shuffle, so a large job sends ten rows each.
WITH placed AS (
    SELECT
        jobid, scenarioid, total_pl,
        row_number() OVER (
            PARTITION BY jobid ORDER BY total_pl, scenarioid, migration_pl, default_pl
        ) AS place
    FROM usable_results
),

-- One scenario may be among the worst of every job. It is looked up once for each slice of jobs.
worst AS (
    SELECT *, hash(jobid) & 1023 AS slice FROM placed WHERE place <= 10
),

moves AS (
    SELECT scenarioid, slice, credit_shock, rate_shock, equity_shock
    FROM (SELECT DISTINCT scenarioid, slice FROM worst)
    JOIN risk.scenario_factors USING (scenarioid)
)

SELECT jobid, place, scenarioid, total_pl, credit_shock, rate_shock, equity_shock
FROM worst LEFT JOIN moves USING (scenarioid, slice)
