# Each job's results below a billion in size, and the worst of them in whole thousands.
CREATE TEMP FUNCTION in_thousands(amount FLOAT64) RETURNS INT64 AS (CAST(amount / 1e3 AS INT64));

WITH plausible AS (
    SELECT jobid, migration_pl
    FROM `example-project.site.scenario_pnl`
    WHERE ABS(migration_pl) < 1e9 AND STARTS_WITH(jobid, "job_")
),

worst AS (
    SELECT jobid, migration_pl
    FROM plausible
    QUALIFY ROW_NUMBER() OVER (PARTITION BY jobid ORDER BY migration_pl) = 1
)

SELECT "worst" AS section, jobid AS label, row_count, in_thousands(migration_pl) AS amount
FROM worst JOIN (SELECT jobid, COUNT(*) AS row_count FROM plausible GROUP BY jobid) USING (jobid)
