-- For each job, the overlap and differences of landed lines and loaded rows, as multisets.
WITH sides AS (
    SELECT jobid, scenarioid, migration_pl, default_pl, true AS is_landed FROM landed_results
    UNION ALL
    SELECT jobid, scenarioid, migration_pl, default_pl, false FROM risk.scenario_pnl
),

counted AS (
    SELECT jobid, count_if(is_landed) AS landed, count_if(NOT is_landed) AS loaded
    FROM sides
    GROUP BY jobid, scenarioid, migration_pl, default_pl
)

SELECT
    jobid,
    sum(least(landed, loaded)) AS in_both,
    sum(greatest(landed - loaded, 0)) AS only_landed,
    sum(greatest(loaded - landed, 0)) AS only_loaded,
    count(*) AS distinct_rows
FROM counted
GROUP BY jobid
