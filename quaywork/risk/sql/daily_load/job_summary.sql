-- How much of each job the result table holds.
--
-- Few rows share a job and a scenario, so grouping them before the shuffle would only hold a whole
-- file in memory. They are dealt out first. Rows without a scenario need not meet, and stay spread.
WITH dealt AS (
    SELECT jobid, scenarioid, IF(scenarioid IS NULL, spark_partition_id(), 0) AS slice
    FROM risk.results
    DISTRIBUTE BY jobid, scenarioid, slice
),

scenarios AS (
    SELECT jobid, scenarioid, count(*) AS copies FROM dealt GROUP BY jobid, scenarioid, slice
)

SELECT
    jobid,
    sum(copies) AS row_count,
    count(scenarioid) AS scenario_count,
    min(scenarioid) AS first_scenario,
    max(scenarioid) AS last_scenario
FROM scenarios
GROUP BY jobid
