-- Every complete landed line with the figures and rank of its scenario.
WITH sliced AS (
    SELECT
        *,
        ceil(line_count / greatest(2048, (SELECT sum(line_count) FROM risk.scenario_ranks) / 1e5))
            AS slices
    FROM risk.scenario_ranks
),

-- Each holds over 1/100,000 of all lines, which bounds this list and makes it safe to broadcast.
busy AS (
    SELECT scenarioid, slices FROM sliced WHERE slices > 1
),

-- A busy scenario's lines may be identical, so they are salted by the task that reads them.
salted AS (
    SELECT /*+ BROADCAST(busy) */
        jobid, scenarioid, migration_pl + default_pl AS total_pl,
        spark_partition_id() % nvl(slices, 1) AS slice
    FROM risk.landed_results LEFT JOIN busy USING (scenarioid)
    WHERE scenarioid IS NOT NULL AND migration_pl + default_pl IS NOT NULL
)

SELECT jobid, scenarioid, total_pl, line_count, worst_pl, scenario_rank
FROM salted
JOIN (SELECT *, explode(sequence(0, slices - 1)) AS slice FROM sliced) USING (scenarioid, slice)
