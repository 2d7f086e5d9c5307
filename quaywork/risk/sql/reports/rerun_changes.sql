-- Compares each rerun with the job it repeats, scenario by scenario.
-- The results are shuffled once to meet the register, and only those of compared jobs move on.
-- Dropped scenarios follow from counts, so a job that many others repeat is never copied for each.
WITH reruns AS (
    SELECT jobid, rerun_of, hash(jobid) & 1023 AS lot FROM risk.risk_runs WHERE rerun_of <> jobid
),

-- The jobs on either side of a comparison. A repeated job takes part as a rerun of itself.
sides AS (SELECT DISTINCT explode(array(jobid, rerun_of)) AS jobid, rerun_of FROM reruns),

-- The register grows with the data, but this part of `large_jobs` is always safe to broadcast.
left_out AS (SELECT jobid FROM large_jobs LEFT ANTI JOIN sides USING (jobid)),

-- A large job is salted into slices, and meets its register rows once in each. The salt is a row's
-- place in the scan, which spreads even the repeats of one scenario and is the same in a retry.
sliced_totals AS (
    SELECT /*+ BROADCAST(left_out, large_jobs) */
        jobid,
        scenarioid,
        migration_pl + default_pl AS total_pl,
        pmod(hash(monotonically_increasing_id()), nvl(slices, 1)) AS slice
    FROM finite_results
    LEFT ANTI JOIN left_out USING (jobid)
    LEFT JOIN large_jobs USING (jobid)
),

sliced_sides AS (
    SELECT /*+ BROADCAST(large_jobs) */ *, explode(sequence(0, nvl(slices, 1) - 1)) AS slice
    FROM sides LEFT JOIN large_jobs USING (jobid)
),

-- Each slice passes on its lowest total for a scenario, found in the sort that the join needs
-- anyway. `rerun` is null on the side of the repeated job.
slice_values AS (
    SELECT rerun_of, nullif(jobid, rerun_of) AS rerun, scenarioid, total_pl
    FROM (
        SELECT *, lag(scenarioid) OVER by_scenario AS scenario_before
        FROM sliced_totals
        WINDOW by_scenario AS (PARTITION BY jobid, slice ORDER BY scenarioid, total_pl)
    )
    JOIN sliced_sides USING (jobid, slice)
    WHERE scenarioid IS DISTINCT FROM scenario_before
),

-- Within a scenario the repeated job comes first, and each job's first row has its value.
paired AS (
    SELECT
        nvl(rerun, rerun_of) AS jobid,
        rerun_of,
        total_pl,
        first(IF(rerun IS NULL, total_pl, NULL)) OVER by_job AS earlier_pl,
        lag(nvl(rerun, rerun_of)) OVER by_job AS job_before
    FROM slice_values
    WINDOW by_job AS (PARTITION BY scenarioid, rerun_of ORDER BY rerun NULLS FIRST, total_pl)
),

compared AS (
    SELECT
        jobid,
        rerun_of,
        count(*) AS own_count,
        count(earlier_pl) AS shared_count,
        count_if(total_pl = earlier_pl) AS same_count,
        max(abs(total_pl - earlier_pl)) AS max_change
    FROM paired
    WHERE jobid IS DISTINCT FROM job_before
    GROUP BY jobid, rerun_of
),

-- The size of a much-repeated job is looked up once for each lot of its reruns.
sized AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY jobid, rerun_of) AS entries,
        max(IF(jobid = rerun_of, own_count, NULL)) OVER (PARTITION BY rerun_of, lot)
            AS earlier_count
    FROM (SELECT * FROM reruns UNION ALL SELECT DISTINCT rerun_of, rerun_of, lot FROM reruns)
    LEFT JOIN compared USING (jobid, rerun_of)
)

-- A rerun's scenarios count once for each of its entries in the register, which should be one.
SELECT
    jobid,
    rerun_of,
    entries * coalesce(same_count, 0) AS same_count,
    entries * coalesce(shared_count - same_count, 0) AS changed_count,
    entries * coalesce(own_count - shared_count, 0) AS added_count,
    coalesce(earlier_count, 0) - entries * coalesce(shared_count, 0) AS dropped_count,
    max_change
FROM sized
WHERE jobid <> rerun_of
