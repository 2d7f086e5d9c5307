-- The rows of `usable_results` from one scan and one shuffle, dealt out by job and slice and sorted
-- by total. Windows and joins by job and slice use that layout as it is.
-- A small job is slice 0. The slices of a large one start at 1.
CREATE OR REPLACE VIEW sliced_results AS
WITH repetitive_jobs AS (SELECT jobid FROM large_jobs WHERE is_repetitive),

-- Identical rows meet in one task, so those of a repetitive job are thinned out beforehand. Without
-- such a job, adaptive execution drops that scan.
results AS (
    SELECT /*+ BROADCAST(repetitive_jobs) */ *
    FROM finite_results LEFT ANTI JOIN repetitive_jobs USING (jobid)
    UNION ALL
    SELECT /*+ BROADCAST(repetitive_jobs) */ * EXCEPT (total_pl)
    FROM usable_results LEFT SEMI JOIN repetitive_jobs USING (jobid)
),

dealt AS (
    SELECT /*+ BROADCAST(large_jobs) */
        results.*, nvl(1 + pmod(hash(scenarioid, migration_pl, default_pl), slices), 0) AS slice
    FROM results LEFT JOIN large_jobs ON results.jobid = large_jobs.jobid
    DISTRIBUTE BY jobid, slice
),

-- Sorting puts identical rows side by side, so they are found without a hash table of all rows.
-- Adding 0 turns a total of -0 into 0.
in_order AS (
    SELECT
        *,
        scenarioid = lag(scenarioid) OVER by_total
            AND migration_pl = lag(migration_pl) OVER by_total
            AND default_pl = lag(default_pl) OVER by_total AS is_repeat
    FROM (SELECT *, migration_pl + default_pl + 0 AS total_pl FROM dealt)
    WINDOW by_total AS (
        PARTITION BY jobid, slice ORDER BY total_pl, scenarioid, migration_pl, default_pl
    )
)

SELECT * EXCEPT (is_repeat) FROM in_order WHERE is_repeat IS NOT TRUE
