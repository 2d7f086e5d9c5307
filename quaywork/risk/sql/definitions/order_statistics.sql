-- For each job, the exact total at three places in ascending order: 'tail' at 1% of its results,
-- 'lower_middle' and 'upper_middle'. With each comes the sum of all totals up to that place.
--
-- A small job has them in `job_pieces`. Sorting a large one would be one huge task, so it is
-- counted per band of values, and only the bands that hold a wanted place are sorted.
-- Stored, so that the tasks for this follow the size of `job_pieces`: many large jobs can have
-- nearly as many bands as results.
CREATE OR REPLACE TABLE job_places AS
WITH large_values AS (
    SELECT jobid, value_band(total_pl) AS band, total_pl FROM job_pieces WHERE slice IS NOT NULL
),

bands AS (
    SELECT
        jobid, band, min(total_pl) AS lowest_pl, count(*) AS unit_count, sum(total_pl) AS unit_sum
    FROM large_values
    GROUP BY jobid, band
),

units AS (
    SELECT
        jobid, band, lowest_pl, unit_count,
        sum(unit_count) OVER (PARTITION BY jobid) AS result_count,
        min(lowest_pl) OVER (PARTITION BY jobid) AS worst_pl,
        coalesce(sum(unit_count) OVER earlier, 0) AS count_below,
        coalesce(sum(unit_sum) OVER earlier, 0) AS known_sum
    FROM bands
    WINDOW earlier AS (
        PARTITION BY jobid ORDER BY lowest_pl ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    UNION ALL
    SELECT jobid, NULL, total_pl, 1, result_count, worst_pl, place - 1, sum_to_place
    FROM job_pieces
    WHERE slice IS NULL
),

wanted AS (
    SELECT *
    FROM units
    LATERAL VIEW stack(
        3,
        'tail', (result_count + 99) div 100,
        'lower_middle', (result_count + 1) div 2,
        'upper_middle', result_count div 2 + 1
    ) AS statistic, place
    WHERE place BETWEEN count_below + 1 AND count_below + unit_count
),

-- The wanted bands are three for each large job, so they are as safe to broadcast as `large_jobs`.
wanted_bands AS (SELECT * FROM wanted WHERE band IS NOT NULL),

wanted_values AS (
    SELECT /*+ BROADCAST(wanted_bands) */
        jobid, statistic, place, result_count, worst_pl, count_below, known_sum, total_pl,
        count(*) AS copies
    FROM large_values JOIN wanted_bands USING (jobid, band)
    GROUP BY ALL
),

within_band AS (
    SELECT
        *,
        count_below + coalesce(sum(copies) OVER earlier, 0) AS count_before,
        known_sum + coalesce(sum(total_pl * copies) OVER earlier, 0) AS sum_before
    FROM wanted_values
    WINDOW earlier AS (
        PARTITION BY jobid, statistic ORDER BY total_pl
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)

SELECT
    jobid, statistic, result_count, worst_pl, place,
    total_pl AS place_pl,
    sum_before + (place - count_before) * total_pl AS sum_to_place
FROM within_band
WHERE place BETWEEN count_before + 1 AND count_before + copies
UNION ALL
SELECT jobid, statistic, result_count, worst_pl, place, lowest_pl, known_sum
FROM wanted
WHERE band IS NULL;

-- Existing datasets hold this name as a view, which a table cannot replace.
CREATE OR REPLACE VIEW job_order_statistics AS SELECT * FROM job_places
