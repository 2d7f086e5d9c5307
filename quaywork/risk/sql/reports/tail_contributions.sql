-- Splits each day's expected shortfall over all first runs into the contributions of the desks.

-- Stored, because the ranking below reads it three times and must see the same sums each time.
CREATE OR REPLACE TABLE day_scenarios AS
SELECT
    run_date,
    scenarioid,
    round(sum(desk_pl), 2) AS day_pl,
    collect_list(struct(desk, desk_pl)) AS desks
FROM (
    SELECT run_date, scenarioid, desk, sum(total_pl) AS desk_pl
    FROM job_results
    WHERE run_date IS NOT NULL AND rerun_of IS NULL
    GROUP BY run_date, scenarioid, desk
)
GROUP BY run_date, scenarioid;

-- A day has far too many scenarios to rank in one task. They are counted per band of values, which
-- tells the band where the tail ends. That one is counted per value and block of scenario numbers,
-- so that even a day of ties is spread out, and only then numbered inside each block.
WITH scenarios AS (
    SELECT *, value_band(day_pl) AS band, scenarioid >> 12 AS block FROM day_scenarios
),

bands AS (
    SELECT
        run_date,
        band,
        count(*) AS in_band,
        (sum(count(*)) OVER (PARTITION BY run_date) + 99) div 100 AS tail_count,
        sum(count(*)) OVER (PARTITION BY run_date ORDER BY band) - count(*) AS below_band
    FROM scenarios
    GROUP BY run_date, band
),

-- One row for each day, however many jobs and scenarios it has, so this is safe to broadcast.
tail_ends AS (
    SELECT run_date, band AS last_band, tail_count, below_band
    FROM bands
    WHERE tail_count BETWEEN below_band + 1 AND below_band + in_band
),

candidates AS (
    SELECT /*+ BROADCAST(tail_ends) */ *
    FROM scenarios JOIN tail_ends USING (run_date)
    WHERE band <= last_band
),

blocks AS (
    SELECT
        run_date, day_pl, block,
        sum(count(*)) OVER (PARTITION BY run_date ORDER BY day_pl, block) - count(*) AS below_block
    FROM candidates
    WHERE band = last_band
    GROUP BY run_date, day_pl, block
),

-- The lower bands are wholly in the tail and get no place.
placed AS (
    SELECT
        run_date, tail_count, desks, band, last_band,
        below_band + below_block
            + row_number() OVER (PARTITION BY run_date, day_pl, block ORDER BY scenarioid) AS place
    FROM candidates LEFT JOIN blocks USING (run_date, day_pl, block)
)

SELECT run_date, desk, tail_count, sum(desk_pl) / tail_count AS contribution_pl
FROM placed LATERAL VIEW inline(desks) AS desk, desk_pl
WHERE band < last_band OR place <= tail_count
GROUP BY run_date, desk, tail_count
